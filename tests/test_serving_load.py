"""Test shuffle volume and compression of watch records when serving before and after a load."""

import pyarrow.parquet as pq

from tests.datasets import make_movie, sequence_calls, user, write_export
from tests.support import collect_sorted_rows
from tests.workload import measured, create_session_without_broadcasts
from watchstats.jobs import serving

USERS, MOVIES = 200, 200


def test_snapshots_reuse_shuffles_of_shared_watches(spark, tmp_path):
    export = write_export(
        tmp_path / "export",
        users=[user(id) for id in range(USERS)],
        movie=[make_movie(id) for id in range(MOVIES)],
        user_movie=[
            (user_id, movie_id, 1)
            for user_id in range(USERS)
            for movie_id in range(MOVIES)
        ],
        movie_rate=[(1, 1, 7)],
        watch_calls=sequence_calls(
            [{"user_id": 1, "movie_ids": [1], "seen_mins": [30]}]
        ),
    )
    store = tmp_path / "store"
    result = serving.compare_served_reports(
        create_session_without_broadcasts(spark), export, str(store)
    )
    with measured(spark) as metrics:
        rows = collect_sorted_rows(result, "state", "report", "argument", "row_count")
    assert ("before", "watch_history", "1", MOVIES) in rows
    assert ("after", "movie_viewers", "1", USERS + 1) in rows
    # The two snapshots share three shuffles, and each needs three more of its own.
    assert metrics.shuffled_rows < 10 * USERS * MOVIES
    largest_file = max(
        store.glob("user_movie/*/*.parquet"), key=lambda path: path.stat().st_size
    )
    assert pq.read_metadata(largest_file).row_group(0).column(0).compression == "ZSTD"
