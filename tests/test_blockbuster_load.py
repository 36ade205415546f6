"""Test that jobs counting watches by user and genre bound task memory when one movie is a hot key."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.datasets import make_movie, user, write_export
from tests.support import collect_sorted_rows
from tests.workload import measured, create_session_without_broadcasts
from watchstats import open_database
from watchstats.jobs import analytics, models, reports
from watchstats.sources.tables import stream_table
from watchstats.streaming import favorites

WATCHES, USERS = 2_000_000, 100
# Per-task limit, set below the memory needed to sort the IDs of all watches.
TASK_MEMORY = 40 * WATCHES


@pytest.fixture(scope="module")
def blockbuster(tmp_path_factory):
    """Write a skewed export in which every watch is of the same movie."""
    users = [user(id) for id in range(USERS)]
    movies = [make_movie(1, genre="war")]
    export = write_export(
        tmp_path_factory.mktemp("blockbuster"), users=users, movie=movies
    )
    ones = np.ones(WATCHES, np.int64)
    watches = {
        "user_id": ones.cumsum() % USERS,
        "movie_id": ones,
        "seen_min": ones.astype("i4"),
    }
    pq.write_table(pa.table(watches), f"{export}/user_movie.parquet")
    return export


def run_with_limited_memory(spark, job, export, *columns):
    with measured(spark) as metrics:
        rows = collect_sorted_rows(
            job(create_session_without_broadcasts(spark), export), *columns
        )
    assert metrics.task_memory < TASK_MEMORY
    return rows


def test_streamed_genre_counts(spark, blockbuster, tmp_path):
    session = create_session_without_broadcasts(spark)
    db = open_database(session, blockbuster)
    watches = stream_table(session, blockbuster, "user_movie")
    with measured(spark) as metrics:
        query = favorites.stream_genre_counts(watches, db, str(tmp_path))
        query.awaitTermination()
        metrics.group = str(query.runId)
    assert 0 < metrics.task_memory < TASK_MEMORY


def test_genre_ranking(spark, blockbuster):
    rows = run_with_limited_memory(
        spark, analytics.genre_ranking, blockbuster, "attendee", "viewers"
    )
    assert rows == [(WATCHES, USERS)]


def test_favorite_genre(spark, blockbuster):
    rows = run_with_limited_memory(
        spark, reports.favorite_genre, blockbuster, "genre", "genre_count"
    )
    assert rows == [("war", WATCHES // USERS)] * USERS


def test_audience_demographics(spark, blockbuster):
    job = analytics.audience_demographics
    rows = run_with_limited_memory(
        spark, job, blockbuster, "total_level", "watches", "viewers"
    )
    assert rows[-1] == (7, WATCHES, USERS)


def test_viewer_segments(spark, blockbuster):
    rows = run_with_limited_memory(
        spark, models.viewer_segments, blockbuster, "watches", "distance"
    )
    assert rows == [(WATCHES // USERS, 0.0)] * USERS
