"""Tests that streamed ratings are matched to watches using few state rows."""

from tests.support import normalize_rows, collect_sorted_rows
from tests.test_streaming import FACTS, Inbox
from watchstats.jobs import streams
from watchstats.sources.tables import stream_table
from watchstats.streaming import facts


def test_state_rows_group_many_pairs_and_split_hot_user_key(spark, empty, tmp_path):
    inbox = Inbox(empty, tmp_path / "inbox", FACTS)
    session = spark.newSession()
    inbox.deliver("user_movie", [(1, movie_id, 30) for movie_id in range(0, 20_000, 2)])
    inbox.deliver("movie_rate", [(1, movie_id, 7) for movie_id in range(0, 20_000, 3)])
    input_streams = (stream_table(session, inbox.folder, table) for table in FACTS)
    query = facts.stream_watched_and_rated(*input_streams, str(tmp_path))
    query.awaitTermination()
    matches_df = session.read.parquet(f"{tmp_path}/watched_and_rated")
    assert collect_sorted_rows(matches_df) == [
        (1, movie_id, 7) for movie_id in range(0, 20_000, 6)
    ]
    assert (
        10
        < sum(op.numRowsUpdated for op in query.recentProgress[0].stateOperators)
        < 100
    )


def test_matches_boundary_ids_and_null_scores_but_not_null_ids(spark, empty, tmp_path):
    inbox = Inbox(empty, tmp_path / "inbox", FACTS)
    output_dir = str(tmp_path / "output")
    max_id, min_id = 2**63 - 1, -(2**63)
    matching_ratings = [
        (max_id, min_id, None),
        (max_id, min_id, -(2**31)),
        (min_id, max_id, 2**31 - 1),
    ]
    inbox.deliver(
        "movie_rate",
        [*matching_ratings, (max_id - 1, min_id, 5), (None, 1, 5), (1, None, 5)],
    )
    assert streams.stream_watched_and_rated(spark, inbox.folder, output_dir).isEmpty()
    inbox.deliver(
        "user_movie",
        [(max_id, min_id, 1), (min_id, max_id, 1), (None, 1, 1), (1, None, 1)],
    )
    inbox.deliver("movie_rate", matching_ratings)
    matches_df = streams.stream_watched_and_rated(spark, inbox.folder, output_dir)
    assert collect_sorted_rows(matches_df) == normalize_rows(matching_ratings)
