"""Streaming results match batch results regardless of micro-batching, restarts and crashes."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.datasets import (
    build_arrow_table,
    make_movie,
    sequence_calls,
    make_person,
    user,
    write_export,
)
from tests.support import assert_matches_sql, collect_sorted_rows
from watchstats import open_database
from watchstats.jobs import streams, streams_sql
from watchstats.plans.concurrency import map_together
from watchstats.schema import FEEDS, TABLES
from watchstats.sources.files import Location
from watchstats.sources.tables import stream_table
from watchstats.streaming import facts

FACTS = ["user_movie", "movie_rate"]

# Maps each job to its streaming source tables and the SQL query for its expected result.
CASES = {
    streams.backfill_activity_log: (FACTS, streams_sql.ACTIVITY_LOG),
    streams.stream_watched_and_rated: (FACTS, streams_sql.WATCHED_AND_RATED),
    streams.stream_attendance: (["user_movie"], streams_sql.WATCH_COUNTS),
    streams.stream_ratings: (["movie_rate"], streams_sql.MEAN_RATINGS),
    streams.stream_top_movies: (["user_movie"], streams_sql.TOP_MOVIES),
    streams.stream_favorite_genre: (["user_movie"], streams_sql.FAVORITE_GENRES),
    streams.stream_daily_genre_watches: (
        ["user_movie"],
        streams_sql.DAILY_GENRE_WATCHES,
    ),
    streams.stream_signups: (["user_calls"], streams_sql.ACCEPTED_SIGNUPS),
    streams.stream_user_edits: (["user_calls"], streams_sql.EDITED_USERS),
    streams.stream_ingest_activity: (
        ["watch_calls", "rating_calls"],
        streams_sql.INGESTED_TOTALS,
    ),
}


class Inbox:
    """A copy of an export with selected tables replaced by streaming source directories."""

    def __init__(self, export_dir, inbox_dir, streamed_tables):
        file_names = [f"{table}.parquet" for table in streamed_tables]
        self.folder = str(
            shutil.copytree(
                export_dir, inbox_dir, ignore=shutil.ignore_patterns(*file_names)
            )
        )
        self.delivered = 0
        for name in file_names:
            os.mkdir(f"{inbox_dir}/{name}")

    def deliver(self, table, rows):
        self.delivered += 1
        path = f"{self.folder}/{table}.parquet/{self.delivered}.parquet"
        pq.write_table(build_arrow_table(table, rows), path)
        os.utime(path, (1_700_000_000 + self.delivered,) * 2)


def remove_last_checkpoint_commit(output_dir):
    """Simulate a crash between the sink write and Spark's checkpoint commit."""
    for commits_dir in output_dir.glob("_streams/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.concurrent
@pytest.mark.parametrize("job", CASES)
def test_matches_sql_when_batch_is_replayed_after_crash(spark, odd, tmp_path, job):
    streamed_tables, expected_sql = CASES[job]
    inbox = Inbox(odd, tmp_path / "inbox", streamed_tables)
    output_dir = tmp_path / "output"

    def deliver_batch(index):
        for table in streamed_tables:
            rows = pq.read_table(f"{odd}/{table}.parquet")
            # Only sign-ups must arrive in `seq` order; the other feeds arrive in random order.
            rows = (
                rows.sort_by("seq") if job is streams.stream_signups else rows
            ).to_pylist()
            inbox.deliver(
                table, rows[len(rows) * index // 3 : len(rows) * (index + 1) // 3]
            )

    deliver_batch(0)
    job(spark, inbox.folder, str(output_dir))
    remove_last_checkpoint_commit(output_dir)
    deliver_batch(1)
    deliver_batch(2)
    assert_matches_sql(
        job(spark, inbox.folder, str(output_dir), files_per_batch=1), odd, expected_sql
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("job", CASES)
@pytest.mark.parametrize("dataset", ["small", "empty"])
def test_full_export_backfill_matches_sql(spark, datasets, job, dataset):
    assert_matches_sql(job(spark, datasets[dataset]), datasets[dataset], CASES[job][1])


def test_rating_is_emitted_once_in_the_batch_where_it_matches_a_watch(
    spark, empty, tmp_path
):
    inbox = Inbox(empty, tmp_path / "inbox", FACTS)
    store = str(tmp_path / "store")
    batches = [
        ([(1, 1, 30)], [(2, 1, 7)], []),
        ([(2, 1, 30)], [(1, 1, 4), (1, 1, 4)], [(1, 1, 4), (2, 1, 7)]),
        (
            [(2, 1, 30)],
            [(1, 1, 4), (1, 1, 5), (3, 1, 9)],
            [(1, 1, 4), (1, 1, 5), (2, 1, 7)],
        ),
    ]
    for watches, ratings, expected in batches:
        inbox.deliver("user_movie", watches)
        inbox.deliver("movie_rate", ratings)
        assert (
            collect_sorted_rows(
                streams.stream_watched_and_rated(spark, inbox.folder, store)
            )
            == expected
        )


def test_crash_between_write_and_commit_does_not_lose_or_duplicate_rows(
    spark, odd, tmp_path, monkeypatch
):
    original_create_text = Location.create_text

    def fail_on_batch_commit(location, text):
        if "batch.calls" in text:
            raise OSError("made-up crash")
        original_create_text(location, text)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Location, "create_text", fail_on_batch_commit)
        streams.stream_ingest_activity(spark, odd, str(tmp_path))
    assert (tmp_path / "user_log").exists()
    assert open_database(spark, str(tmp_path))["user_log"].isEmpty()
    result_df = streams.stream_ingest_activity(spark, odd, str(tmp_path))
    assert_matches_sql(result_df, odd, streams_sql.INGESTED_TOTALS)


def test_store_seeded_from_streamed_store_does_not_skip_batches(spark, tmp_path):
    watch_calls = sequence_calls([{"user_id": 1, "movie_ids": [1], "seen_mins": [30]}])
    export_dir = write_export(
        tmp_path / "export",
        users=[user(1)],
        movie=[make_movie(1)],
        watch_calls=watch_calls,
    )
    first_store = str(tmp_path / "first")
    second_store = str(tmp_path / "second")
    streams.stream_ingest_activity(spark, export_dir, first_store)
    new_calls_dir = write_export(tmp_path / "later", watch_calls=watch_calls)
    totals_df = streams.stream_ingest_activity(
        spark, first_store, second_store, calls=new_calls_dir
    )
    assert collect_sorted_rows(totals_df) == [(1, 2, 0.0, 1)]
    assert open_database(spark, second_store)["user_log"].count() == 2


def test_running_query_updates_table_from_unrounded_state(spark, empty, tmp_path):
    inbox = Inbox(empty, tmp_path / "inbox", ["movie_rate"])
    store = str(tmp_path / "store")
    ratings_df = stream_table(spark, inbox.folder, "movie_rate")
    query = facts.stream_ratings(ratings_df, store, interval="100 milliseconds")
    try:
        for scores, expected in [([6, 7, 7, 7], (1, 4, 6.8)), ([7] * 16, (1, 20, 7.0))]:
            staging_path = tmp_path / f"{len(scores)}.parquet"
            pq.write_table(
                build_arrow_table("movie_rate", [(1, 1, score) for score in scores]),
                staging_path,
            )
            os.link(
                staging_path, f"{inbox.folder}/movie_rate.parquet/{staging_path.name}"
            )
            query.processAllAvailable()
            assert collect_sorted_rows(open_database(spark, store)["ratings"]) == [
                expected
            ]
    finally:
        query.stop()


def test_live_store_preserves_parent_rows_ids_and_emails_across_restarts(
    spark, tmp_path
):
    # The accounts and their emails are synthetic.
    export_dir = write_export(
        tmp_path / "export", users=[user(1)], producer=[(1, "Studio")]
    )
    inbox = Inbox(export_dir, tmp_path / "inbox", FEEDS)
    store = str(tmp_path / "store")
    watch_call = {"user_id": 2, "movie_ids": [1], "seen_mins": [30]}

    inbox.deliver("user_calls", sequence_calls([user(2), user(1)], kind="add_user"))
    inbox.deliver(
        "catalog_calls", sequence_calls([make_person(1, kind="add_director")])
    )
    inbox.deliver("watch_calls", sequence_calls([watch_call]))
    assert streams.stream_all_calls(spark, inbox.folder, store).isEmpty()

    email_transfer_calls = [
        {"seq": 30, "kind": "patch_user", "user_id": 1, "email": "moved@example.com"},
        user(1, seq=40, kind="add_user"),
    ]
    catalog_calls = [
        {"seq": 20, "kind": "add_cast", "movie_id": 1, "actor_ids": [1]},
        make_movie(1, seq=30, kind="add_movie"),
        make_person(1, seq=40, kind="add_actor"),
    ]
    inbox.deliver("user_calls", sequence_calls(email_transfer_calls))
    inbox.deliver("catalog_calls", sequence_calls(catalog_calls))
    inbox.deliver("watch_calls", sequence_calls([watch_call], seq=20))
    inbox.deliver(
        "rating_calls",
        sequence_calls([{"user_id": 4, "movie_ids": [1, 1], "rates": [7, 8]}]),
    )
    assert collect_sorted_rows(
        streams.stream_all_calls(spark, inbox.folder, store)
    ) == [(1, "Movie 1", None, 1, 2, 7.5, 4)]

    db = open_database(spark, store)
    assert collect_sorted_rows(db["users"], "id", "email") == [
        (1, "moved@example.com"),
        (2, "user2@example.com"),
        (4, "user1@example.com"),
    ]
    assert collect_sorted_rows(db["rejected_user_calls"], "seq", "rule") == [
        (20, "unique")
    ]
    assert db["rejected_user_movie"].isEmpty() and db["waiting_user_movie"].isEmpty()


def test_live_store_final_state_is_independent_of_batching(spark, odd, tmp_path):
    def ingest_in_batches(num_batches):
        inbox = Inbox(odd, tmp_path / f"inbox{num_batches}", FEEDS)
        store = f"{tmp_path}/store{num_batches}"
        for batch_index in range(num_batches):
            for feed in FEEDS:
                rows = pq.read_table(f"{odd}/{feed}.parquet").sort_by("seq").to_pylist()
                start, end = (
                    len(rows) * i // num_batches for i in (batch_index, batch_index + 1)
                )
                inbox.deliver(feed, rows[start:end])
            streams.stream_all_calls(spark.newSession(), inbox.folder, store)
        db = open_database(spark, store)
        return [
            collect_sorted_rows(db[name])
            for name in (*TABLES, "rejected_movie", "waiting_user_movie")
        ]

    one_batch_tables, two_batch_tables = map_together(spark, ingest_in_batches, [1, 2])
    assert two_batch_tables == one_batch_tables


def test_duplicates_do_not_grow_watched_and_rated_state(spark, empty, tmp_path):
    inbox = Inbox(empty, tmp_path / "inbox", FACTS)
    session = spark.newSession()
    session.conf.set(
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "true"
    )
    session.conf.set("spark.sql.shuffle.partitions", "1")
    for table in FACTS * 4:
        inbox.deliver(table, [(1, 1, 7)] * 3)
    input_streams = (
        stream_table(session, inbox.folder, table, files_per_batch=1) for table in FACTS
    )
    query = facts.stream_watched_and_rated(*input_streams, str(tmp_path / "output"))
    query.awaitTermination()
    state_sizes = [
        sum(op.numRowsTotal for op in batch.stateOperators)
        for batch in query.recentProgress
    ]
    assert state_sizes == [1] * 4
    state_updates = [
        op.numRowsUpdated
        for batch in query.recentProgress
        for op in batch.stateOperators
    ]
    assert state_updates == [1, 0, 0, 0]
