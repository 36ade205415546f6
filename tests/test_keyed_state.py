"""Tests that streams read accounts, emails and counts from Spark's keyed state and keep it current.

All accounts and emails are synthetic.
"""

import os
from contextlib import contextmanager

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
from tests.test_streaming import CASES, Inbox
from watchstats import open_database
from watchstats.jobs import loads, streams, upkeep
from watchstats.operators.totals import store_totals
from watchstats.operators.user_changes import apply_all_calls
from watchstats.schema import FEEDS, MOVIE_AGGREGATE_COLUMNS, TABLES
from watchstats.sources.tables import read_feeds, stream_table
from watchstats.streaming import calls, favorites
from watchstats.streaming.changes import ChangeFeed


def run_favorites(feeds, db, store):
    favorites.stream_genre_counts(feeds["user_movie"], db, store).awaitTermination()
    return favorites.stream_favorite_genre(db, store)


# Maps each job to its underlying streaming query, which does not read the result back.
QUERIES = {
    streams.stream_favorite_genre: run_favorites,
    streams.stream_signups: lambda feeds, *args: calls.stream_signups(
        *feeds.values(), *args
    ),
    streams.stream_user_edits: lambda feeds, *args: calls.stream_user_edits(
        *feeds.values(), *args
    ),
    streams.stream_all_calls: calls.stream_calls,
}


@contextmanager
def unreadable(files):
    """Temporarily corrupt the files with zero bytes so that any query reading them fails."""
    original_contents = {path: path.read_bytes() for path in files}
    for path, content in original_contents.items():
        path.chmod(0o644)
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def make_email_change_call(user_id, email):
    return {"kind": "patch_user", "user_id": user_id, "email": email}


def make_signup_call(email):
    return user(0, kind="add_user", email=email)


@pytest.mark.concurrent
@pytest.mark.parametrize("job", QUERIES)
def test_later_batches_do_not_read_stored_accounts_or_counts(spark, odd, tmp_path, job):
    streamed_tables, expected_sql = CASES.get(job, (FEEDS, None))
    inbox = Inbox(odd, tmp_path / "inbox", streamed_tables)
    store = tmp_path / "store"

    def process_chunks(*indexes):
        for index in indexes:
            for table in streamed_tables:
                rows = pq.read_table(f"{odd}/{table}.parquet")
                is_order_independent = job in (
                    streams.stream_favorite_genre,
                    streams.stream_user_edits,
                )
                rows = (
                    rows if is_order_independent else rows.sort_by("seq")
                ).to_pylist()
                inbox.deliver(
                    table, rows[len(rows) * index // 3 : len(rows) * (index + 1) // 3]
                )
        feeds = {
            table: stream_table(spark, inbox.folder, table, 1)
            for table in streamed_tables
        }
        catalog_dir = (
            inbox.folder
            if job is streams.stream_favorite_genre or 0 in indexes
            else store
        )
        QUERIES[job](
            feeds, open_database(spark, str(catalog_dir)), str(store)
        ).awaitTermination()

    process_chunks(0)
    patterns = [
        "users/*",
        "edit_versions/*",
        "favorite_genre/*",
        "_streams/*/0",
        "_streams/*/0*01-*",
    ]
    files = [
        path for pattern in patterns for path in store.glob(f"{pattern}/*.parquet")
    ]
    assert len(files) >= 2
    with unreadable([tmp_path / "inbox" / "users.parquet", *files]):
        process_chunks(1, 2)

    if expected_sql:
        assert_matches_sql(job(spark, inbox.folder, str(store)), odd, expected_sql)
    else:
        initial_db = store_totals(open_database(spark, odd), *MOVIE_AGGREGATE_COLUMNS)
        batch_db = apply_all_calls(initial_db, read_feeds(spark, odd, *FEEDS))
        streamed_db = open_database(spark, str(store))
        assert all(
            collect_sorted_rows(streamed_db[table])
            == collect_sorted_rows(batch_db[table])
            for table in TABLES
        )


def another_job_changes_the_accounts_between_runs(spark, folder, inbox, run):
    store = str(folder / "store")
    run(user_calls=[make_signup_call("c")])
    email_change_dir = write_export(
        folder / "handover", user_calls=sequence_calls([make_email_change_call(1, "d")])
    )
    loads.load_batch(spark, store, email_change_dir, "by hand")
    upkeep.compact_store(spark, store)
    db = run(user_calls=[make_signup_call("d"), make_signup_call("a")])
    assert collect_sorted_rows(db["users"], "id", "email") == [
        (1, "d"),
        (2, "b"),
        (3, "b"),
        (4, "c"),
        (6, "a"),
    ]


def an_email_of_two_stored_users_is_free_once_both_have_left_it(
    spark, folder, inbox, run
):
    run(user_calls=[make_email_change_call(2, "c"), make_signup_call("b")])
    db = run(
        user_calls=[
            make_signup_call("b"),
            make_email_change_call(3, "d"),
            make_signup_call("b"),
        ]
    )
    assert collect_sorted_rows(db["users"], "id", "email") == [
        (1, "a"),
        (2, "c"),
        (3, "d"),
        (6, "b"),
    ]


def a_waiting_watch_still_knows_its_user_batches_later(spark, folder, inbox, run):
    inbox.deliver(
        "catalog_calls", sequence_calls([make_person(1, kind="add_actor", seq=1)])
    )
    watch_call = {"user_id": 2, "movie_ids": [1], "seen_mins": [30]}
    db = run(watch_calls=[watch_call], catalog_calls=[make_movie(1, kind="add_movie")])
    assert (
        collect_sorted_rows(db["user_movie"]) == [(2, 1, 30, None)]
        and db["held_accounts"].isEmpty()
    )


def a_running_query_takes_in_its_own_changes(spark, folder, inbox, run):
    store = str(folder / "store")
    calls_df = stream_table(spark, inbox.folder, "user_calls")
    query = calls.stream_signups(
        calls_df, open_database(spark, inbox.folder), store, "10 milliseconds"
    )
    try:
        for seq, email in enumerate("cdc"):
            staging_file = folder / f"{seq}.parquet"
            pq.write_table(
                build_arrow_table(
                    "user_calls", sequence_calls([make_signup_call(email)], seq=seq)
                ),
                staging_file,
            )
            os.link(
                staging_file, f"{inbox.folder}/user_calls.parquet/{staging_file.name}"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(open_database(spark, store)["users"], "id", "email")[
        3:
    ] == [(4, "c"), (5, "d")]


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "story",
    [
        another_job_changes_the_accounts_between_runs,
        an_email_of_two_stored_users_is_free_once_both_have_left_it,
        a_waiting_watch_still_knows_its_user_batches_later,
        a_running_query_takes_in_its_own_changes,
    ],
)
def test_keyed_state_stays_consistent_with_store(spark, tmp_path, story):
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    users = [user(user_id, email=email) for user_id, email in enumerate("abb", 1)]
    parent_tables = {"director": [make_person(1)], "producer": [(1, "Studio")]}
    inbox = Inbox(
        write_export(tmp_path / "export", users=users, **parent_tables),
        tmp_path / "in",
        FEEDS,
    )

    def run_stream(**feeds):
        for feed, rows in feeds.items():
            sequenced_rows = [
                {"seq": 10 * inbox.delivered + n, **row} for n, row in enumerate(rows)
            ]
            inbox.deliver(feed, sequence_calls(sequenced_rows))
        streams.stream_all_calls(
            spark, inbox.folder, str(tmp_path / "store"), files_per_batch=1
        )
        return open_database(spark, str(tmp_path / "store"))

    story(spark, tmp_path, inbox, run_stream)


def test_crash_between_commit_and_change_feed_write_keeps_emails_unique(
    spark, empty, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("made-up crash")

    inbox = Inbox(empty, tmp_path / "inbox", ["user_calls"])
    store = str(tmp_path / "store")
    inbox.deliver("user_calls", sequence_calls([make_signup_call("a")], seq=1))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(ChangeFeed, "record", simulate_crash)
        streams.stream_signups(spark, inbox.folder, store)
    inbox.deliver(
        "user_calls", sequence_calls([make_signup_call("a"), make_signup_call("b")])
    )
    signups_df = streams.stream_signups(spark, inbox.folder, store)
    assert collect_sorted_rows(signups_df, "id", "email") == [(1, "a"), (3, "b")]
