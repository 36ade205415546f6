"""Streaming loads that run raw calls through the batch operators, one commit per micro-batch.

Facts, rejects, log and totals are committed atomically, so they stay consistent even right after
a crash. Accounts and emails come from keyed state, so no batch scans `users`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from watchstats.database import Database
from watchstats.operators.activity_log import count_log_rows_by_movie
from watchstats.operators.calls import parse_insert_calls
from watchstats.operators.loads import add_users, load_dataset
from watchstats.operators.totals import SCORE_TOTALS, store_totals
from watchstats.operators.user_changes import (
    EDIT_VERSIONS,
    PARENT_FEEDS,
    SIGNUPS,
    merge_edits,
    ensure_edit_versions,
)
from watchstats.operators.waiting_calls import apply_or_hold
from watchstats.schema import MOVIE_AGGREGATE_COLUMNS
from watchstats.streaming.accounts import AccountState, Feeds
from watchstats.streaming.sinks import compact_upserts

# Table of per-movie counts of the log rows added by each micro-batch.
STREAMED_LOG = "streamed_log"


def stream_signups(
    calls: DataFrame, initial: Database, store: str, interval: str | None = None
) -> StreamingQuery:
    """Insert users from calls that arrive in `seq` order. No id or email is assigned twice."""

    def apply_signups(db: Database, batch: Feeds) -> Database:
        result = add_users(db, batch["user_calls"])
        return result.db.append(SIGNUPS, result.accepted.select("id", "seq"))

    initial = initial.declare(SIGNUPS, "id bigint, seq bigint")
    feeds = {"user_calls": parse_insert_calls(calls, "users").drop("bad_date")}
    return AccountState().into_store(
        feeds, "signups", store, initial, apply_signups, interval
    )


def stream_user_edits(
    calls: DataFrame, initial: Database, store: str, interval: str | None = None
) -> StreamingQuery:
    """Merge name and age edits into users. The highest `seq` wins, regardless of arrival order.

    The state tracks the latest `seq` per column for each account.
    """

    def apply_edits(db: Database, batch: Feeds) -> Database:
        return merge_edits(db, batch["user_calls"]).db

    state = AccountState(beside=(EDIT_VERSIONS,), emails=False)
    feeds = {"user_calls": calls}
    return state.into_store(
        feeds, "user_edits", store, ensure_edit_versions(initial), apply_edits, interval
    )


def stream_calls(
    feeds: Feeds, initial: Database, store: str, interval: str | None = None
) -> StreamingQuery:
    """Apply any of the four call feeds, keyed by name, to the nine tables as the calls arrive.

    The feeds run as one query, so the store has a single writer. Within a micro-batch, account
    changes are applied first, and parents before children. A call whose parent may arrive in a
    later batch is deferred, so results do not depend on batch boundaries. Account and catalog
    calls must arrive in `seq` order; watches and ratings may arrive in any order.
    """
    has_parent_feeds = any(name in feeds for name in PARENT_FEEDS)
    apply = apply_or_hold if has_parent_feeds else load_dataset

    def apply_calls(db: Database, batch: Feeds) -> Database:
        new_parts = slice(len(db.tables["user_log"].parts), None)
        db = apply(db, batch)
        db = compact_upserts(db, "movie", SCORE_TOTALS)
        return db.append(
            STREAMED_LOG, count_log_rows_by_movie(db.rows_in("user_log", new_parts))
        )

    initial = store_totals(initial, *MOVIE_AGGREGATE_COLUMNS).drop(STREAMED_LOG)
    state = AccountState(emails="user_calls" in feeds, waits=has_parent_feeds)
    return state.into_store(feeds, "calls", store, initial, apply_calls, interval)


def streamed_log_counts(db: Database) -> DataFrame:
    """Count the log rows that `stream_calls` added to this store per movie `id`, as `logged`."""
    batch_counts = (
        db[STREAMED_LOG]
        if STREAMED_LOG in db
        else count_log_rows_by_movie(db["user_log"].limit(0))
    )
    return batch_counts.groupBy("id").sum("logged").toDF("id", "logged")
