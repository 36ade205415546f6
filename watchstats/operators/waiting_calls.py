"""Buffer calls that arrive before the parent row they reference.

Ids are assigned sequentially, so a missing parent can still arrive only if its id exceeds the last
assigned id, or if it is a movie that is itself pending. Such calls are buffered in
`waiting_<table>`. All other rejects are final and are never reread. A mistyped id may never be
assigned, so calls that have been pending too long can be expired.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstats.database import Database
from watchstats.operators.integrity import check_references, get_last_id
from watchstats.operators.loads import REJECTED_PREFIX, revalidate_rejects
from watchstats.operators.user_changes import PARENT_FEEDS, apply_all_calls
from watchstats.plans.joins import lookup_join, union_all
from watchstats.plans.staging import stage
from watchstats.schema import FEEDS, INSERT_CALLS, TABLES, to_ddl

WAITING_PREFIX = "waiting_"

# Table where a stream caches the current accounts referenced by pending calls.
HELD_ACCOUNTS = "held_accounts"


def apply_or_hold(db: Database, feeds: Mapping[str, DataFrame]) -> Database:
    """Like `apply_all_calls`, but defer early-arriving calls until their parent row is loaded.

    As long as each feed is in `seq` order, the nine tables end up the same regardless of batching.
    """
    has_parent_feeds = any(feed in feeds for feed in PARENT_FEEDS)

    def defer_or_reject(
        db: Database, table: str, validated: DataFrame
    ) -> tuple[Database, DataFrame]:
        if has_parent_feeds and WAITING_PREFIX + table in db:
            validated = validated.unionByName(
                stage(revalidate_rejects(db, table, db[WAITING_PREFIX + table]))
            )
            db = db.drop(WAITING_PREFIX + table)
        invalid_calls = validated.filter("rule IS NOT NULL")
        if any(field.parent for field in TABLES[table]):
            early_calls = _find_early_arriving_calls(db, table, invalid_calls)
            db = db.append(
                WAITING_PREFIX + table,
                invalid_calls.join(early_calls, "seq", "left_semi"),
            )
            invalid_calls = invalid_calls.join(early_calls, "seq", "left_anti")
        return db.append(REJECTED_PREFIX + table, invalid_calls), validated

    if has_parent_feeds:
        # Pass an empty batch for feeds without new calls so their pending calls are retried.
        pending_feeds = {
            call.feed
            for table, call in INSERT_CALLS.items()
            if WAITING_PREFIX + table in db
        }
        empty_feeds = {
            feed: db.declare(feed, to_ddl(FEEDS[feed]))[feed].limit(0)
            for feed in pending_feeds
        }
        feeds = empty_feeds | dict(feeds)
    return apply_all_calls(db, feeds, settle=defer_or_reject)


def waiting_user_ids(db: Database) -> DataFrame:
    """Return the `user_id` of every pending watch and rating."""
    table_names = [
        WAITING_PREFIX + table
        for table in ("user_movie", "movie_rate")
        if WAITING_PREFIX + table in db
    ]
    empty_df = db.spark.range(0).limit(0).toDF("user_id")
    return union_all([empty_df, *(db[name].select("user_id") for name in table_names)])


def summarise_missing_parents(db: Database) -> DataFrame:
    """Count pending `calls` per table, column and missing id, with the earliest time as `since`."""
    columns = "column_name", "missing_id", "seq", "called_at"

    def find_orphans(table: str) -> DataFrame:
        violations = check_references(
            db[WAITING_PREFIX + table].filter("rule = 'reference'"), db, table
        )
        return violations.select(F.lit(table).alias("table_name"), *columns)

    empty_df = db.spark.range(0).selectExpr("''", "''", "id", "id", "timestamp(NULL)")
    return (
        union_all(
            [
                empty_df.toDF("table_name", *columns),
                *map(find_orphans, _waiting_tables(db)),
            ]
        )
        .groupBy("table_name", "column_name", "missing_id")
        .agg(F.expr("count(DISTINCT seq) AS calls"), F.expr("min(called_at) AS since"))
    )


def give_up_waiting(db: Database, cutoff: date) -> tuple[Database, Database]:
    """Expire pending calls made before `cutoff` (UTC). Returns `db` and the new rejects by table.

    Expired rows keep their `rule`, so `retry_rejects` can still load them if the parent arrives.
    Calls without a timestamp stay pending. A call that depends on an expired movie is rejected by
    the next batch that contains user or catalog calls.
    """
    is_expired = (
        F.col("called_at") < datetime.combine(cutoff, time(), UTC)
    ).eqNullSafe(True)
    expired_db = Database(db.spark)
    for table in _waiting_tables(db):
        pending_calls = db[WAITING_PREFIX + table]
        expired_db = expired_db.append(
            REJECTED_PREFIX + table, pending_calls.filter(is_expired)
        )
        db = db.append(REJECTED_PREFIX + table, pending_calls.filter(is_expired))
        db = db.put(**{WAITING_PREFIX + table: pending_calls.filter(~is_expired)})
    if HELD_ACCOUNTS in db:
        pending_user_ids = waiting_user_ids(db).toDF("id").distinct()
        db = db.put(
            **{
                HELD_ACCOUNTS: db[HELD_ACCOUNTS].join(
                    pending_user_ids, "id", "left_semi"
                )
            }
        )
    return db, expired_db


def _waiting_tables(db: Database) -> list[str]:
    return [table for table in INSERT_CALLS if WAITING_PREFIX + table in db]


def _find_early_arriving_calls(
    db: Database, table: str, rejects: DataFrame
) -> DataFrame:
    orphans = rejects.filter("rule = 'reference'")
    conditions = [
        f"{field.name} > {get_last_id(db, field.parent)}"
        for field in TABLES[table]
        if field.parent
    ]
    if table != "movie" and WAITING_PREFIX + "movie" in db:
        pending_movies = db.keyed(
            WAITING_PREFIX + "movie", "movie_id", "true AS movie_waits"
        )
        orphans = lookup_join(orphans, pending_movies, "movie_id", "left")
        conditions = [*conditions, "movie_waits"]
    return orphans.filter(" OR ".join(conditions)).select("seq")
