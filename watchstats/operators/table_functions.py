"""The standard reports as Spark SQL table functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from watchstats.database import Database
from watchstats.operators.reports import EACH, REPORTS
from watchstats.operators.totals import movies_with
from watchstats.plans.concurrency import map_together
from watchstats.plans.staging import stage
from watchstats.schema import MOVIE_AGGREGATE_COLUMNS
from watchstats.sources.store import (
    subscribe_to_store,
    open_store,
    unsubscribe_from_store,
)

# For each report that takes a key: its parameter, the parameter's type, and the output column
# that holds the key.
REPORT_KEYS = {
    "movie_viewers": ("movie_id", "BIGINT", "movie_id"),
    "watch_history": ("user_id", "BIGINT", "id"),
    "rated_history": ("user_id", "BIGINT", "id"),
    "director_filmography": ("director_id", "BIGINT", "id"),
    "actor_filmography": ("actor_id", "BIGINT", "id"),
    "producer_catalog": ("producer_id", "BIGINT", "id"),
    "genre_catalog": ("genre", "STRING", "genre"),
    "favorite_genre": ("user_id", "BIGINT", "id"),
}


def register_reports(db: Database) -> None:
    """Make every report callable in a FROM clause, for as long as the session lasts.

        SELECT * FROM acclaimed_movies()
        SELECT * FROM watch_history(user_id => 42)
        SELECT c.* FROM producers p, LATERAL producer_catalog(p.id) c

    A function is a filter over the report for all keys, which Spark inlines. So a constant key
    reaches the file scan, and a key from another table becomes one join, not one run per row.
    Totals that `db` does not store are summed once, here, so that no call has to. Registering again
    points the functions at the new `db`.
    """
    unsubscribe_from_store(db.spark)
    _register(
        db
        if _has_totals(db)
        else db.put(movie=stage(movies_with(db, *MOVIE_AGGREGATE_COLUMNS)))
    )


def serve_reports(spark: SparkSession, store: str) -> Database:
    """Like `register_reports`, for a store as it changes. Returns its present state.

    Whenever this application commits to the store, in a load or a stream, the functions move on to
    the new state. A query keeps the state in which it was written. After a load by another
    application, call this again. The store must keep its totals, as one from `create_store` does.
    """
    db = open_store(spark, store)
    if not _has_totals(db):
        raise ValueError(
            f"{store} does not store its movies' totals; make one with create_store"
        )
    subscribe_to_store(spark, store, _register)
    _register(db)
    return db


def _has_totals(db: Database) -> bool:
    return set(MOVIE_AGGREGATE_COLUMNS) <= set(db.tables["movie"].columns)


def _register(db: Database) -> None:
    def plan(report: Callable[..., DataFrame]) -> DataFrame:
        return report(db, EACH) if report.__name__ in REPORT_KEYS else report(db)

    # All plans are built first, so that the functions change over within moments of each other.
    for report, rows in zip(REPORTS, map_together(db.spark, plan, REPORTS)):
        name = report.__name__
        view = f"all_{report.__name__}"
        rows.createOrReplaceTempView(view)
        signature, body = "", f"SELECT * FROM {view}"
        if name in REPORT_KEYS:
            parameter, type_, column = REPORT_KEYS[name]
            signature = f"{parameter} {type_}"
            body += f" WHERE {view}.{column} = {name}.{parameter}"
        db.spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({signature}) RETURNS TABLE RETURN {body}"
        )
