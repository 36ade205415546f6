"""Build the activity log: one row per accepted watch or rating, with its ingestion date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchstats.functions.dates import load_day, utc_day


def log_watches(watches: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return `watch` log rows dated `as_of`, else `called_at`, else today. Supports streaming."""
    return _entries(watches, "watch", as_of)


def log_ratings(ratings: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return one `rate` log row per rating, dated as in `log_watches`. The score is not logged."""
    return _entries(ratings, "rate", as_of)


def build_activity_log(
    watches: DataFrame, ratings: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return the union of the watch and rating log rows."""
    return log_watches(watches, as_of).unionByName(log_ratings(ratings, as_of))


def count_log_rows_by_movie(log: DataFrame) -> DataFrame:
    """Count log rows per movie, returning the columns `id` and `logged`."""
    return log.groupBy("movie_id").count().toDF("id", "logged")


def daily_log_summary(watches: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count entries, distinct users and movies, and late-arriving watches per day and action."""
    entries = _entries(watches, "watch", None, "watch_date").unionByName(
        log_ratings(ratings), allowMissingColumns=True
    )
    return entries.groupBy("log_date", "actions").agg(
        F.expr("count(1) AS entries"),
        F.expr("count(DISTINCT user_id) AS active_users"),
        F.expr("count(DISTINCT movie_id) AS movies"),
        F.expr("count_if(watch_date < log_date) AS backdated"),
    )


def _entries(
    facts: DataFrame, action: str, as_of: date | None, *extra_cols: str
) -> DataFrame:
    log_date = _log_date(facts, as_of).alias("log_date")
    return facts.select(
        "user_id", "movie_id", F.lit(action).alias("actions"), log_date, *extra_cols
    )


def _log_date(facts: DataFrame, as_of: date | None) -> Column:
    if as_of is None and "called_at" in facts.columns:
        return F.coalesce(utc_day("called_at"), load_day(None))
    return load_day(as_of)
