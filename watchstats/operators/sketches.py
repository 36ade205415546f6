"""Approximate metrics from mergeable sketches, where exact results would shuffle every watch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstats.database import Database
from watchstats.plans.joins import lookup_join

# HyperLogLog with 2^13 registers: about 1.1% standard error and at most 8 KB per sketch.
HLL_BITS = 13

# Limits the relative rank error of a quantile to 1/1000.
QUANTILE_ACCURACY = 1000

_HLL_SKETCH_SQL = f"hll_sketch_agg(user_id, {HLL_BITS}) AS sketch"


def approx_unique_viewers(db: Database) -> DataFrame:
    """Return exact watch counts and estimated distinct viewers per movie, director and producer.

    Watches are scanned once to build a sketch per movie. Director and producer sketches are the
    union of their movies' sketches, so a user who watched several of those movies counts once.
    """
    unpivot_sql = """
        stack(3, 'movie', movie_id, 'director', director_id, 'producer', producer_id)
        AS (scope, id)"""
    return (
        db["user_movie"]
        .groupBy("movie_id")
        .agg(F.expr("count(1) AS watches"), F.expr(_HLL_SKETCH_SQL))
        .join(db.keyed("movie", "movie_id", "director_id", "producer_id"), "movie_id")
        .selectExpr(unpivot_sql, "watches", "sketch")
        .groupBy("scope", "id")
        .agg(
            F.expr("sum(watches) AS watches"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS viewers"),
        )
    )


def approx_rolling_audience(db: Database, days: int = 28) -> DataFrame:
    """Return exact watch counts and estimated distinct viewers over a trailing window of `days`.

    There is one row per genre and date with at least one watch. The window runs over daily
    sketches, so its size is independent of the number of watches.
    """
    window_sql = (
        f"PARTITION BY genre ORDER BY unix_date(watch_date) RANGE {days - 1} PRECEDING"
    )
    dated_watches = db["user_movie"].filter("watch_date IS NOT NULL")
    return (
        lookup_join(dated_watches, db.keyed("movie", "movie_id", "genre"), "movie_id")
        .groupBy("genre", "watch_date")
        .agg(F.expr("count(1) AS watches"), F.expr(_HLL_SKETCH_SQL))
        .selectExpr(
            "genre",
            "watch_date",
            f"sum(watches) OVER ({window_sql}) AS watches",
            f"hll_sketch_estimate(hll_union_agg(sketch) OVER ({window_sql})) AS viewers",
        )
    )


def approx_completion_quantiles(
    db: Database, percentiles: tuple[int, ...] = (25, 50, 75, 95)
) -> DataFrame:
    """Return quantiles of the uncapped completion ratio per genre, as `p<percentile>` columns."""
    movies = db.keyed("movie", "movie_id", "genre", "duration").filter("duration > 0")
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx(
        F.expr("seen_min / duration"), probabilities, QUANTILE_ACCURACY
    )
    return (
        lookup_join(db["user_movie"], movies, "movie_id")
        .groupBy("genre")
        .agg(F.expr("count(1) AS watches"), quantiles.alias("quantiles"))
        .selectExpr(
            "genre",
            "watches",
            *(f"quantiles[{i}] AS p{p}" for i, p in enumerate(percentiles)),
        )
    )
