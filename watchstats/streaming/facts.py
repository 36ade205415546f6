"""Incrementally maintained views over the streams of accepted watches and ratings.

Totals by movie use Spark's built-in streaming aggregations. Totals by day and genre need a join
to `movie`, and a stateful query cannot split a skewed join partition. They are therefore aggregated
per micro-batch, where adaptive query execution handles skew, and merged into a small stored table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchstats.database import Database
from watchstats.functions.means import rounded_mean
from watchstats.operators.activity_log import build_activity_log
from watchstats.operators.totals import score_totals, watch_counts
from watchstats.plans.joins import lookup_join, null_safe_equal
from watchstats.plans.ordering import top_n_per_group
from watchstats.plans.staging import stage
from watchstats.streaming.matching import match_ratings_to_watches
from watchstats.streaming.sinks import (
    start_parquet_sink,
    into_store,
    start_upsert_sink,
    compact_upserts,
)


def stream_activity_log(
    watches: DataFrame,
    ratings: DataFrame,
    output: str,
    as_of: date | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append a row per watch and rating to `<output>/user_log`, dated `as_of` or on arrival."""
    return start_parquet_sink(
        build_activity_log(watches, ratings, as_of), "user_log", output, interval
    )


def stream_watched_and_rated(
    watches: DataFrame, ratings: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append each distinct score to `<output>/watched_and_rated` once its movie is watched too.

    Either side may come first, by any length of time. Only first sightings are kept, so repeats
    add nothing to the state, however often they come.
    """
    return start_parquet_sink(
        match_ratings_to_watches(watches, ratings),
        "watched_and_rated",
        output,
        interval,
    )


def stream_attendance(
    watches: DataFrame, store: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the `attendance` table: the watch count per movie id."""
    return start_upsert_sink(
        watch_counts(watches), "attendance", ["movie_id"], store, interval
    )


def stream_ratings(
    ratings: DataFrame, store: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the `ratings` table: the count and mean per movie id. Only the output is rounded."""
    mean_rating = rounded_mean("score_sum", "ratings").alias("rate")
    rating_stats = score_totals(ratings).select("movie_id", "ratings", mean_rating)
    return start_upsert_sink(rating_stats, "ratings", ["movie_id"], store, interval)


def stream_top_movies(
    watches: DataFrame,
    catalog: Database,
    store: str,
    n: int = 3,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the `top_movies` table: the `n` most watched per genre, with overall top-`n` ranks.

    Counts only increase, so each ranking needs only the previous one and the movies in the batch.
    """
    genres = catalog.keyed("movie", "movie_id", "genre")
    sort_order = [F.desc("attendee"), F.asc("movie_id")]

    def update_ranking(db: Database, counts: DataFrame) -> Database:
        candidates = (
            genres.join(stage(counts), "movie_id")
            .unionByName(db["top_movies"].select("movie_id", "genre", "attendee"))
            .groupBy("movie_id", "genre")
            .agg(F.expr("max(attendee) AS attendee"))
        )
        ranking = stage(
            top_n_per_group(candidates, "genre", "attendee DESC, movie_id", n)
        )
        overall_rank = (
            F.row_number().over(Window.orderBy(*sort_order)).alias("overall_place")
        )
        top_overall = (
            ranking.orderBy(*sort_order).limit(n).select("movie_id", overall_rank)
        )
        ranking = ranking.join(top_overall, "movie_id", "left")
        return db.put(top_movies=ranking.select(db["top_movies"].columns))

    schema = (
        "genre string, place int, movie_id bigint, attendee bigint, overall_place int"
    )
    initial = Database(catalog.spark).declare("top_movies", schema)
    return into_store(
        watch_counts(watches), "top_movies", store, initial, update_ranking, interval
    )


def stream_daily_genre_watches(
    watches: DataFrame, catalog: Database, store: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the `daily_genre_watches` table. Late watches always update their event date."""
    name = "daily_genre_watches"
    key = ["watch_date", "genre"]
    genres = catalog.keyed("movie", "movie_id", "genre")

    def upsert_batch(db: Database, batch: DataFrame) -> Database:
        batch_totals = (
            lookup_join(batch, genres, "movie_id")
            .groupBy(key)
            .agg(F.expr("count(1) AS watches"), F.expr("sum(seen_min) AS minutes"))
        )
        totals = _add_stored_totals(stage(batch_totals), db[name], key)
        return compact_upserts(db.upsert(name, totals, key), name)

    schema = "watch_date date, genre string, watches bigint, minutes bigint"
    initial = Database(catalog.spark).declare(name, schema)
    return into_store(watches, name, store, initial, upsert_batch, interval)


def _add_stored_totals(
    batch_totals: DataFrame, stored_totals: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Sum the batch and stored totals by `key`, for only the keys present in the batch."""
    matched_totals = stored_totals.alias("old").join(
        batch_totals.select(*key).alias("new"),
        null_safe_equal("old", "new", key),
        "left_semi",
    )
    sums = [F.sum(name).alias(name) for name in batch_totals.columns if name not in key]
    return batch_totals.unionByName(matched_totals).groupBy(*key).agg(*sums)
