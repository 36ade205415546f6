"""Per-movie aggregates: watch count (`attendee`) and mean score (`rate`).

Both include duplicate rows and default to 0 when there are no rows. A store persists them as
columns of `movie` and updates them incrementally with each batch. If `movie` lacks them, as in an
export, they are computed from the fact tables on demand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstats.database import Database
from watchstats.functions.means import rounded_mean
from watchstats.plans.staging import stage
from watchstats.schema import MOVIE_AGGREGATE_COLUMNS, get_column_names

# Table that stores each movie's exact score sum and count in addition to the rounded rate,
# so that a new batch never has to rescan existing ratings.
SCORE_TOTALS = "score_totals"


def watch_counts(watches: DataFrame) -> DataFrame:
    """Count watches per `movie_id` as `attendee`. Accepts batch or streaming input."""
    return watches.groupBy("movie_id").agg(F.expr("count(1) AS attendee"))


def score_totals(ratings: DataFrame) -> DataFrame:
    """Compute `ratings` and `score_sum` per `movie_id`. Accepts batch or streaming input."""
    return ratings.groupBy("movie_id").agg(
        F.expr("count(1) AS ratings"), F.expr("sum(rate) AS score_sum")
    )


def stored_score_totals(db: Database) -> DataFrame:
    """Return the stored score totals, or compute them from `movie_rate` if `db` has none."""
    return db[SCORE_TOTALS] if SCORE_TOTALS in db else score_totals(db["movie_rate"])


def add_scores(totals: DataFrame, new_ratings: DataFrame) -> DataFrame:
    """Return updated score totals for only the movies in `new_ratings`."""
    deltas = score_totals(new_ratings)
    affected_totals = totals.join(deltas, "movie_id", "left_semi")
    return (
        deltas.unionByName(affected_totals)
        .groupBy("movie_id")
        .agg(F.expr("sum(ratings) AS ratings"), F.expr("sum(score_sum) AS score_sum"))
    )


def update_attendance(movies: DataFrame, new_watches: DataFrame) -> DataFrame:
    """Increment each movie's `attendee` by its number of new watches."""
    deltas = watch_counts(new_watches).toDF("id", "_added")
    new_count = F.expr("attendee + coalesce(_added, 0)")
    return (
        movies.join(deltas, "id", "left")
        .withColumn("attendee", new_count)
        .drop("_added")
    )


def update_ratings(movies: DataFrame, totals: DataFrame) -> DataFrame:
    """Recompute `rate` for the movies in `totals`, leaving other movies unchanged."""
    rates = totals.select("movie_id", rounded_mean("score_sum", "ratings")).toDF(
        "id", "_rate"
    )
    new_rate = F.expr("coalesce(_rate, rate)")
    return movies.join(rates, "id", "left").withColumn("rate", new_rate).drop("_rate")


def movies_with(
    db: Database, *aggregates: str, needed: DataFrame | None = None
) -> DataFrame:
    """Return `movie` with the given aggregates, reading fact tables only for missing ones.

    If `needed` ids are given, other movies may be omitted. Staging the ids gives Spark their size:
    for a small set it filters the facts during the scan, and otherwise it aggregates them first.
    """
    missing_columns = set(aggregates) - set(db["movie"].columns)
    ids = stage(needed.distinct()) if missing_columns and needed is not None else None

    def filter_by_ids(df: DataFrame, key: str) -> DataFrame:
        return df if ids is None else df.join(ids.toDF(key), key, "left_semi")

    movies = filter_by_ids(db["movie"], "id")
    if "attendee" in missing_columns:
        counts = filter_by_ids(watch_counts(db["user_movie"]), "movie_id").toDF(
            "id", "attendee"
        )
        movies = movies.join(counts, "id", "left").fillna(0, "attendee")
    if "rate" in missing_columns:
        scores = filter_by_ids(stored_score_totals(db), "movie_id")
        movies = update_ratings(movies.selectExpr("*", "0D AS rate"), scores)
    return movies


def store_totals(db: Database, *aggregates: str) -> Database:
    """Add the given aggregates as columns of `movie`, to be maintained by subsequent loads."""
    if "rate" in aggregates and SCORE_TOTALS not in db:
        db = db.put(**{SCORE_TOTALS: stage(score_totals(db["movie_rate"]))})
    if set(aggregates) <= set(db["movie"].columns):
        return db
    movies = movies_with(db, *aggregates)
    return db.put(
        movie=movies.select(
            [c for c in get_column_names("movie") if c in movies.columns]
        )
    )


def refresh_totals(
    db: Database, watches: DataFrame | None, ratings: DataFrame | None
) -> Database:
    """Incrementally update the stored aggregates. Call this before appending the new facts.

    Only movies whose aggregates changed are upserted.
    """
    stored_columns = [
        column for column in MOVIE_AGGREGATE_COLUMNS if column in db["movie"].columns
    ]
    if not stored_columns or (watches is None and ratings is None):
        return db
    movies = db["movie"].withColumn("_before", F.struct(*stored_columns))
    if watches is not None and "attendee" in stored_columns:
        movies = update_attendance(movies, watches)
    if ratings is not None and "rate" in stored_columns:
        db = store_totals(db, "rate")
        totals = add_scores(db[SCORE_TOTALS], ratings)
        db = db.upsert(SCORE_TOTALS, totals, ["movie_id"])
        movies = update_ratings(movies, totals)
    changed_movies = movies.filter(F.struct(*stored_columns) != F.col("_before")).drop(
        "_before"
    )
    return db.upsert("movie", changed_movies, ["id"])


def backfill_movie_totals(db: Database, new_movies: DataFrame) -> DataFrame:
    """Backfill aggregates for new movies from any stored facts that already reference their ids.

    An export can contain such orphaned facts. New movies have the highest ids, so Parquet min/max
    statistics let the scan skip the remaining data.
    """
    if not set(MOVIE_AGGREGATE_COLUMNS) & set(db["movie"].columns):
        return new_movies
    in_new_id_range = F.col("movie_id") >= new_movies.select(F.min("id")).scalar()
    if "attendee" in db["movie"].columns:
        new_movies = update_attendance(
            new_movies, db["user_movie"].filter(in_new_id_range)
        )
    if "rate" in db["movie"].columns:
        new_movies = update_ratings(
            new_movies, stored_score_totals(db).filter(in_new_id_range)
        )
    return stage(new_movies)


def retract_totals(db: Database, watches: DataFrame, ratings: DataFrame) -> Database:
    """Subtract facts that are about to be deleted from the aggregates, which `db` must store."""
    retracted_scores = score_totals(ratings).toDF("movie_id", "lost", "lost_sum")
    scores = (
        db[SCORE_TOTALS]
        .join(retracted_scores, "movie_id", "left")
        .withColumns(
            {
                "ratings": F.expr("ratings - coalesce(lost, 0)"),
                "score_sum": F.expr("score_sum - coalesce(lost_sum, 0)"),
            }
        )
    )
    # Clamp the count to at least 1 so a movie with no remaining ratings gets a rate of 0.
    affected_totals = scores.filter("lost > 0").withColumn(
        "ratings", F.expr("greatest(ratings, 1)")
    )
    movies = (
        update_ratings(db["movie"], affected_totals)
        .join(watch_counts(watches).toDF("id", "_lost"), "id", "left")
        .withColumn("attendee", F.expr("attendee - coalesce(_lost, 0)"))
    )
    remaining_totals = scores.filter("ratings > 0").drop("lost", "lost_sum")
    return db.put(movie=movies.drop("_lost"), **{SCORE_TOTALS: remaining_totals})
