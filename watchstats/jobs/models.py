"""Jobs that train a model on the tables in a folder and run batch inference."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from watchstats.database import Database
from watchstats.jobs import resolve_output_folder
from watchstats.models import segments, subscriptions, suspicious_raters
from watchstats.models.genres import suggest_genres
from watchstats.models.ratings import fit_rating_model
from watchstats.models.recommendations import fit_recommender
from watchstats.operators.calls import extract_insert_rows
from watchstats.plans.joins import lookup_join
from watchstats.schema import INSERT_CALLS
from watchstats.sources.store import commit, open_database, write_changes
from watchstats.sources.tables import read_calls

logger = logging.getLogger(__name__)


def predict_ratings(
    spark: SparkSession, source: str, calls: str | None = None
) -> DataFrame:
    """Predict each score in the rating calls with a model trained only on stored ratings."""
    db = open_database(spark, source)
    incoming_ratings = _read_incoming_rows(spark, calls or source, "movie_rate")
    incoming_ratings = lookup_join(
        incoming_ratings, db.keyed("users", "user_id"), "user_id", "left_semi"
    )
    return fit_rating_model(db).predict(
        incoming_ratings.select("seq", "pos", "user_id", "movie_id")
    )


def recommend_movies(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    calls: str | None = None,
) -> DataFrame:
    """Recommend ten unwatched movies per user and evaluate them against the watch calls.

    Writes the `recommendations` and `recommendation_hits` tables and logs the hit counts.
    """
    output = resolve_output_folder(spark, output)
    model = fit_recommender(open_database(spark, source))
    results = write_changes(
        Database(spark).put(recommendations=model.recommend()), output
    )
    hits = model.hits(
        results["recommendations"],
        _read_incoming_rows(spark, calls or source, "user_movie"),
    )
    results = commit(results.put(recommendation_hits=hits), output)
    logger.info(
        "%d hits, against %d for popularity", *results["recommendation_hits"].first()
    )
    return results["recommendations"]


def predict_subscription(spark: SparkSession, source: str) -> DataFrame:
    """Predict the probability that each user is a subscriber."""
    return subscriptions.predict_subscription(open_database(spark, source))


def infer_movie_genre(
    spark: SparkSession, source: str, calls: str | None = None
) -> DataFrame:
    """Return the supplied and predicted genre for each movie in the catalog calls."""
    new_movies = _read_incoming_rows(spark, calls or source, "movie")
    predictions = suggest_genres(open_database(spark, source)["movie"], new_movies)
    return predictions.select("seq", "genre", "suggested_genre")


def viewer_segments(spark: SparkSession, source: str) -> DataFrame:
    """Cluster viewers into eight segments by viewing preferences."""
    return segments.segment_viewers(open_database(spark, source))


def flag_suspicious_raters(spark: SparkSession, source: str) -> DataFrame:
    """Flag accounts that shift mean ratings through repeat ratings or rating unwatched movies."""
    return suspicious_raters.flag_suspicious_raters(open_database(spark, source))


def _read_incoming_rows(spark: SparkSession, calls: str, table: str) -> DataFrame:
    return extract_insert_rows(
        read_calls(spark, calls, INSERT_CALLS[table].feed), table
    )
