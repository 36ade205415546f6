"""Analytics jobs: scorecards, audience metrics, actor network analysis and approximate metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchstats.database import Database
from watchstats.jobs.loads import get_accepted_rows
from watchstats.operators import (
    activity_log,
    audience,
    co_watching,
    network,
    scorecards,
    similar_audiences,
    sketches,
)
from watchstats.sources.store import open_database


def movie_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Return each movie's audience, viewing time, cast size and ratings."""
    return scorecards.movie_scorecard(open_database(spark, source))


def fair_ratings(spark: SparkSession, source: str) -> DataFrame:
    """Return each movie's rating and a Bayesian average with one vote per actual viewer."""
    return scorecards.fair_ratings(open_database(spark, source))


def talent_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Return movie, watch and rating metrics for every director, actor and producer."""
    return scorecards.talent_scorecard(open_database(spark, source))


def genre_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank genres by watch count, including their distinct viewers and mean score."""
    return scorecards.genre_ranking(open_database(spark, source))


def weekly_genre_charts(spark: SparkSession, source: str) -> DataFrame:
    """Return the three most watched movies per genre and week."""
    return scorecards.weekly_genre_charts(open_database(spark, source))


def rating_trajectory(
    spark: SparkSession, source: str, calls: str | None = None
) -> DataFrame:
    """Return each movie's running average rating after every valid rating in the calls."""
    db = open_database(spark, source)
    return scorecards.rating_trajectory(
        db, get_accepted_rows(db, "movie_rate", calls or source)
    )


def report_changes(
    spark: SparkSession, source: str, calls: str | None = None
) -> DataFrame:
    """Return movies the calls would add to or remove from the acclaimed and well-attended lists."""
    db = open_database(spark, source)
    return scorecards.report_changes(db, *_get_accepted_activity(db, calls or source))


def daily_log_summary(
    spark: SparkSession, source: str, calls: str | None = None
) -> DataFrame:
    """Aggregate the log entries that the calls would add, by day and action."""
    db = open_database(spark, source)
    return activity_log.daily_log_summary(*_get_accepted_activity(db, calls or source))


def user_activity_profile(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each user's watch and rating activity."""
    return audience.user_activity_profile(open_database(spark, source))


def audience_demographics(spark: SparkSession, source: str) -> DataFrame:
    """Return a cube of audience metrics by genre, gender and age, including all subtotals."""
    return audience.audience_demographics(open_database(spark, source))


def retention_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly viewer retention, with cohorts defined by month of first watch."""
    return audience.retention_cohorts(open_database(spark, source))


def co_watched_movies(spark: SparkSession, source: str) -> DataFrame:
    """Return each movie's top five co-watched movies, ranked by shared viewers."""
    return co_watching.co_watched_movies(open_database(spark, source))


def frequent_costars(spark: SparkSession, source: str) -> DataFrame:
    """Find pairs of actors with at least two movies in common."""
    return network.frequent_costars(open_database(spark, source))


def costar_components(spark: SparkSession, source: str) -> DataFrame:
    """Find the connected components of the co-star graph."""
    return network.costar_components(open_database(spark, source))


def actor_separation(spark: SparkSession, source: str) -> DataFrame:
    """Compute each actor's degree of separation from the actor with the most credits."""
    return network.actor_separation(open_database(spark, source))


def actor_influence(spark: SparkSession, source: str) -> DataFrame:
    """Compute each credited actor's PageRank in the actor-movie graph."""
    return network.actor_influence(open_database(spark, source))


def approx_unique_viewers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct viewers per movie, director and producer."""
    return sketches.approx_unique_viewers(open_database(spark, source))


def approx_rolling_audience(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct viewers per genre and day over a rolling 28-day window."""
    return sketches.approx_rolling_audience(open_database(spark, source))


def approx_completion_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate quantiles of the completion ratio (minutes watched / duration) per genre."""
    return sketches.approx_completion_quantiles(open_database(spark, source))


def approx_similar_audiences(spark: SparkSession, source: str) -> DataFrame:
    """Find pairs of movies whose audiences have a Jaccard similarity of at least 0.5."""
    return similar_audiences.approx_similar_audiences(open_database(spark, source))


def _get_accepted_activity(db: Database, calls: str) -> tuple[DataFrame, DataFrame]:
    return get_accepted_rows(db, "user_movie", calls), get_accepted_rows(
        db, "movie_rate", calls
    )
