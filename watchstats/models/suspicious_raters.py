"""Detect accounts that distort mean ratings.

A movie's `rate` averages every score, so an account can manipulate it by rating repeatedly or by
rating without watching. One rating per watched movie is considered legitimate; any other ratings
count as *excess*.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstats.database import Database
from watchstats.operators.audience import user_movie_activity
from watchstats.operators.totals import stored_score_totals
from watchstats.plans.joins import lookup_join
from watchstats.plans.staging import stage

# With fewer other ratings than this, even a single legitimate score shifts the mean.
MIN_OTHER_RATINGS = 3


def build_rater_profiles(db: Database) -> DataFrame:
    """Compute rating anomaly metrics for each stored user who rated a stored movie.

    * `blind_ratings`: number of ratings for movies they never watched.
    * `repeat_ratings`: number of ratings after the first for movies they did watch.
    * `distortion`: total absolute change in movie means if their excess ratings were removed.
    * `worst_movie_id`, `worst_shift`: the most affected movie and the signed shift in its mean.
    * `surprise`: z-score of their excess rating count, given the global rate of excess ratings.
    """
    movie_stats = (
        stored_score_totals(db)
        .selectExpr("movie_id", "ratings AS all_ratings", "score_sum / ratings AS mean")
        .join(db.keyed("movie", "movie_id"), "movie_id")
    )
    raw_shift_sql = "excess * (score_sum / ratings - mean) / (all_ratings - excess)"
    shift_sql = f"if(all_ratings - excess >= {MIN_OTHER_RATINGS}, {raw_shift_sql}, 0)"
    profiles = stage(
        lookup_join(
            user_movie_activity(db).filter("ratings > 0"), movie_stats, "movie_id"
        )
        .selectExpr("*", "ratings - int(watches > 0) AS excess")
        .selectExpr("*", f"{shift_sql} AS shift")
        .groupBy("user_id")
        .agg(
            F.expr("sum(ratings) AS ratings"),
            F.expr("sum(if(watches = 0, excess, 0)) AS blind_ratings"),
            F.expr("sum(if(watches > 0, excess, 0)) AS repeat_ratings"),
            F.expr("sum(abs(shift)) AS distortion"),
            F.expr(
                "max(if(shift != 0, struct(abs(shift), movie_id, shift), NULL)) AS worst"
            ),
        )
        .join(db.keyed("users", "user_id"), "user_id")
    )
    excess = F.expr("blind_ratings + repeat_ratings")
    ratings = F.col("ratings")
    total_excess, total_ratings = (
        profiles.agg(F.sum(excess), F.sum(ratings)).fillna(0).first()
    )
    base_rate = (total_excess + 1) / (total_ratings + 2)
    z_score = (excess - base_rate * ratings) / F.sqrt(
        base_rate * (1 - base_rate) * ratings
    )
    return profiles.select(
        *profiles.drop("worst").columns,
        F.col("worst.movie_id").alias("worst_movie_id"),
        F.col("worst.shift").alias("worst_shift"),
        z_score.alias("surprise"),
    )


def flag_suspicious_raters(
    db: Database, min_z_score: float = 3.0, min_distortion: float = 0.1
) -> DataFrame:
    """Return raters whose excess ratings meet both the z-score and distortion thresholds.

    `reason` gives the main source of the excess: `repeats` or `unwatched`.
    """
    flagged = build_rater_profiles(db).filter(
        (F.col("surprise") >= min_z_score) & (F.col("distortion") >= min_distortion)
    )
    return flagged.selectExpr(
        "*", "if(repeat_ratings >= blind_ratings, 'repeats', 'unwatched') AS reason"
    )
