"""Audience demographics, activity and retention metrics.

Watches are pre-aggregated to one row per user and movie, genre, day or month. Window functions run
only over a user's genres, days or months, so partitions stay small even for very active users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstats.database import Database
from watchstats.operators.reports import group_by_user_and_genre
from watchstats.plans.joins import hint_hash_join, lookup_join, union_all


def user_movie_activity(db: Database) -> DataFrame:
    """Compute `watches`, `minutes`, `ratings` and `score_sum` per user and movie in one shuffle."""
    watches = db["user_movie"].select("user_id", "movie_id", "seen_min")
    return (
        union_all([watches, db["movie_rate"]], fill=True)
        .groupBy("user_id", "movie_id")
        .agg(
            F.expr("count(seen_min) AS watches"),
            F.expr("coalesce(sum(seen_min), 0) AS minutes"),
            F.expr("count(rate) AS ratings"),
            F.expr("coalesce(sum(rate), 0) AS score_sum"),
        )
    )


def known_viewers(db: Database) -> DataFrame:
    """Return the distinct watched (`user_id`, `movie_id`) pairs whose user and movie both exist."""
    pairs = db["user_movie"].select("user_id", "movie_id")
    pairs = lookup_join(
        pairs, hint_hash_join(db.keyed("movie", "movie_id")), "movie_id", "left_semi"
    )
    return lookup_join(
        pairs, hint_hash_join(db.keyed("users", "user_id")), "user_id", "left_semi"
    ).distinct()


def user_activity_profile(db: Database) -> DataFrame:
    """Return each user's watch and rating metrics, including their longest daily watch streak.

    `blind_ratings` counts ratings for movies that the user never watched.
    """
    activity = (
        user_movie_activity(db)
        .groupBy("user_id")
        .agg(
            F.expr("sum(watches) AS watches"),
            F.expr("count_if(watches > 0) AS movies"),
            F.expr("sum(minutes) AS minutes"),
            F.expr("sum(ratings) AS ratings"),
            F.expr("try_divide(sum(score_sum), sum(ratings)) AS mean_score"),
            F.expr("sum(if(watches = 0, ratings, 0)) AS blind_ratings"),
        )
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    streak_id_sql = "unix_date(watch_date) - row_number() OVER (PARTITION BY user_id ORDER BY watch_date)"
    streak_stats = (
        _dated_watches(db)
        .select("user_id", "watch_date")
        .distinct()
        .selectExpr("*", f"{streak_id_sql} AS run")
        .groupBy("user_id", "run")
        .agg(
            F.expr("min(watch_date) AS first_day"),
            F.expr("max(watch_date) AS last_day"),
        )
        .groupBy("user_id")
        .agg(
            F.expr("min(first_day) AS first_watch"),
            F.expr("max(last_day) AS last_watch"),
            F.expr("max(datediff(last_day, first_day) + 1L) AS longest_streak"),
        )
    )
    return (
        db.keyed("users", "user_id")
        .join(activity, "user_id", "left")
        .join(streak_stats, "user_id", "left")
        .fillna(
            0,
            [
                "watches",
                "movies",
                "minutes",
                "longest_streak",
                "ratings",
                "blind_ratings",
            ],
        )
        .selectExpr(
            *(
                "user_id AS id",
                "watches",
                "movies",
                "minutes",
                "first_watch",
                "last_watch",
            ),
            *("longest_streak", "ratings", "mean_score", "blind_ratings"),
        )
    )


def audience_demographics(db: Database) -> DataFrame:
    """Aggregate watches, viewers and minutes by genre, gender and age decade, with all subtotals.

    `total_level` is a bitmask of the rolled-up dimensions: 4 for genre, 2 for gender and 1 for age.
    A user has one gender and age, so distinct viewers are additive over those two. Across genres,
    each user is counted in their first genre only. This avoids a distinct count per subtotal.
    """
    dimensions = ("genre", "gender", "age_decade")
    sum_exprs = (F.expr("sum(watches) AS watches"), F.expr("sum(minutes) AS minutes"))
    users = db.keyed("users", "user_id", "gender", "age - pmod(age, 10) AS age_decade")
    base_aggregates = (
        group_by_user_and_genre(db["user_movie"], db)
        .agg(F.expr("count(1) AS watches"), F.expr("sum(seen_min) AS minutes"))
        .join(users, "user_id")
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY user_id ORDER BY genre) AS nth_genre"
        )
        .groupBy(*dimensions)
        .agg(
            *sum_exprs,
            F.expr("count(1) AS viewers"),
            F.expr("count_if(nth_genre = 1) AS users"),
        )
    )
    return (
        base_aggregates.cube(*dimensions)
        .agg(
            *sum_exprs,
            F.expr("if(grouping(genre) = 1, sum(users), sum(viewers)) AS viewers"),
            F.expr("int(grouping_id()) AS total_level"),
        )
        .select("total_level", *dimensions, "watches", "viewers", "minutes")
    )


def retention_cohorts(db: Database) -> DataFrame:
    """Compute monthly retention, with cohorts defined by the month of each user's first watch."""
    user_months = _dated_watches(db).selectExpr(
        "user_id", "trunc(watch_date, 'month') AS month"
    )
    return (
        user_months.distinct()
        .selectExpr("*", "min(month) OVER (PARTITION BY user_id) AS cohort_month")
        .join(db.keyed("users", "user_id"), "user_id")
        .groupBy("cohort_month", "month")
        .agg(F.expr("count(1) AS active_users"))
        .selectExpr(
            "cohort_month",
            "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)"
            " AS month_offset",
            # Every user in a cohort is active in its first month, so the max is the cohort size.
            "max(active_users) OVER (PARTITION BY cohort_month) AS cohort_size",
            "active_users",
        )
        .selectExpr("*", "active_users / cohort_size AS retention")
    )


def _dated_watches(db: Database) -> DataFrame:
    return db["user_movie"].filter("watch_date IS NOT NULL")
