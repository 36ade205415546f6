"""Performance metrics for movies, genres and talent, and how they change with new activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstats.database import Database
from watchstats.functions.dates import week_start
from watchstats.functions.means import mean_ceiling, rounded_mean, to_tenths
from watchstats.operators.audience import user_movie_activity
from watchstats.operators.reports import ACCLAIMED_RATE, group_by_user_and_genre
from watchstats.operators.totals import (
    add_scores,
    movies_with,
    stored_score_totals,
    update_attendance,
    update_ratings,
)
from watchstats.plans.joins import lookup_join, union_all
from watchstats.plans.ordering import running_totals, top_n_per_group, with_rank
from watchstats.plans.staging import stage


def movie_scorecard(db: Database) -> DataFrame:
    """Summarize each movie's audience, viewing time, cast size and ratings.

    Anyone can rate a movie, so `viewer_rate` averages only the scores from users who
    watched it. It is null if there are none.
    """
    activity = (
        user_movie_activity(db)
        .groupBy("movie_id")
        .agg(
            F.expr("sum(watches) AS attendee"),
            F.expr("count_if(watches > 0) AS viewers"),
            F.expr("sum(minutes) AS minutes"),
            F.expr("sum(ratings) AS ratings"),
            F.expr("sum(score_sum) AS score_sum"),
            F.expr("sum(if(watches > 0, ratings, 0)) AS viewer_ratings"),
            F.expr("sum(if(watches > 0, score_sum, 0)) AS viewer_sum"),
        )
    )
    watch_time_counts = db["user_movie"].groupBy("movie_id", "seen_min").count()
    completions = (
        lookup_join(
            watch_time_counts, db.keyed("movie", "movie_id", "duration"), "movie_id"
        )
        .groupBy("movie_id")
        .agg(F.expr("sum(if(seen_min >= duration, count, 0)) AS finished"))
    )
    cast_sizes = (
        db["movie_actor"]
        .groupBy("movie_id")
        .agg(F.expr("count(DISTINCT actor_id) cast_size"))
    )
    return (
        db.keyed("movie", "movie_id", "name")
        .join(activity, "movie_id", "left")
        .join(completions, "movie_id", "left")
        .join(cast_sizes, "movie_id", "left")
        .withColumn("rate", rounded_mean("score_sum", "ratings"))
        .fillna(0)
        .select(
            F.expr("movie_id AS id"),
            *(
                "name",
                "attendee",
                "viewers",
                "minutes",
                "finished",
                "cast_size",
                "ratings",
                "rate",
            ),
            rounded_mean("viewer_sum", "viewer_ratings").alias("viewer_rate"),
        )
    )


def fair_ratings(db: Database, prior_votes: int = 10) -> DataFrame:
    """Return each movie's `rate` and `fair_rate`, a Bayesian average that limits any one user's weight.

    Only users who watched the movie vote, each once, with the mean of their scores for it. Every
    movie also gets `prior_votes` votes at the global mean, so a few high scores cannot rank it first.
    """
    vote_totals = stage(
        user_movie_activity(db)
        .filter("watches > 0 AND ratings > 0")
        .groupBy(F.expr("movie_id AS id"))
        .agg(
            F.expr("count(1) AS voters"), F.expr("sum(score_sum / ratings) AS vote_sum")
        )
    )
    global_mean = vote_totals.selectExpr("sum(vote_sum) / sum(voters)").scalar()
    bayesian_avg = F.try_divide(
        F.col("vote_sum") + prior_votes * global_mean, F.col("voters") + prior_votes
    )
    movies = (
        movies_with(db, "rate")
        .join(vote_totals, "id", "left")
        .fillna(0, ["voters", "vote_sum"])
    )
    return movies.select(
        "id", "name", "rate", "voters", bayesian_avg.alias("fair_rate")
    )


def talent_scorecard(db: Database) -> DataFrame:
    """Summarize distinct movies, watches, mean rating and best movie per director, actor and producer."""
    movies = stage(
        movies_with(db, "attendee", "rate").select(
            F.expr("id AS movie_id"),
            *("director_id", "producer_id", "attendee"),
            to_tenths("rate").alias("tenths"),
        )
    )
    movie_columns = ("movie_id", "attendee", "tenths")
    unpivot_roles = (
        "stack(2, 'director', director_id, 'producer', producer_id) AS (role, id)"
    )
    actor_movies = lookup_join(db["movie_actor"].distinct(), movies, "movie_id")
    talent_stats = (
        movies.selectExpr(unpivot_roles, *movie_columns)
        .unionByName(
            actor_movies.selectExpr("'actor' AS role", "actor_id AS id", *movie_columns)
        )
        .groupBy("role", "id")
        .agg(
            F.expr("count(1) AS movies"),
            F.expr("sum(attendee) AS attendee"),
            F.expr("sum(tenths) / (10 * count(1)) AS mean_rate"),
            F.expr("min(struct(-tenths, movie_id)).movie_id AS best_movie_id"),
        )
    )
    all_talent = union_all(
        db[role].selectExpr(f"'{role}' AS role", "id")
        for role in ("director", "actor", "producer")
    )
    return all_talent.join(talent_stats, ["role", "id"], "left").fillna(
        0, ["movies", "attendee"]
    )


def genre_ranking(db: Database) -> DataFrame:
    """Rank genres by total watches, with their movie count, distinct viewers and mean score."""
    genres = db.keyed("movie", "movie_id", "genre")
    per_movie = genres.join(stored_score_totals(db), "movie_id", "left")
    per_viewer = group_by_user_and_genre(db["user_movie"], db).agg(
        F.expr("count(1) AS watches")
    )
    summary = (
        union_all([per_movie, per_viewer], fill=True)
        .groupBy("genre")
        .agg(
            F.expr("count(movie_id) AS movies"),
            F.expr("coalesce(sum(watches), 0) AS attendee"),
            F.expr("count(user_id) AS viewers"),
            F.expr("sum(score_sum) / sum(ratings) AS mean_score"),
        )
    )
    return with_rank(stage(summary), "attendee")


def weekly_genre_charts(db: Database, n: int = 3) -> DataFrame:
    """Return the `n` most watched movies per genre and week, with the previous week's watch count."""
    previous_week_window = (
        "PARTITION BY movie_id ORDER BY unix_date(week_start) "
        "RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING"
    )
    weekly = (
        db["user_movie"]
        .filter("watch_date IS NOT NULL")
        .groupBy("movie_id", week_start(F.col("watch_date")).alias("week_start"))
        .agg(F.expr("count(1) AS watches"))
        .selectExpr(
            "*",
            f"coalesce(sum(watches) OVER ({previous_week_window}), 0) AS previous_watches",
        )
        .join(db.keyed("movie", "movie_id", "genre"), "movie_id")
    )
    return top_n_per_group(
        weekly, "week_start, genre", "watches DESC, movie_id", n
    ).select("week_start", "genre", "place", "movie_id", "watches", "previous_watches")


def rating_trajectory(db: Database, new_ratings: DataFrame) -> DataFrame:
    """Return the movie's running rating count and mean rating after each row of `new_ratings`."""
    scores = new_ratings.selectExpr("seq", "pos", "movie_id", "rate AS score")
    sum_exprs = {"added": "1", "added_sum": "score"}
    cumulative = running_totals(scores, "movie_id", ["seq", "pos"], sum_exprs)
    return (
        lookup_join(cumulative, stored_score_totals(db), "movie_id", "left")
        .selectExpr(
            *scores.columns,
            "added + coalesce(ratings, 0) AS ratings",
            "added_sum + coalesce(score_sum, 0) AS score_sum",
        )
        .select(
            *scores.columns,
            "ratings",
            rounded_mean("score_sum", "ratings").alias("rate"),
        )
    )


def report_changes(
    db: Database, new_watches: DataFrame, new_ratings: DataFrame
) -> DataFrame:
    """Return movies that enter or leave the acclaimed and well-attended lists after new activity.

    A movie with no new activity can still leave the well-attended list when the mean rises.
    """
    baseline = movies_with(db, "attendee", "rate").selectExpr(
        "id", "attendee", "rate", "attendee AS old_attendee", "rate AS old_rate"
    )
    new_totals = add_scores(stored_score_totals(db), new_ratings)
    movies = stage(update_ratings(update_attendance(baseline, new_watches), new_totals))
    old_threshold, new_threshold = movies.agg(
        mean_ceiling("old_attendee"), mean_ceiling("attendee")
    ).first()
    membership_sql = f"""
        stack(2, 'acclaimed', old_rate >= {ACCLAIMED_RATE}, rate >= {ACCLAIMED_RATE},
                 'well_attended', old_attendee >= {old_threshold or 0}, attendee >= {new_threshold or 0})
        AS (list_name, was_listed, is_listed)"""
    return (
        movies.selectExpr("id", membership_sql)
        .filter("was_listed != is_listed")
        .selectExpr("list_name", "id", "if(is_listed, 'entered', 'left') AS movement")
    )
