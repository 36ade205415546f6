"""Predict the score that a user will give a movie.

A score is modelled as the global mean plus four bias terms: director, movie, user and user-genre.
Each bias is the mean residual of the preceding terms, shrunk towards zero to avoid overfitting to
a few ratings. A bias with no ratings is zero, which gives a sensible cold-start prediction for
new users and movies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstats.database import Database
from watchstats.operators.totals import stored_score_totals
from watchstats.plans.joins import lookup_join
from watchstats.plans.staging import stage
from watchstats.schema import MAX_SCORE, MIN_SCORE

# Regularization strength for each bias, as a pseudo-count of ratings with zero residual.
DIRECTOR_SHRINKAGE = 10
MOVIE_SHRINKAGE = 3
USER_SHRINKAGE = 2
TASTE_SHRINKAGE = 10


@dataclass(frozen=True)
class RatingModel:
    """Movie baselines (`expected`), user biases (`leniency`) and user-genre biases (`liking`)."""

    movies: DataFrame
    users: DataFrame
    tastes: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `predicted` to rows with `user_id` and `movie_id`. Unknown movies are dropped."""
        joined = lookup_join(pairs, self.movies, "movie_id")
        joined = lookup_join(joined, self.users, "user_id", "left")
        joined = lookup_join(joined, self.tastes, ["user_id", "taste"], "left")
        score_sql = "expected + coalesce(leniency, 0) + coalesce(liking, 0)"
        return joined.selectExpr(
            *pairs.columns,
            f"greatest({MIN_SCORE}, least({MAX_SCORE}, {score_sql})) AS predicted",
        )


def fit_rating_model(db: Database) -> RatingModel:
    """Fit the model on all ratings of movies in the catalog, in two passes over the ratings."""
    # Normalize case and whitespace so that variants of a genre share one key.
    catalog = db.keyed(
        "movie", "movie_id", "director_id", "lower(trim(nvl(genre, ''))) AS taste"
    )
    catalog = stage(catalog.join(stored_score_totals(db), "movie_id", "left").fillna(0))
    midpoint = (MIN_SCORE + MAX_SCORE) / 2
    global_mean = catalog.selectExpr(
        f"nvl(try_divide(sum(score_sum), sum(ratings)), {midpoint})"
    ).first()[0]
    catalog = catalog.withColumn(
        "surplus", F.col("score_sum") - global_mean * F.col("ratings")
    )

    # Each movie has a weight of at most 1 in its director's bias, regardless of its rating count.
    smoothed_count_sql = f"(ratings + {MOVIE_SHRINKAGE})"
    director_biases = catalog.groupBy("director_id").agg(
        F.expr(
            f"sum(surplus / {smoothed_count_sql}) / (sum(ratings / {smoothed_count_sql}) + {DIRECTOR_SHRINKAGE}) repute"
        )
    )
    movie_bias = F.expr(
        f"(surplus + {MOVIE_SHRINKAGE} * repute) / {smoothed_count_sql}"
    )
    movie_baselines = stage(
        lookup_join(catalog, director_biases, "director_id").select(
            "movie_id", "taste", (global_mean + movie_bias).alias("expected")
        )
    )

    residuals = stage(
        lookup_join(db["movie_rate"], movie_baselines, "movie_id")
        .groupBy("user_id", "taste")
        .agg(F.expr("count(1) AS ratings"), F.expr("sum(rate - expected) AS surplus"))
    )
    user_biases = residuals.groupBy("user_id").agg(
        F.expr(f"sum(surplus) / (sum(ratings) + {USER_SHRINKAGE}) AS leniency")
    )
    user_genre_biases = lookup_join(residuals, user_biases, "user_id").selectExpr(
        "user_id",
        "taste",
        f"(surplus - ratings * leniency) / (ratings + {TASTE_SHRINKAGE}) AS liking",
    )
    return RatingModel(movie_baselines, user_biases, user_genre_biases)
