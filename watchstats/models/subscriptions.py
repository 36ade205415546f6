"""Predict each user's probability of being a subscriber from their watch and rating activity."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchstats.database import Database
from watchstats.plans.joins import lookup_join
from watchstats.plans.staging import stage

# Hold out one in every N users, selected by id, for model evaluation.
HOLD_OUT_EVERY = 5

# Counts are log-transformed, and missing values are imputed as 0. The subscription date is
# deliberately excluded to prevent label leakage.
FEATURES = {
    "watches": "log1p(watches)",
    "minutes": "log1p(greatest(minutes, 0))",
    "completion": "completion",
    "finished_share": "finished_share",
    "days_spanned": "log1p(days_spanned)",
    "ratings": "log1p(ratings)",
    "mean_score": "mean_score / 10",
    "inactive": "int(watches IS NULL)",
    "age": "if(age BETWEEN 5 AND 110, (age - 40) / 20, NULL)",
    "gender": "2 * int(gender) - 1",
}


def build_user_features(db: Database) -> DataFrame:
    """Return one row per user with `id`, `is_subscribed` and the `FEATURES` columns."""
    durations = db.keyed("movie", "movie_id", "duration").filter("duration > 0")
    watch_stats = (
        lookup_join(db["user_movie"], durations, "movie_id", "left")
        .groupBy(F.expr("user_id AS id"))
        .agg(
            F.expr("count(1) AS watches"),
            F.expr("sum(seen_min) AS minutes"),
            F.expr("avg(least(seen_min, duration) / duration) AS completion"),
            F.expr("avg(int(seen_min >= duration)) AS finished_share"),
            F.expr("datediff(max(watch_date), min(watch_date)) AS days_spanned"),
        )
    )
    rating_stats = (
        db["movie_rate"]
        .groupBy(F.expr("user_id AS id"))
        .agg(F.expr("count(1) AS ratings"), F.expr("avg(rate) AS mean_score"))
    )
    features = (
        f"coalesce(double({sql}), 0) AS {name}" for name, sql in FEATURES.items()
    )
    user_stats = (
        db["users"].join(watch_stats, "id", "left").join(rating_stats, "id", "left")
    )
    return user_stats.selectExpr("id", "is_subscribed", *features)


def predict_subscription(db: Database) -> DataFrame:
    """Fit a logistic regression and return each user's `probability` and `held_out` flag."""
    users = stage(
        build_user_features(db).withColumn(
            "held_out", F.col("id") % HOLD_OUT_EVERY == 0
        )
    )
    probability = _fit(users.filter("NOT held_out AND is_subscribed IS NOT NULL"))
    return users.select(
        "id", "held_out", "is_subscribed", probability.alias("probability")
    )


def _fit(train_df: DataFrame) -> Column:
    """Fit the model and return its predicted probability as a column expression."""
    num_labelled, num_subscribed = train_df.selectExpr(
        "count(1)", "count_if(is_subscribed)"
    ).first()
    if num_subscribed in (0, num_labelled):
        return F.lit((num_subscribed + 1) / (num_labelled + 2))
    examples = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(train_df.withColumn("label", F.expr("double(is_subscribed)")))
    # Iteratively reweighted least squares converges in a few passes; gradient descent takes dozens.
    model = GeneralizedLinearRegression(family="binomial", regParam=0.01, tol=1e-3).fit(
        examples
    )
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(FEATURES, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
