"""Cluster viewers by genre preference, measured as the share of their watches in each genre."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchstats.database import Database
from watchstats.operators.reports import genre_counts
from watchstats.plans.joins import lookup_join
from watchstats.plans.ordering import number_rows
from watchstats.plans.sizing import tasks_sized_for
from watchstats.plans.staging import stage


def segment_viewers(db: Database, num_segments: int = 8, seed: int = 1) -> DataFrame:
    """Return each viewer's `watches`, k-means `segment` and squared `distance` to its centroid."""
    with tasks_sized_for(db.spark, db["user_movie"].count()):
        return stage(_cluster_viewers(db, num_segments, seed))


def _cluster_viewers(db: Database, num_segments: int, seed: int) -> DataFrame:
    counts = stage(
        genre_counts(db["user_movie"], db)
        .join(db.keyed("users", "user_id"), "user_id")
        .withColumn("genre", F.expr("concat_ws(':', 'genre', genre)"))
    )
    genre_indices, max_index = number_rows(
        counts.select("genre").distinct(), "genre", "axis", after=-1
    )
    if max_index < 0:
        return counts.selectExpr(
            "user_id", "0L AS watches", "0 AS segment", "0D AS distance"
        )

    features = _build_preference_vectors(
        lookup_join(counts, genre_indices, "genre"), max_index + 1
    )
    model = KMeans(k=num_segments, seed=seed, tol=0.01, predictionCol="segment").fit(
        features
    )
    assignments = stage(
        model.transform(features).select("user_id", "watches", "segment")
    )
    return _with_centroid_distances(assignments, counts)


def _build_preference_vectors(counts: DataFrame, num_genres: int) -> DataFrame:
    """Return each user's `watches` and a sparse `features` vector with one dimension per genre."""
    user_counts = counts.groupBy("user_id").agg(
        F.expr("sum(genre_count) AS watches"),
        F.expr(
            "sort_array(collect_list(struct(int(axis) AS axis, genre_count))) AS tally"
        ),
    )
    # Match MLlib's sparse vector storage format so that the struct reads back as a VectorUDT.
    shares_sql = "transform(tally, genre -> genre.genre_count / watches)"
    vector_sql = f"struct(0Y AS type, {num_genres} AS size, tally.axis AS indices, {shares_sql} AS values)"
    features = user_counts.selectExpr("user_id", "watches", f"{vector_sql} AS features")
    return stage(
        features, StructType(features.schema.fields[:2]).add("features", VectorUDT())
    )


def _with_centroid_distances(assignments: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the squared `distance`: the centroid's squared norm plus one term per watched genre."""
    shares = lookup_join(counts, assignments, "user_id").withColumn(
        "share", F.expr("genre_count / watches")
    )
    totals = shares.groupBy("segment", "genre").agg(F.expr("sum(share) AS total"))
    centroids = stage(
        lookup_join(
            totals, assignments.groupBy("segment").count(), "segment"
        ).selectExpr("segment", "genre", "total / count AS centre")
    )
    squared_norms = centroids.groupBy("segment").agg(
        F.expr("sum(centre * centre) AS norm")
    )
    user_terms = (
        lookup_join(shares, centroids, ["segment", "genre"])
        .groupBy(assignments.columns)
        .agg(F.expr("sum(share * (share - 2 * centre)) AS own"))
    )
    return lookup_join(user_terms, squared_norms, "segment").selectExpr(
        *assignments.columns, "greatest(own + norm, 0D) AS distance"
    )
