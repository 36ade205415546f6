"""Find movies with similar audiences using MinHash LSH, then verify the candidates exactly."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstats.database import Database
from watchstats.operators.audience import known_viewers
from watchstats.plans.joins import lookup_join, tiled_pairs
from watchstats.plans.ordering import top_n_per_group
from watchstats.plans.sizing import tasks_sized_for
from watchstats.plans.staging import stage

# Number of MinHash samples per LSH band. A higher value yields fewer false positives but needs
# more bands to reach the same recall.
_MINHASH_DRAWS = 3


def approx_similar_audiences(
    db: Database,
    min_similarity: float = 0.5,
    min_viewers: int = 5,
    miss_rate: float = 0.02,
) -> DataFrame:
    """Return movie pairs whose audiences have a Jaccard similarity of at least `min_similarity`.

    There are no false positives, and all metrics are exact. The false negative probability is at
    most `miss_rate` for a pair at the threshold, and much lower for more similar pairs.
    """
    with tasks_sized_for(db.spark, db["user_movie"].count()):
        viewers = stage(known_viewers(db))
        buckets = stage(_buckets(viewers, min_viewers, min_similarity, miss_rate))
        return stage(_verify_candidate_pairs(viewers, buckets, min_similarity))


def _verify_candidate_pairs(
    viewers: DataFrame, buckets: DataFrame, min_similarity: float
) -> DataFrame:
    """Compute exact similarity for movies in the same bucket and filter by `min_similarity`."""
    ordered_pair_sql = (
        "if(a.size <= b.size, struct(a, b), struct(b AS a, a AS b)) AS pair"
    )
    candidates = (
        tiled_pairs(buckets, "bucket", "movie_id")
        .selectExpr(ordered_pair_sql)
        .select("pair.a.movie_id", "pair.a.size", "pair.b.movie_id", "pair.b.size")
        .toDF("movie_id", "size", "larger_id", "larger_size")
        .filter(f"size / larger_size >= {min_similarity}D")
        .distinct()
    )
    candidate_viewers = lookup_join(viewers, candidates, "movie_id")
    larger_movie_viewers = viewers.withColumnRenamed("movie_id", "larger_id")
    return (
        lookup_join(
            candidate_viewers,
            larger_movie_viewers,
            ["larger_id", "user_id"],
            "left_semi",
        )
        .groupBy(candidates.columns)
        .agg(F.expr("count(1) AS shared_viewers"))
        .selectExpr(
            "least(movie_id, larger_id) AS movie_id",
            "greatest(movie_id, larger_id) AS other_movie_id",
            "shared_viewers",
            "shared_viewers / (size + larger_size - shared_viewers) AS similarity",
        )
        .filter(f"similarity >= {min_similarity}D")
    )


def _buckets(
    viewers: DataFrame, min_viewers: int, min_similarity: float, miss_rate: float
) -> DataFrame:
    """Compute the LSH bucket for each movie and band, returning `bucket`, `movie_id` and `size`.

    Very active users would be sampled for many small audiences and skew the buckets. A qualifying
    pair shares at least `min_shared` viewers, so it cannot depend on fewer than that. Bands that
    sample only a movie's few most active viewers are therefore dropped, and extra bands compensate
    for the lost recall.
    """
    min_shared = math.ceil(
        round(2 * min_viewers * min_similarity / (1 + min_similarity), 9)
    )
    num_ignored = min(min_shared - 1, _MINHASH_DRAWS)
    collision_prob = min_similarity**_MINHASH_DRAWS * (
        1 - (num_ignored / min_shared) ** _MINHASH_DRAWS
    )
    num_bands = math.ceil(math.log(miss_rate) / math.log1p(-min(collision_prob, 0.99)))

    viewer_activity = lookup_join(
        viewers, viewers.groupBy("user_id").count(), "user_id"
    )
    most_active_viewers = (
        top_n_per_group(
            viewer_activity, "movie_id", "count DESC, user_id", _MINHASH_DRAWS
        )
        .groupBy("movie_id")
        .agg(
            F.expr(
                f"collect_list(if(place <= {num_ignored}, user_id, NULL)) AS busiest"
            )
        )
    )
    minhash_exprs = (
        f"min_by(user_id, xxhash64({_MINHASH_DRAWS} * band + {i}, user_id))"
        for i in range(_MINHASH_DRAWS)
    )
    return (
        # Co-locate most of a movie's viewers so partial aggregation reduces the shuffle size.
        viewers.hint("rebalance", "movie_id")
        .selectExpr("*", f"explode(sequence(1, {num_bands})) AS band")
        .groupBy("movie_id", "band")
        .agg(
            F.expr("count(1) AS size"),
            F.expr(f"array({', '.join(minhash_exprs)}) AS drawn"),
        )
        .filter(f"size >= {min_viewers}")
        .join(most_active_viewers, "movie_id")
        .filter("array_size(array_except(drawn, busiest)) > 0")
        .selectExpr("xxhash64(band, drawn) AS bucket", "movie_id", "size")
    )
