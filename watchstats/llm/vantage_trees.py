"""Approximate nearest neighbour search by inner product, using vantage-point trees (Yianilos, 1993).

Each vector is assigned to the cell of its nearest centre, and cells are split into shards of bounded
size. Each shard maps its vectors onto a unit sphere with one extra dimension, where maximising the
inner product is equivalent to minimising the distance. The tree then recursively splits them at the
median distance from a vantage point.

By the triangle inequality, the distance from a query to any point in a subtree is at least the
difference between their distances from the vantage point. A subtree is pruned if `factor` times this
lower bound exceeds the distance of the k-th result. A factor of 1 gives exact results, and larger
factors trade recall for speed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchstats.llm.frames import sample
from watchstats.llm.shards import (
    BATCH_ROWS,
    Arrays,
    TopKResults,
    IndexStrategy,
    QueryBatch,
    ShardedIndex,
    deduplicate_queries,
    get_row_count_and_capacity,
    pad_vectors,
)
from watchstats.llm.tasks import limit_arrow_batch_size
from watchstats.plans.joins import lookup_join, spread
from watchstats.plans.staging import stage

LEAF_ROWS = 64
# Candidate vantage points per node. The one with the highest distance variance is chosen.
VANTAGE_TRIALS = 8
APPROXIMATION_FACTORS = (1.25, 1.5, 2.0, 3.0, 4.0, 5.0, 6.0, 8.0)

# Tolerances that exceed the rounding error in unit-sphere distances and in cosines.
_DISTANCE_SLACK, _COSINE_SLACK = 1e-6, 1e-10
_CHUNK_ROWS = 1024


def build_vantage_index(
    candidates: DataFrame, shard_rows: int = 8_192, max_centres: int = 4_096
) -> ShardedIndex:
    """Build an index from `vec_id` and `embedding`, sampling up to `max_centres` cell centres.

    Rows are dropped if the id is null, or if the vector is null, is zero, contains a null or has a
    non-finite norm. Other columns are ignored. Skewed cells, such as those with many duplicates, are
    split by a hash of the id.
    """
    valid_df = _filter_valid_vectors(candidates)
    row_count, capacity = get_row_count_and_capacity(valid_df)
    shard_rows = min(shard_rows, capacity)
    sampled_df = sample(
        valid_df, min(math.ceil(row_count / shard_rows), max_centres, capacity)
    )
    centres = pad_vectors(sampled_df.toArrow()["vector"])

    def nearest_centre(vectors: pa.Array) -> pa.Array:
        points = QueryBatch(pad_vectors(vectors), {}).fitted(centres.shape[1])
        half_sq_norms = np.square(centres).sum(1) / 2
        chunks = np.array_split(points, len(points) // _CHUNK_ROWS + 1)
        return pa.array(
            np.concatenate(
                [(chunk @ centres.T - half_sq_norms).argmax(1) for chunk in chunks]
            )
        )

    limit_arrow_batch_size(valid_df)
    assigned_df = stage(
        valid_df.withColumn("cell", F.arrow_udf(nearest_centre, "long")("vector"))
    )
    shard_counts = assigned_df.groupBy("cell").agg(
        F.expr(f"ceil(count(1) / {shard_rows}) AS shards")
    )
    shard_key = "shiftleft(cell, 32) + pmod(xxhash64(vec_id), shards) AS part"
    sharded_df = spread(
        lookup_join(assigned_df, shard_counts, "cell").selectExpr(
            shard_key, "vec_id", "vector"
        ),
        "part",
    )
    return ShardedIndex.of(
        sharded_df.sortWithinPartitions(sharded_df.columns),
        _index_strategy(),
        2 * shard_rows,
    )


def load_vantage_index(spark: SparkSession, *paths: str) -> ShardedIndex:
    """Load the indexes that `save` wrote to `paths` as a single index.

    Shards are independent, so new vectors can be indexed and saved incrementally without rebuilding
    existing trees. A vector stored under two of the paths is returned twice.
    """
    return ShardedIndex.load(spark, paths, _index_strategy())


def search_nearest(
    queries: DataFrame,
    index: ShardedIndex,
    k: int,
    factor: float = 1.0,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for up to `k` nearest neighbours per query.

    Queries use the same schema and validation as candidates. If either input is empty, so is the
    result. The score is the double-precision inner product, with short vectors zero-padded. Ties are
    broken by the smaller id, and a query never matches its own id. Duplicate candidates are returned
    separately. Queries are deduplicated by id, keeping the smallest vector. Results do not depend on
    input partitioning.
    """
    unique_queries = deduplicate_queries(_filter_valid_vectors(queries))
    return _search(unique_queries, index, k, [factor], batch_rows).drop("factor")


def measure_recall(
    queries: DataFrame,
    index: ShardedIndex,
    k: int,
    factors: Sequence[float] = APPROXIMATION_FACTORS,
    max_sample: int = 100,
) -> dict[float, float]:
    """Measure recall@k for each approximation factor on up to `max_sample` queries."""
    sampled_queries = sample(
        deduplicate_queries(_filter_valid_vectors(queries)), max_sample
    )
    matches = {factor: set() for factor in (1.0, *factors)}
    for row in _search(sampled_queries, index, k, list(matches), BATCH_ROWS).collect():
        matches[row.factor].add((row.query_id, row.vec_id))
    exact = matches[1.0]
    return {
        factor: len(matches[factor] & exact) / len(exact) if exact else 1.0
        for factor in factors
    }


def tune_factor(
    queries: DataFrame, index: ShardedIndex, k: int, recall: float = 0.97
) -> float:
    """Return the last of `APPROXIMATION_FACTORS` before recall first drops below `recall`, or 1."""
    recalls = measure_recall(queries, index, k)
    return max(
        takewhile(lambda factor: recalls[factor] >= recall, APPROXIMATION_FACTORS),
        default=1.0,
    )


def _search(
    queries: DataFrame,
    index: ShardedIndex,
    k: int,
    factors: Sequence[float],
    batch_rows: int,
) -> DataFrame:
    if min(factors) < 1:
        raise ValueError("a factor must be at least 1")
    factor = F.explode(F.lit([float(factor) for factor in factors]))
    return index.search(queries.withColumn("factor", factor), k, batch_rows)


def _index_strategy() -> IndexStrategy:
    return IndexStrategy(_build_tree, _estimate_shard_scores, _search_tree)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.selectExpr(
        "cast(vec_id AS long)", "cast(embedding AS array<double>) AS vector"
    )
    squared_norm = F.expr("aggregate(vector, 0D, (total, x) -> total + x * x)")
    return typed_df.filter(
        F.col("vec_id").isNotNull() & (F.log(squared_norm) < math.inf)
    )


def _build_tree(ids: np.ndarray, vectors: np.ndarray) -> tuple[Arrays, Arrays]:
    """Build the shard's bounding ball and tree. Node `n` has children `2n` and `2n + 1`.

    `shells` holds each node's minimum and maximum distance from its parent's vantage point.
    """
    norms = np.linalg.norm(vectors, axis=1)
    centroid = vectors.mean(0)
    max_norm = norms.max()
    points = np.column_stack(
        [vectors / max_norm, np.sqrt(1 - np.square(norms / max_norm))]
    )
    num_leaves = 1 << ((len(ids) - 1) // LEAF_ROWS).bit_length()
    vantage_points = np.zeros((num_leaves, vectors.shape[1]))
    shells = np.zeros((2 * num_leaves, 2))
    node_rows = {1: np.arange(len(ids))}
    for node in range(1, num_leaves):
        rows = node_rows.pop(node)
        candidates = points[rows[:: math.ceil(len(rows) / VANTAGE_TRIALS)]]
        distances = _cosine_to_euclidean(candidates @ points[rows].T)
        best_index = distances.std(1).argmax()
        vantage_points[node], distances = (
            candidates[best_index, :-1],
            distances[best_index],
        )
        halves = np.array_split(np.argsort(distances, kind="stable"), 2)
        for child, half in enumerate(halves, 2 * node):
            node_rows[child], shells[child] = rows[half], distances[half[[0, -1]]]
    order = np.concatenate([*node_rows.values()])
    offsets = np.cumsum([0, *map(len, node_rows.values())])
    radius = np.linalg.norm(vectors - centroid, axis=1).max()
    return (centroid, radius, max_norm), (
        ids[order],
        vectors[order],
        offsets,
        vantage_points,
        shells,
        max_norm,
    )


def _estimate_shard_scores(
    summary: Arrays, queries: QueryBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's score for the shard centroid and an upper bound from the bounding ball."""
    centroid, radius, max_norm = summary
    mean_scores = queries.fitted(len(centroid)) @ centroid
    norms = np.linalg.norm(queries.vectors, axis=1)
    max_scores = norms * max_norm
    return (
        mean_scores,
        np.minimum(mean_scores + norms * radius, max_scores)
        + _COSINE_SLACK * max_scores,
    )


def _search_tree(body: Arrays, queries: QueryBatch, best: TopKResults) -> int:
    """Greedily descend to an initial leaf per query, then traverse the tree for the whole batch."""
    ids, vectors, offsets, vantage_points, shells, max_norm = body
    query_vectors = queries.fitted(vectors.shape[1])
    factors = queries.labels["factor"]
    norms = np.linalg.norm(queries.vectors, axis=1)
    num_leaves = len(vantage_points)
    max_scores = norms * max_norm
    initial_leaf = np.zeros(len(query_vectors), int)

    def scan_leaf(node: int, rows: np.ndarray) -> int:
        leaf = slice(*offsets[node - num_leaves :][:2])
        scores = query_vectors[rows] @ vectors[leaf].T
        is_candidate = (
            scores
            >= (best.scores[rows, -1] - _COSINE_SLACK * max_scores[rows])[:, None]
        )
        is_candidate &= ids[leaf] != queries.labels["query_id"][rows, None]
        # Matmul rounding depends on position. Rescore with a sequential sum so equal vectors tie.
        query_indices, vector_indices = np.nonzero(is_candidate)
        products = query_vectors[rows[query_indices]]
        products *= vectors[leaf][vector_indices]
        scores[is_candidate] = products.cumsum(1, out=products)[:, -1]
        best.offer(rows, scores, ids[leaf], is_candidate)
        return scores.size

    def compute_lower_bounds(node: int, rows: np.ndarray) -> np.ndarray:
        distances = _cosine_to_euclidean(
            query_vectors[rows] @ vantage_points[node] / norms[rows]
        )
        min_distance, max_distance = shells[2 * node : 2 * node + 2, :, None].swapaxes(
            0, 1
        )
        return (
            np.maximum(min_distance - distances, distances - max_distance)
            - _DISTANCE_SLACK
        )

    def descend(node: int, rows: np.ndarray) -> int:
        if not len(rows):
            return 0
        if node >= num_leaves:
            initial_leaf[rows] = node
            return scan_leaf(node, rows)
        nearest_child = compute_lower_bounds(node, rows).argmin(0)
        return sum(
            descend(2 * node + child, rows[nearest_child == child]) for child in (0, 1)
        )

    def traverse(node: int, rows: np.ndarray, bounds: np.ndarray) -> int:
        in_range = factors[rows] * bounds <= _cosine_to_euclidean(
            best.scores[rows, -1] / max_scores[rows]
        )
        rows, bounds = rows[in_range], bounds[in_range]
        if not len(rows):
            return 0
        if node >= num_leaves:
            return scan_leaf(node, rows[initial_leaf[rows] != node])
        child_bounds = np.maximum(compute_lower_bounds(node, rows), bounds)
        return sum(
            traverse(2 * node + child, rows, child_bounds[child]) for child in (0, 1)
        )

    all_rows = np.arange(len(query_vectors))
    return descend(1, all_rows) + traverse(1, all_rows, np.zeros(len(query_vectors)))


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
