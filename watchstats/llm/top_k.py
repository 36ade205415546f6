"""Exact top-k search by inner product, with block-max pruning (Mallia et al., 2024).

Each vector holds one integer weight per term. Documents are sorted by their highest- and
lowest-weighted terms in a single shuffle, then split into shards made up of small blocks. Shards and
blocks both store each term's maximum and minimum weight, which give an upper bound on the score. A
query visits blocks in descending order of that bound and stops at the first that cannot beat its
k-th result. Whole shards are pruned the same way.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchstats.llm.shards import (
    BATCH_ROWS,
    Arrays,
    TopKResults,
    IndexStrategy,
    QueryBatch,
    ShardedIndex,
    deduplicate_queries,
    get_row_count_and_capacity,
)

BLOCK_ROWS = 16

_LONG = np.iinfo(np.int64)


def quantise(vector_col: str, scale: int = 256) -> Column:
    """Quantise each component to `floor(scale * x)`. Return null if any is null, infinite or NaN."""
    is_finite = F.forall(vector_col, lambda x: F.abs(x) < math.inf)
    return F.when(
        is_finite, F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    )


def build_block_index(candidates: DataFrame, shard_rows: int = 16_384) -> ShardedIndex:
    """Build a reusable block-max index from `vec_id` and `weights` (an integer array).

    Rows with a null id, vector or weight are dropped, and other columns are ignored.
    """
    valid_df = _filter_valid_vectors(candidates)
    terms = [
        F.expr(f"array_position(vector, array_{extreme}(vector))")
        for extreme in ("max", "min")
    ]
    sorted_df = valid_df.repartitionByRange(*terms, "vec_id").sortWithinPartitions(
        *terms, "vec_id"
    )
    strategy = IndexStrategy(_build_blocks, _estimate_shard_scores, _search_blocks)
    shard_rows = min(shard_rows, get_row_count_and_capacity(valid_df)[1])
    return ShardedIndex.of(sorted_df.withColumn("part", F.lit(0)), strategy, shard_rows)


def search_top_k(
    queries: DataFrame, index: ShardedIndex, k: int, batch_rows: int = BATCH_ROWS
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for up to `k` top candidates per query.

    Queries use the same schema and validation as candidates. If either input is empty, so is the
    result. Ties are broken by the smaller id, and a query never matches its own id. Short vectors
    are zero-padded, and scores are clamped to the int64 range. Duplicate candidates are returned
    separately. Queries are deduplicated by id, keeping the smallest vector.
    """
    return index.search(
        deduplicate_queries(_filter_valid_vectors(queries)), k, batch_rows
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.selectExpr(
        "cast(vec_id AS long)", "cast(weights AS array<long>) AS vector"
    )
    return typed_df.filter(
        "vec_id IS NOT NULL AND forall(vector, weight -> weight IS NOT NULL)"
    )


def _build_blocks(ids: np.ndarray, vectors: np.ndarray) -> tuple[Arrays, Arrays]:
    """Build the shard's max/min term weights and a forward index with max/min weights per block."""
    positions = np.arange(len(ids) + -len(ids) % BLOCK_ROWS).reshape(-1, BLOCK_ROWS)[
        :, : len(ids)
    ]
    rows = np.minimum(positions, len(ids) - 1)
    smallest_dtype = np.min_scalar_type(min(vectors.min(), ~vectors.max()))
    forward_index = vectors.astype(smallest_dtype)[rows]
    block_max = forward_index.max(1)
    block_min = forward_index.min(1)
    summary = block_max.max(0, keepdims=True), block_min.min(0, keepdims=True)
    return summary, (
        block_max,
        block_min,
        forward_index,
        ids[rows],
        positions < len(ids),
    )


def _estimate_shard_scores(
    summary: Arrays, queries: QueryBatch
) -> tuple[np.ndarray, np.ndarray]:
    bounds = _score_upper_bounds(_cast_to_exact_dtype(queries, *summary), *summary)[
        :, 0
    ]
    return bounds, bounds


def _search_blocks(body: Arrays, queries: QueryBatch, best: TopKResults) -> int:
    """Scan one block per active query at each step. Each query terminates independently."""
    block_max, block_min, forward_index, ids, row_mask = body
    weights = _cast_to_exact_dtype(queries, block_max, block_min)
    min_ids = ids.min(1)
    bounds = _score_upper_bounds(weights, block_max, block_min)
    id_order = np.argsort(min_ids)
    block_order = id_order[np.argsort(~bounds[:, id_order], 1, kind="stable")]
    forward_index = forward_index.astype(weights.dtype)
    active = np.arange(len(weights))
    num_scored = 0
    for step in range(len(ids)):
        blocks = block_order[active, step]
        can_improve = best.admit(active, bounds[active, blocks], min_ids[blocks])
        active = active[can_improve]
        blocks = blocks[can_improve]
        if not len(active):
            break
        scores = _to_saturated_int64(forward_index[blocks] @ weights[active, :, None])[
            :, :, 0
        ]
        is_valid = row_mask[blocks] & (
            ids[blocks] != queries.labels["query_id"][active, None]
        )
        best.offer(active, scores, ids[blocks], is_valid)
        num_scored += scores.size
    return num_scored


def _score_upper_bounds(
    weights: np.ndarray, term_max: np.ndarray, term_min: np.ndarray
) -> np.ndarray:
    """Compute an upper bound on each query's score for each row of max/min term weights."""
    term_max = term_max.T.astype(weights.dtype)
    term_min = term_min.T.astype(weights.dtype)
    return _to_saturated_int64(
        np.maximum(weights, 0) @ term_max + np.minimum(weights, 0) @ term_min
    )


def _cast_to_exact_dtype(
    queries: QueryBatch, term_max: np.ndarray, term_min: np.ndarray
) -> np.ndarray:
    """Cast queries to the fastest dtype that keeps inner products with this shard exact."""
    weights = queries.fitted(term_max.shape[1])
    max_abs_weights = np.abs([term_max.max(0), term_min.min(0)], dtype=float).max(0)
    max_abs_score = (np.abs(weights, dtype=float) @ max_abs_weights).max(initial=0)
    if max_abs_score < 2**52:
        return weights.astype(np.float32 if max_abs_score < 2**24 else np.float64)
    return weights.astype(object)


def _to_saturated_int64(scores: np.ndarray) -> np.ndarray:
    saturated = scores.clip(_LONG.min, _LONG.max) if scores.dtype == object else scores
    return saturated.astype(np.int64)
