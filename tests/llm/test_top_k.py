import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import with_clashing_columns
from tests.support import assert_matches_sql, normalize_rows, collect_sorted_rows
from watchstats.llm import jobs, jobs_sql
from watchstats.llm.top_k import build_block_index, quantise, search_top_k


def reference_top_k(queries, candidates, k):
    def filter_valid_rows(rows):
        return [
            (id, v)
            for id, v in rows
            if id is not None and v is not None and None not in v
        ]

    results = []
    for query_id, query in filter_valid_rows(queries):
        scores = [
            (
                -min(
                    max(sum(a * b for a, b in zip(query, vector)), -(2**63)), 2**63 - 1
                ),
                id,
            )
            for id, vector in filter_valid_rows(candidates)
            if id != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        results += [
            (query_id, rank, id, -negated_score) for rank, (negated_score, id) in ranked
        ]
    return normalize_rows(results)


def test_job_matches_reference_sql(spark, datasets):
    folder = datasets["large"]
    assert_matches_sql(
        jobs.nearest_vectors(spark, folder), folder, jobs_sql.NEAREST_VECTORS
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("largest", [1, 10**6, 2**31, 2**63 - 1])
@pytest.mark.parametrize("count", [0, 3, 300])
def test_results_are_exact_across_shards_with_ties_and_edge_cases(
    spark, largest, count
):
    rng = random.Random(count)
    ids = rng.sample(range(-500, 500), count)
    rows = [
        (id, [rng.randint(-largest, largest) for _ in range(rng.randint(0, 5))])
        for id in ids
    ]
    rows += [(None, [1]), (600, None), (601, [1, None])]
    queries, candidates = rows[-25:], rows + rows[:20]
    queries_df, candidates_df = (
        with_clashing_columns(
            spark.createDataFrame(input_rows, "vec_id long, weights array<long>")
        )
        for input_rows in (queries * 2, candidates)
    )
    result_df = search_top_k(
        queries_df, build_block_index(candidates_df, shard_rows=100), 7, batch_rows=10
    )
    assert collect_sorted_rows(result_df) == reference_top_k(queries, candidates, 7)


def test_quantise_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = spark.createDataFrame(
        list(enumerate(vectors)), "id int, embedding array<float>"
    )
    actual = [
        weights
        for _, weights in collect_sorted_rows(df.select("id", quantise("embedding")))
    ]
    assert actual == [[128, -1], [], None, None, None, None]


@pytest.mark.concurrent
@pytest.mark.parametrize("terms", [1, 200], ids=["all tied", "sparse"])
def test_search_prunes_most_shards_and_blocks(spark, terms):
    rng = np.random.default_rng(1)
    ids = np.arange(8000)
    vectors = np.zeros((8000, terms), np.int64)
    for max_weight in (terms, terms // 4 + 1):
        vectors[ids, rng.integers(terms, size=8000)] = 1 + rng.integers(
            max_weight, size=8000
        )
    candidates = spark.createDataFrame(
        pa.table({"vec_id": ids, "weights": list(vectors)})
    )
    queries = candidates.filter("vec_id < 50").selectExpr(
        "vec_id - 100 AS vec_id", "weights"
    )
    index = build_block_index(candidates, shard_rows=400)
    scores = [row[-1] for row in collect_sorted_rows(search_top_k(queries, index, 5))]
    assert scores == (-np.sort(-vectors[:50] @ vectors.T)[:, :5]).ravel().tolist()
    assert index.work.candidates.value < 0.05 * 50 * 8000
    assert index.work.shards.value < 0.25 * 50 * index.shards.count()


def test_scores_high_dimensional_vectors_without_truncation(spark):
    rows = [(1, [3] * 300_000), (2, [0] * 299_999 + [-2]), (3, [1])]
    vectors = spark.createDataFrame(rows, "vec_id long, weights array<long>")
    result_df = search_top_k(vectors, build_block_index(vectors), 5)
    assert collect_sorted_rows(result_df) == reference_top_k(rows, rows, 5)
