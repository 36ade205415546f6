import math
import random
from functools import reduce

import numpy as np
import pytest

from tests.llm.corpus import with_clashing_columns
from tests.support import normalize_rows, read_records, collect_sorted_rows
from watchstats.llm import jobs
from watchstats.llm.vantage_trees import (
    build_vantage_index,
    load_vantage_index,
    measure_recall,
    search_nearest,
)
from watchstats.plans.staging import staging_scope


def create_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def inner_product(left, right):
    return reduce(lambda acc, pair: acc + pair[0] * pair[1], zip(left, right), 0.0)


def reference_nearest_neighbors(queries, candidates, k):
    def filter_valid_rows(rows):
        non_null_rows = [
            (id, v)
            for id, v in rows
            if id is not None and v is not None and None not in v
        ]
        return [
            (id, v) for id, v in non_null_rows if 0 < inner_product(v, v) < math.inf
        ]

    results, candidates = [], filter_valid_rows(candidates)
    for query_id, query in filter_valid_rows(queries):
        scores = sorted(
            (-inner_product(query, v), id) for id, v in candidates if id != query_id
        )
        results += [
            (query_id, rank, id, -score)
            for rank, (score, id) in enumerate(scores[:k], 1)
        ]
    return normalize_rows(results)


def recall(actual, exact):
    return len(
        {(row[0], *row[2:]) for row in actual} & {(r[0], *r[2:]) for r in exact}
    ) / len(exact)


@pytest.mark.concurrent
@pytest.mark.parametrize("count", [0, 3, 900])
@pytest.mark.parametrize("kind", ["ties", "any length"])
def test_factor_one_is_exact_across_shards_with_duplicates_and_edge_cases(
    spark, count, kind
):
    rng = random.Random(count)

    def generate_vector():
        if kind == "ties":
            return [rng.choice([-0.1, 0.0, 0.3]) for _ in range(rng.randint(0, 5))]
        return [rng.gauss(0, 10 ** rng.uniform(-2, 2)) for _ in range(3)]

    duplicate_vector = [0.1, -0.7, 0.3]
    rows = [
        (id, generate_vector() if id % 3 else duplicate_vector)
        for id in rng.sample(range(-999, 999), count)
    ]
    invalid_vectors = [None, [], [0.0], [1.0, None], [math.nan], [1.0, -math.inf]]
    rows += [(None, [1.0]), *enumerate(invalid_vectors, 1000)]
    queries, candidates = rows[-40:], rows + rows[:20]
    input_dfs = (
        create_vectors_df(spark, input_rows) for input_rows in (queries * 2, candidates)
    )
    queries_df, candidates_df = map(with_clashing_columns, input_dfs)
    result_df = search_nearest(
        queries_df, build_vantage_index(candidates_df, 300), 7, batch_rows=20
    )
    assert collect_sorted_rows(result_df) == reference_nearest_neighbors(
        queries, candidates, 7
    )


def test_separately_saved_indexes_are_searchable_together_after_staging_cleanup(
    spark, tmp_path
):
    rows = list(enumerate(np.random.default_rng(2).normal(size=(400, 3)).tolist()))
    batches = {
        str(tmp_path / "first"): rows[:300],
        str(tmp_path / "second"): rows[300:],
    }
    for folder, batch in batches.items():
        with staging_scope():
            build_vantage_index(create_vectors_df(spark, batch), 100).save(folder)
    index = load_vantage_index(spark, *batches)
    result_df = search_nearest(create_vectors_df(spark, rows[::20]), index, 5)
    assert collect_sorted_rows(result_df) == reference_nearest_neighbors(
        rows[::20], rows, 5
    )


def test_scores_high_dimensional_vectors_without_truncation(spark):
    rows = [(1, [0.5] * 300_000), (2, [0.0] * 299_999 + [2.0]), (3, [1.0])]
    vectors = create_vectors_df(spark, rows)
    result_df = search_nearest(vectors, build_vantage_index(vectors), 5, factor=3)
    assert collect_sorted_rows(result_df) == reference_nearest_neighbors(rows, rows, 5)


def test_larger_factor_trades_recall_for_pruning_regardless_of_partitioning(spark):
    points = np.random.default_rng(1).normal(size=(8000, 4))
    rows = list(
        enumerate((points / np.linalg.norm(points, axis=1, keepdims=True)).tolist())
    )
    vectors = create_vectors_df(spark, rows)
    exact = reference_nearest_neighbors(rows[:50], rows, 10)
    queries = vectors.filter("vec_id < 50")
    index = build_vantage_index(vectors, 500)

    assert collect_sorted_rows(search_nearest(queries, index, 10)) == exact
    exact_candidate_count = index.work.candidates.value
    assert exact_candidate_count < 0.15 * 50 * 8000
    assert index.work.shards.value < 0.6 * 50 * index.shards.count()

    approximate = collect_sorted_rows(search_nearest(queries, index, 10, factor=4))
    assert (
        index.work.candidates.value - exact_candidate_count
        < 0.8 * exact_candidate_count
    )
    assert len(approximate) == len(exact) and 0.7 < recall(approximate, exact) < 1
    assert measure_recall(queries, index, 10, [4]) == {4: recall(approximate, exact)}
    rebuilt_index = build_vantage_index(vectors.repartition(5), 500)
    assert (
        collect_sorted_rows(search_nearest(queries, rebuilt_index, 10, factor=4))
        == approximate
    )


def test_job_reaches_90_percent_recall_with_exact_scores(spark, datasets):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_records(datasets["large"], "embeddings")
    ]
    exact = reference_nearest_neighbors(
        [row for row in rows if row[0] % 20 == 0], rows, 20
    )
    actual = collect_sorted_rows(jobs.approximate_neighbours(spark, datasets["large"]))
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert recall(actual, exact) >= 0.9
