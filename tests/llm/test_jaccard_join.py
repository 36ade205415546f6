import random
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    split_words,
    with_clashing_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    normalize_rows,
    collect_sorted_rows,
)
from watchstats.llm import jaccard_join, jobs, jobs_sql
from watchstats.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_pairs,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_shingles(text, n):
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    return frozenset(
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    )


def reference_similar_pairs(shingle_sets, threshold):
    pairs = combinations(sorted(id for id in shingle_sets if shingle_sets[id]), 2)
    scored = (
        (
            a,
            b,
            Fraction(
                len(shingle_sets[a] & shingle_sets[b]),
                len(shingle_sets[a] | shingle_sets[b]),
            ),
        )
        for a, b in pairs
    )
    return [
        (a, b, float(similarity))
        for a, b, similarity in scored
        if similarity >= Fraction(str(threshold))
    ]


def reference_components(rows, n, threshold):
    shingle_sets = {id: reference_shingles(text, n) for id, text in rows}
    components = {id: id for id in shingle_sets}
    for a, b, _ in reference_similar_pairs(shingle_sets, threshold):
        if components[a] != components[b]:
            low, high = sorted((components[a], components[b]))
            components = {
                id: low if label == high else label for id, label in components.items()
            }
    return normalize_rows(
        (id, len(shingle_sets[id]), components[id]) for id in shingle_sets
    )


def generate_near_duplicates(seed, count=350):
    """Generate short texts from a small vocabulary, mostly by editing earlier texts.

    This produces many pairs close to the similarity threshold.
    """
    rng, texts = random.Random(seed), []
    for _ in range(count):
        is_new = not texts or rng.random() < 0.1
        words = (
            generate_text(rng, rng.randint(1, 70), 40) if is_new else rng.choice(texts)
        ).split()
        for _ in range(rng.randint(0, 2)):
            start = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[start : start + rng.randint(0, 2)] = generate_text(
                rng, rng.randint(0, 2), 40
            ).split()
        texts.append(" ".join(words))
    return list(zip(rng.sample(range(-1000, 1000), count), texts))


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE", 4)


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("n", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.75), (2, 0.5), (3, 1)]
)
def test_components_match_brute_force_reference(spark, small_tiles, n, threshold):
    rows = generate_near_duplicates(n)
    actual = jaccard_components(create_documents_df(spark, rows), n, threshold)
    assert collect_sorted_rows(actual) == reference_components(rows, n, threshold)


@pytest.mark.concurrent
@pytest.mark.parametrize(("n", "threshold"), [(3, 0.9), (1, 0.75)])
def test_finds_all_similar_pairs_of_distinct_shingle_sets(
    spark, small_tiles, n, threshold
):
    rows = generate_near_duplicates(10 + n)
    shingle_sets = {
        id: reference_shingles(text, n) for id, text in sorted(rows, reverse=True)
    }
    min_ids = {shingles: id for id, shingles in shingle_sets.items()}
    pairs, members = jaccard_pairs(create_documents_df(spark, rows), n, threshold)
    expected = reference_similar_pairs(
        {id: shingles for shingles, id in min_ids.items()}, threshold
    )
    assert any(similarity == threshold for *_, similarity in expected)
    assert_same_rows(pairs.collect(), expected)
    assert collect_sorted_rows(members) == normalize_rows(
        (id, min_ids[shingles]) for id, shingles in shingle_sets.items() if shingles
    )


def test_comparison_count_is_linear_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    rng = random.Random(5)
    staged_results = []
    stage_counted = jaccard_join.stage_counted
    original = generate_text(rng, 200, 10**6).split()
    rows = [(id, " ".join(original)) for id in range(3000, 4000)]
    for id in range(3000):
        index = rng.randrange(200)
        rows.append(
            (id, " ".join([*original[:index], f"edit{id}", *original[index + 1 :]]))
        )

    def stage_counted_spy(pairs):
        staged_results.append(stage_counted(pairs))
        return staged_results[-1]

    monkeypatch.setattr(jaccard_join, "stage_counted", stage_counted_spy)
    assert collect_sorted_rows(
        drop_near_duplicates(create_documents_df(spark, rows)), "doc_id"
    ) == [(0,)]
    assert 3000 <= sum(count for _, count in staged_results) < 4 * 3000


def test_splits_large_groups_into_cells_without_missing_pairs(spark, small_tiles):
    # Two synthetic clusters, each with its own rare word. Each text omits 2 of 12 common words.
    common = [f"common{n}" for n in range(12)]
    core = [f"core{n}" for n in range(12)]
    texts = [
        [rare, *core, *subset]
        for rare in ("one", "two")
        for subset in combinations(common, 10)
    ]
    texts += [[*common, *(f"own{id}x{n}" for n in range(12))] for id in range(1000)]
    rows = list(enumerate(map(" ".join, texts)))
    docs = create_documents_df(spark, rows)
    join = jaccard_join._GroupedJoin(docs, 1, 0.9)
    nodes = join.with_cells(join.nodes.selectExpr("*", "group AS component")).collect()
    assert max(Counter(node.group for node in nodes).values()) == 66
    assert max(Counter(node.cell for node in nodes).values()) <= 12
    expected = reference_similar_pairs(
        {id: reference_shingles(text, 1) for id, text in rows[:140]}, 0.9
    )
    assert sum(a < 66 <= b for a, b, _ in expected) == 66
    assert_same_rows(jaccard_pairs(docs, 1, 0.9)[0].collect(), expected)


def test_job_matches_reference_sql(spark, medium):
    actual = jobs.near_duplicate_components(spark, medium)
    assert_matches_sql(actual, medium, jobs_sql.NEAR_DUPLICATE_COMPONENTS)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(6), 200_000, 10**6)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "two words",
                "É",
                "é",
                long_text,
                long_text + " end",
            ]
        )
    )
    expected = reference_components(rows, 3, 0.9)
    docs = with_clashing_columns(
        create_documents_df(spark, [*rows, rows[4], (None, "one"), (None, "")])
    )
    actual = collect_sorted_rows(jaccard_components(docs, 3, 0.9))
    assert actual == normalize_rows(
        [*expected, expected[4], (None, 1, 4), (None, 0, None)]
    )


def test_empty_input_preserves_columns(spark):
    docs = with_clashing_columns(
        create_documents_df(spark, []).select("text", "doc_id")
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and deduplicated.isEmpty()
