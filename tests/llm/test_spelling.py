import random
from collections import Counter, defaultdict
from itertools import combinations
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, with_clashing_columns
from tests.support import normalize_rows, get_physical_plan, collect_sorted_rows
from watchstats.llm.spelling import (
    choose_pivots,
    group_spelling_variants,
    extract_words,
    find_one_edit_pairs,
)


def one_edit_apart(a, b):
    prefix_length = len(commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    return a != b and (a[1:] in (b, b[1:]) or a == b[1:])


def reference_edit_pairs(words):
    """Find one-edit pairs by blocking on prefix and suffix, since one edit cannot change both."""
    affix_length = min(map(len, words)) // 2
    blocks = defaultdict(list)
    for word in sorted(words):
        blocks[word[:affix_length], ""].append(word)
        blocks["", word[-affix_length:]].append(word)
    pairs = (pair for block in blocks.values() for pair in combinations(block, 2))
    return sorted(
        {(a, b) for a, b in pairs if abs(len(a) - len(b)) < 2 and one_edit_apart(a, b)}
    )


def reference_spelling_groups(occurrences, min_length=7, min_count=2, dominance=10):
    counts = {
        w: count
        for w, count in Counter(occurrences).items()
        if len(w) >= min_length and count >= min_count
    }
    neighbors = {word: [] for word in counts}
    for a, b in reference_edit_pairs(counts):
        neighbors[a].append(b)
        neighbors[b].append(a)
    top_neighbor = {
        word: min(neighbors[word], key=lambda w: (-counts[w], w))
        for word in counts
        if neighbors[word]
    }
    forms = {
        word: neighbor
        for word, neighbor in top_neighbor.items()
        if counts[neighbor] >= dominance * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return normalize_rows(
        (
            w,
            forms.get(w),
            find_root(w),
            counts[w],
            len(neighbors[w]),
            counts.get(forms.get(w)),
        )
        for w in counts
    )


def create_words_df(spark, words):
    return spark.createDataFrame(
        pa.table({"word": pa.array(words, pa.string())})
    ).repartition(3)


@pytest.mark.concurrent
@pytest.mark.parametrize("alphabet", ["ab", "aaaaaab", "abcé", "aš日🎬"])
@pytest.mark.parametrize("crowded", [1, 10**6])
def test_finds_all_pairs_with_repeated_bigrams_and_split_buckets(
    spark, alphabet, crowded
):
    rng = random.Random(1)
    words = {"".join(rng.choices(alphabet, k=rng.randint(4, 14))) for _ in range(1500)}
    pairs = find_one_edit_pairs(
        create_words_df(spark, list(words)).selectExpr("word", "1L AS n"), crowded
    )
    result_df = pairs.selectExpr("least(a.word, b.word)", "greatest(a.word, b.word)")
    assert collect_sorted_rows(result_df) == reference_edit_pairs(words)
    assert "Cartesian" not in get_physical_plan(
        result_df
    ) and "NestedLoop" not in get_physical_plan(result_df)


def test_forms_and_roots_match_reference(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abZé", k=rng.randint(3, 6))) for _ in range(900)]
    occurrences = [word for word in words for _ in range(int(60 ** rng.random()))]
    expected = reference_spelling_groups(occurrences, 4, 2, 2)
    assert (
        collect_sorted_rows(
            group_spelling_variants(create_words_df(spark, occurrences), 4, 2, 2)
        )
        == expected
    )
    assert any(form not in (None, root) for _, form, root, *_ in expected)


def test_resolves_forms_transitively_and_breaks_ties_lexicographically(spark):
    counts = {"spelling" + "s" * step: 2 << step for step in range(7)}
    counts |= {"variant": 2, "varianz": 4, "variané": 4}
    actual = collect_sorted_rows(
        group_spelling_variants(
            create_words_df(spark, [*Counter(counts).elements()]), dominance=2
        )
    )
    assert {row[2] for row in actual[:7]} == {"spellingssssss"}
    assert actual[7] == ("variant", "varianz", "varianz", 2, 2, 4)
    assert actual[8] == ("varianz", None, "varianz", 4, 2, None)


@pytest.mark.parametrize(("grams", "count"), [(3, 2), (5, 3)])
def test_pivots_are_minimum_weight_non_overlapping_bigrams(grams, count):
    rng = np.random.default_rng(3)
    positions = rng.integers(1, 4, (200, grams)).cumsum(1)
    weights = rng.random((200, grams))
    for row_positions, row_weights, pivots in zip(
        positions, weights, choose_pivots(positions, weights, count)
    ):
        choices = map(list, combinations(range(grams), count))
        disjoint = [
            choice for choice in choices if np.diff(row_positions[choice]).min() >= 2
        ]
        assert pivots.tolist() == min(
            disjoint, key=lambda choice: row_weights[choice].sum()
        )


def test_extract_words_splits_into_letter_runs_and_lowercases_only_ascii(spark):
    docs = create_documents_df(spark, [(1, "ÉCOLE-Straße 3×4 naïve_ŒUF"), (2, None)])
    words = [row.word for row in extract_words(docs).collect()]
    assert words == "École straße × naïve uf".split()


def test_handles_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, "x" * 4999, "repeated " * 100_000 + "repeatet"]
    docs = with_clashing_columns(
        create_documents_df(spark, [(None, text) for text in texts] * 2)
    )
    words = extract_words(docs.selectExpr("*", "'mine' AS word")).select("word")
    words = words.union(create_words_df(spark, [None, ""] * 2)).selectExpr(
        "*", "0 AS n", "0 AS form"
    )
    assert collect_sorted_rows(group_spelling_variants(words)) == [
        ("repeated", None, "repeated", 200_000, 1, None),
        ("repeatet", "repeated", "repeated", 2, 1, 200_000),
        *((word, None, word, 2, 0, None) for word in ("separator", "stanbul")),
        *(("x" * length, None, "x" * length, 2, 1, None) for length in (4999, 5000)),
    ]
    assert group_spelling_variants(
        extract_words(create_documents_df(spark, []))
    ).isEmpty()
    with pytest.raises(ValueError):
        group_spelling_variants(words, min_length=3)
