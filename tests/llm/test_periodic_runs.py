import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    split_words,
    with_clashing_columns,
)
from tests.support import normalize_rows, get_physical_plan, collect_sorted_rows
from watchstats.llm import jobs
from watchstats.llm.periodic_runs import RunFinder, find_periodic_runs

# Generate nested repeats by recursively concatenating, repeating and truncating phrases.
NESTED_REPEATS = st.recursive(
    st.text("abc", min_size=1, max_size=4),
    lambda inner: st.builds(
        lambda parts, repeats, offset: ("".join(parts) * repeats)[offset:400],
        st.lists(inner, min_size=1, max_size=3),
        st.integers(1, 9),
        st.integers(0, 3),
    ),
)


def reference_periodic_runs(words, min_length=6, min_repeats=4):
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(min_length, min_repeats * period):
                    periods.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda r: r[::2]
    )


def reference_collapse_runs(words, runs):
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


class ComparisonCountingWord(str):
    comparisons = 0
    __hash__ = str.__hash__

    def __eq__(self, other):
        ComparisonCountingWord.comparisons += 1
        return str.__eq__(self, other)

    def __ne__(self, other):
        return not self == other


def test_all_short_binary_sequences_match_brute_force():
    for words in product("ab", repeat=14):
        assert RunFinder(1, 3).read(words) == reference_periodic_runs(words, 1, 3)


@settings(deadline=None, database=None, max_examples=400)
@given(
    prefix=st.text("abc", max_size=40),
    text=NESTED_REPEATS,
    min_repeats=st.integers(3, 5),
)
def test_nested_repeats_match_brute_force(prefix, text, min_repeats):
    assert RunFinder(6, min_repeats).read(prefix + text) == reference_periodic_runs(
        prefix + text, 6, min_repeats
    )


def test_detects_exactly_three_repeats_at_any_offset_and_rotation():
    for period, offset in product(range(2, 34), range(17)):
        for rotation in range(period):
            phrase = "a" * rotation + "b" + "a" * (period - 1 - rotation)
            assert (offset, 3 * period, period) in RunFinder(1, 3).read(
                [*range(offset), *phrase * 3]
            )


def test_run_is_emitted_when_a_word_breaks_the_period():
    finder = RunFinder(6, 4)
    for word in "x" + "ab" * 4 + "a":
        finder.append(word)
    assert finder.runs == []
    finder.append("a")
    assert finder.runs == [(1, 9, 2)]


@pytest.mark.parametrize(
    "text",
    [
        "a" * 40_000,
        ("a" * 5_000 + "b") * 8,
        (("ab" * 30 + "a") * 30 + "b") * 20,
        "".join("a" * length + "b" for length in range(280)),
        "".join("ab"[number.bit_count() % 2] for number in range(40_000)),
        "".join(
            "ab"[int((n + 1) * 0.618034) - int(n * 0.618034)] for n in range(40_000)
        ),
    ],
    ids=["one word", "long phrases", "nested", "growing", "Thue-Morse", "Fibonacci"],
)
def test_comparisons_per_word_are_bounded_on_worst_case_inputs(text):
    ComparisonCountingWord.comparisons = 0
    RunFinder(6, 4).read(map(ComparisonCountingWord, text))
    assert ComparisonCountingWord.comparisons < 150 * len(text)


def test_job_summarizes_most_repeated_run_without_shuffle(spark, small):
    rows = [
        (1, "x " + "a b " * 6 + "c " * 6),
        (2, "a b c " * 4 + "a " + "d e " * 4),
        (3, "a a"),
    ]
    assert [
        row[:6]
        for row in collect_sorted_rows(
            jobs.summarize_periodic_runs(create_documents_df(spark, rows))
        )
    ] == [
        (1, 2, 1, 12, 2, 6000),
        (2, 2, 0, 13, 3, 4333),
        (3, 0, None, None, None, None),
    ]
    assert "Exchange" not in get_physical_plan(jobs.periodic_runs(spark, small))


def test_handles_edge_cases(spark):
    def compute_expected(text):
        runs = reference_periodic_runs(split_words(text))
        return runs, reference_collapse_runs(split_words(text), runs)

    phrase = f"first {generate_text(random.Random(1), 30_000, 10**9)}"
    expected = {
        text: compute_expected(text)
        for text in [*EDGE_CASE_TEXTS, "日本\t\xa0\n" * 5, "Go go " * 3]
    }
    expected[f"{phrase}\n" * 5] = [(0, 150_005, 30_001)], phrase
    docs = create_documents_df(spark, [(None, text) for text in expected] * 2)
    docs = with_clashing_columns(docs.selectExpr("*", "0 AS runs", "0 AS found"))
    result_df = find_periodic_runs(docs)
    assert collect_sorted_rows(result_df, "runs", "collapsed") == normalize_rows(
        [*expected.values()] * 2
    )
    assert result_df.columns == [*docs.columns, "collapsed"]
    assert find_periodic_runs(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        find_periodic_runs(docs, min_repeats=2)
