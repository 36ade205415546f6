import random
from collections import Counter

import pyarrow as pa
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
from tests.support import normalize_rows, read_records, collect_sorted_rows
from watchstats.llm import jobs
from watchstats.llm.host_rules import (
    METRIC_COLUMNS,
    apply_host_rules,
    fit_beta_prior,
    measure_texts,
)


def measured_by_hand(text):
    words = split_words(text)
    lines = list(filter(split_words, (text or "").split("\n")))
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    covered = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a a a ", "é# ", "\n", "\r"]), max_size=30)
    )
)
def test_text_metrics_match_reference(fragments):
    texts = list(map("".join, fragments))
    actual = measure_texts(pa.array(texts, pa.string())).to_pylist()
    assert [tuple(row.values()) for row in actual] == list(map(measured_by_hand, texts))


def test_job_computes_metrics_and_keeps_passing_documents(spark, medium):
    expected = []
    for doc in read_records(medium, "documents"):
        num_words, *_, num_repeated = metrics = measured_by_hand(doc["text"])
        failed = num_words < 20 or 100 * num_repeated > 30 * num_words
        expected.append((doc["doc_id"], *metrics, failed, not failed))
    actual = collect_sorted_rows(
        jobs.host_verdicts(spark, medium),
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
    )
    assert actual == normalize_rows(expected)


def test_rejects_high_failure_rate_host_unless_sample_is_small(spark):
    rng = random.Random(1)
    hosts = {f"site{n}": (36, 4) for n in range(40)} | {
        "farm": (6, 54),
        "unlucky": (1, 2),
    }
    texts = [
        (text, host)
        for host, (num_passing, num_failing) in hosts.items()
        for text in [generate_text(rng, 30)] * num_passing + ["too short"] * num_failing
    ]
    result = apply_host_rules(
        create_documents_df(spark, [(id, *row) for id, row in enumerate(texts)])
    )
    kept_by_host = Counter(row.host for row in result.collect() if row.kept)
    assert kept_by_host == {
        host: num_passing for host, (num_passing, _) in hosts.items() if host != "farm"
    }


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = random.Random(2)
    sizes = [rng.randint(1, 60) for _ in range(4000)]
    failures = [rng.binomialvariate(size, rng.betavariate(2, 8)) for size in sizes]
    hosts = spark.createDataFrame(pa.table({"documents": sizes, "failures": failures}))
    assert fit_beta_prior(hosts) == pytest.approx((2, 8), rel=0.1)


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "texts", [[], [None], [*EDGE_CASE_TEXTS, "long line\n" * 200_000]], ids=len
)
def test_handles_edge_case_rows(spark, texts):
    rows = [(id % 3 or None, text, None) for id, text in enumerate(texts)] * 2
    result = apply_host_rules(with_clashing_columns(create_documents_df(spark, rows)))
    expected = [(id, *measured_by_hand(text), False) for id, text, _ in rows]
    assert collect_sorted_rows(
        result, "doc_id", *METRIC_COLUMNS, "kept"
    ) == normalize_rows(expected)
