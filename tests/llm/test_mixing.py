import math
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    has_no_python_udfs,
    split_words,
    with_clashing_columns,
)
from tests.support import normalize_rows, read_records, collect_sorted_rows
from watchstats.llm import jobs
from watchstats.llm.mixing import mix_sources, plan_mix
from watchstats.plans.staging import stage


def reference_targets(sizes):
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([1, 2, 3]))
    )
    targets = {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = {
            name: 3 * sizes[name] for name in shares if shares[name] > 3 * sizes[name]
        }
        if not capped:
            return targets | shares
        targets |= capped
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def assert_meets_targets(plan_rows, rows):
    sizes, by_source = Counter(), defaultdict(list)
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    for row in plan_rows:
        by_source[row.source].append(row)
    expected = [(id, len(split_words(text))) for id, text, _ in rows]
    assert normalize_rows(
        (row.doc_id, row.size) for row in plan_rows
    ) == normalize_rows(expected)
    for source, target in reference_targets(sizes).items():
        source_rows = by_source[source]
        copies = {row.copies for row in source_rows if row.size} or {0}
        assert all(row.source_size == sizes[source] for row in source_rows)
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert all(row.taken == row.copies * row.size for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert max(copies) <= min(min(copies) + 1, 3)


def test_job_meets_targets_without_python_udfs(spark, medium):
    rows = [
        (doc["doc_id"], doc["text"], doc["source"])
        for doc in read_records(medium, "documents")
    ]
    plan_df = jobs.source_mix(spark, medium)
    assert_meets_targets(plan_df.collect(), rows)
    assert has_no_python_udfs(plan_df)


def test_redistributes_excess_budget_of_small_sources_regardless_of_partitioning(spark):
    counts = {
        "huge": 900,
        "Z": 2,
        "é": 40,
        "\uff21": 75,
        "\U0001f3ac": 130,
        None: 9,
        "": 1,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(id, "word " * (1 + id % 17), source) for id, source in enumerate(sources)]
    rows += [(-1 - id, text, "odd") for id, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, None, "mute")
    ]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    plan_rows = plan_mix(docs, (1, 2, 3)).collect()
    assert_meets_targets(plan_rows, rows)
    assert {row.key for row in plan_rows} == {"mine"}
    assert collect_sorted_rows(
        plan_mix(docs.repartition(7), (1, 2, 3))
    ) == normalize_rows(plan_rows)


def test_projected_plan_matches_full_plan_without_rescanning_text(spark):
    rows = [(id, "word " * (id % 9), [*"ab", None][id % 3]) for id in range(90)]
    rows += [(None, text, "a") for text in EDGE_CASE_TEXTS] * 2
    docs = stage(with_clashing_columns(create_documents_df(spark, rows)))
    projected_df = plan_mix(docs, (1, 2, 3), columns=["doc_id", "key"])
    assert projected_df.columns == [
        "doc_id",
        "key",
        "size",
        "source_size",
        "target",
        "taken",
        "copies",
    ]
    assert collect_sorted_rows(projected_df) == collect_sorted_rows(
        plan_mix(docs, (1, 2, 3)), *projected_df.columns
    )
    assert set(projected_df.inputFiles()).isdisjoint(docs.inputFiles())


def test_sampled_documents_match_reference_sort_by_key(spark):
    rows = [(id, "word " * (1 + id % 23), "abc"[id % 7 % 3]) for id in range(600)]
    docs = create_documents_df(spark, rows)
    sizes = Counter()
    by_source = defaultdict(list)
    for id, text, source, row_hash in docs.selectExpr(
        "*", "xxhash64(0, doc_id, text)"
    ).collect():
        key = -math.log((row_hash % 2**64 // 2**11 + 1) / 2**53) / (1 + id % 5)
        by_source[source].append((key, id, len(text.split())))
        sizes[source] += len(text.split())
    expected = []
    for source, target in reference_targets(sizes).items():
        epochs, remaining = divmod(target, sizes[source])
        for _, id, size in sorted(by_source[source]):
            expected.append((id, epochs + (size / 2 < remaining)))
            remaining -= size
    plan_df = plan_mix(docs, (1, 2, 3), quality=F.expr("1 + doc_id % 5"))
    assert collect_sorted_rows(plan_df, "doc_id", "copies") == sorted(expected)


@pytest.mark.parametrize(("budget", "taken"), [(0.4, 0), (0.6, 10)])
def test_documents_with_tied_keys_are_sampled_together(spark, budget, taken):
    docs = create_documents_df(spark, [(id, "word", "only") for id in range(10)])
    assert (
        mix_sources(docs, {"only": 1}, budget, quality=F.lit(math.inf)).count() == taken
    )


def test_sampling_probability_increases_with_quality(spark):
    docs = create_documents_df(spark, [(id, "one two", "only") for id in range(20_000)])
    quality = F.expr("if(doc_id % 2 = 0, 4, 1)")
    sampled = mix_sources(docs, {"only": 1}, budget=0.05, quality=quality).collect()
    assert (
        len(sampled) == 1000 and 750 < sum(row.doc_id % 2 == 0 for row in sampled) < 840
    )


def test_mix_repeats_rows_unchanged_and_excludes_unweighted_sources(spark):
    rows = [(1, "a b", "wanted")] * 2 + [
        (2, "long " * 300_000, "unwanted"),
        (3, "c", None),
    ]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    mixed_df = mix_sources(docs, {"wanted": 1, None: 2})
    assert mixed_df.dtypes == docs.dtypes
    assert (
        collect_sorted_rows(mixed_df, "doc_id", "size")
        == [(1, "mine")] * 6 + [(3, "mine")] * 3
    )


def test_empty_corpus_returns_empty_mix(spark):
    assert plan_mix(create_documents_df(spark, []), (1, 2, 3)).isEmpty()
