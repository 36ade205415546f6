import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    has_no_python_udfs,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, normalize_rows, collect_sorted_rows
from watchstats.llm import jobs, jobs_sql
from watchstats.llm.line_dedup import remove_boilerplate, find_boilerplate_lines
from watchstats.plans.staging import stage


def test_job_matches_reference_sql_without_python_udfs(spark, medium):
    cleaned = jobs.texts_without_boilerplate(spark, medium)
    assert_matches_sql(cleaned, medium, jobs_sql.TEXTS_WITHOUT_BOILERPLATE)
    assert has_no_python_udfs(cleaned) and not cleaned.filter("n_removed > 0").isEmpty()


def test_removes_lines_by_distinct_site_count_not_occurrence_count(spark):
    rows = [
        (1, "Menu\nown words\n\nHouse style\nMenu", "a"),
        (2, "House style\nHouse style\nTwo sites", "a"),
        (3, " Menu\r\n\nTwo sites\nmenu\n", "b"),
        (4, "Menu", None),
        (5, "\n", "c"),
    ]
    cleaned = remove_boilerplate(create_documents_df(spark, rows), min_sites=3)
    assert collect_sorted_rows(cleaned, "doc_id", "text", "n_lines", "n_removed") == [
        (1, "own words\n\nHouse style", 5, 2),
        (2, "House style\nHouse style\nTwo sites", 3, 0),
        (3, "\nTwo sites\nmenu\n", 5, 1),
        (4, "", 1, 1),
        (5, "\n", 2, 0),
    ]


def reference_remove_boilerplate(rows, min_sites, keep_first):
    def get_line_set(text):
        return frozenset(line.strip(" \t\x0b\x0c\r") for line in text.split("\n")) - {
            ""
        }

    site_counts = Counter(
        line for line, _ in {(x, site) for _, t, site in rows for x in get_line_set(t)}
    )
    boilerplate = {line for line, count in site_counts.items() if count >= min_sites}
    for id, text, _ in rows:
        duplicate_ids = [
            other_id
            for other_id, other_text, _ in rows
            if get_line_set(other_text) == get_line_set(text)
        ]
        if not (
            keep_first
            and get_line_set(text) <= boilerplate
            and id == min(duplicate_ids)
        ):
            text = "\n".join(
                x for x in text.split("\n") if not get_line_set(x) & boilerplate
            )
        yield id, text


@pytest.mark.concurrent
@pytest.mark.parametrize("spare_first", [False, True])
def test_matches_reference_on_random_pages(spark, spare_first):
    rng = random.Random(3)
    pages = (
        [rng.choice(["", " "]) + generate_text(rng, 1, 150) for _ in range(n % 4)]
        for n in range(400)
    )
    rows = [
        (id, "\n".join(page), rng.choice([*"abcdef", None]))
        for id, page in enumerate(pages)
    ]
    cleaned = remove_boilerplate(
        stage(create_documents_df(spark, rows)), "source", 4, spare_first
    )
    assert collect_sorted_rows(cleaned, "doc_id", "text") == list(
        reference_remove_boilerplate(rows, 4, spare_first)
    )
    assert has_no_python_udfs(cleaned)


@pytest.mark.concurrent
@pytest.mark.parametrize("size", [20, 290, 310, 600])
def test_keeps_one_article_copy_and_removes_shared_passage_of_any_length(spark, size):
    # Synthetic (input text, expected output) pairs, assigned round-robin to 12 sources.
    rng = random.Random(1)
    passage, paragraph = (generate_text(rng, 200)[:size] for _ in range(2))
    pages = [generate_text(rng, 60) for _ in range(12)]
    article = f"{generate_text(rng, 80)}\n{paragraph}"
    cases = [(f"{page}\n{passage}", page) for page in pages]
    cases += [(article, article), *[(article, ""), (f" {article}\n", "")] * 6]
    texts, expected = zip(*cases)
    docs = create_documents_df(
        spark, [(id, text, f"site {id % 12}") for id, text in enumerate(texts)]
    )
    cleaned = remove_boilerplate(docs, spare_first=True)
    assert collect_sorted_rows(cleaned, "doc_id", "text") == list(enumerate(expected))


def test_keeps_duplicate_rows_of_first_copy_and_orders_null_ids_last(spark):
    rows = [
        (None, "Story", "a"),
        (5, "Story", "b"),
        (5, "Story", "b"),
        (6, "Story", "c"),
    ]
    rows += [(None, "Other", "a"), (None, "Other", "b")]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    cleaned = remove_boilerplate(docs, min_sites=2, spare_first=True).filter(
        "text != ''"
    )
    assert (
        collect_sorted_rows(cleaned, "doc_id", "text")
        == [(None, "Other")] * 2 + [(5, "Story")] * 2
    )


def test_site_threshold_uses_exact_distinct_counts(spark):
    site_counts = [100, 4000, *range(4980, 5020), 6000, 20_000]
    lines = spark.createDataFrame([(count,) for count in site_counts], "line long")
    site_expr = "explode(sequence(line * line + 1, line * line + line)) AS site"
    occurrences = lines.selectExpr("line", site_expr)
    actual = find_boilerplate_lines(occurrences.union(occurrences), 5000)
    assert collect_sorted_rows(actual) == [
        (count,) for count in site_counts if count >= 5000
    ]


def test_handles_edge_case_rows(spark):
    unique_lines = [f"line {number}" for number in range(60_000)]
    rows = [(id % 3 or None, text, None) for id, text in enumerate(EDGE_CASE_TEXTS)] * 2
    footer_rows = [(7, "\nFooter\n".join(unique_lines), "a"), (7, "Footer", "b")]
    docs = with_clashing_columns(create_documents_df(spark, rows + footer_rows))
    cleaned = remove_boilerplate(docs, min_sites=2)
    expected = [*(row[:2] for row in rows), (7, "\n".join(unique_lines)), (7, "")]
    assert collect_sorted_rows(cleaned, "doc_id", "text", "lines") == normalize_rows(
        (*r, "mine") for r in expected
    )
    assert cleaned.columns == [*docs.columns, "n_lines", "n_removed"]
    assert remove_boilerplate(create_documents_df(spark, [])).isEmpty()
