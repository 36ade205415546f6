"""Test each corpus pipeline stage on the output of the previous stage."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    split_words,
    with_clashing_columns,
)
from tests.llm.test_jaccard_join import reference_components
from tests.support import read_records
from watchstats.llm import jobs
from watchstats.plans.staging import stage

# Synthetic boilerplate line shared by many sources.
FOOTER = "All rights are reserved by the makers of this page."


def write_corpus(folder, template_folder, docs):
    schema = pq.read_schema(f"{template_folder}/documents.parquet").append(
        pa.field("score", pa.string())
    )
    pq.write_table(pa.Table.from_pylist(docs, schema), folder / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{template_folder}/labels.parquet"), folder / "labels.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def outputs(spark, small, tmp_path_factory):
    """Return the pipeline's input rows, followed by the output rows of each stage."""
    docs = read_records(small, "documents")
    for doc in random.Random(1).sample(docs, 60):
        docs.append(
            {
                **doc,
                "doc_id": 1000 + len(docs),
                "text": f"Again {doc['text']}\n{FOOTER}",
            }
        )
    docs += [
        {"doc_id": 2000 + id, "text": text} for id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    folder = write_corpus(tmp_path_factory.mktemp("corpus"), small, docs)
    dfs = [jobs.read(spark, folder, "documents")]
    for _, transform in corpus_pipeline.STAGES:
        dfs.append(stage(transform(spark, dfs[-1], folder)))
    assert all(df.dtypes == dfs[0].drop("score").dtypes for df in dfs[1:-1])
    return [df.collect() for df in dfs]


def test_quality_filter_agrees_with_labels(small, outputs):
    retained_ids = {row.doc_id for row in outputs[1]}
    correct = [
        (row["doc_id"] in retained_ids) == row["quality"]
        for row in read_records(small, "labels")
    ]
    assert sum(correct) >= 0.95 * len(correct)


def test_removes_boilerplate_and_updates_lengths(outputs):
    assert any(FOOTER in (row.text or "") for row in outputs[1])
    for row in outputs[2]:
        assert (
            FOOTER not in row.text
            and split_words(row.text)
            and row.n_chars == len(row.text)
        )


def test_deduplication_keeps_lowest_id_per_near_duplicate_group(outputs):
    groups = reference_components(
        [(row.doc_id, row.text) for row in outputs[2]], 5, 0.8
    )
    assert sorted(row.doc_id for row in outputs[3]) == sorted(
        {min_id for *_, min_id in groups}
    )
    assert len(outputs[3]) < len(outputs[2]) - 40


def test_mix_resamples_documents_and_preserves_corpus_size(outputs):
    before, after = (
        [len(split_words(row.text)) for row in rows] for rows in outputs[3:5]
    )
    assert set(outputs[4]) < set(outputs[3]) and len(set(outputs[4])) < len(outputs[4])
    assert sum(after) == pytest.approx(sum(before), rel=0.1)


def test_tokenization_round_trips_every_mixed_document(outputs):
    assert sorted(row.doc_id for row in outputs[5]) == sorted(
        row.doc_id for row in outputs[4]
    )
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0 for row in outputs[5]
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_nulls_duplicates_and_extra_columns(spark, small, name):
    rows = [
        (id or None, text)
        for id, text in enumerate([*EDGE_CASE_TEXTS, "on and " * 100_000])
    ] * 2
    docs = create_documents_df(spark, rows).selectExpr(
        "*", "string(NULL) AS lang", "bigint(NULL) AS n_chars"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, with_clashing_columns(docs), small
    )
    copies = Counter(row.doc_id for row in result_df.collect())
    assert copies and all(count % 2 == 0 for count in copies.values())
    assert result_df.columns == corpus_pipeline.COLUMNS or name == "byte_bpe"


def test_pipeline_handles_empty_corpus_and_cleans_up_intermediate_tables(
    spark, small, tmp_path
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.glob("watchstats/*"))
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, small, [])).isEmpty()
    assert len(set(checkpoint_dir.glob("watchstats/*")) ^ before) == 1
