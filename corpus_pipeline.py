"""Turn raw documents into the token ids of a filtered, deduplicated and mixed training corpus.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
Every stage except the last returns the `documents` schema; extra columns are dropped.

Null text is treated as empty, null sources are grouped as one source, and other nulls pass through.
Texts are never truncated. Duplicate rows are counted individually and are kept or dropped together.
Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchstats.llm import jobs
from watchstats.llm.byte_bpe import Vocabulary, encode_and_decode
from watchstats.llm.jaccard_join import drop_near_duplicates
from watchstats.llm.line_dedup import remove_boilerplate
from watchstats.llm.mixing import WORD_PATTERN, mix_sources
from watchstats.llm.quality_classifier import score_quality, train_quality_model
from watchstats.plans.staging import stage, staging_loop

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier and filter out documents that score below the threshold."""
    model = train_quality_model(docs, jobs.get_trusted_doc_ids(spark, sf_dir))
    return (
        score_quality(docs, model)
        .filter(F.col("score") >= jobs.MIN_QUALITY)
        .select(COLUMNS)
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in many sources, then drop documents with no words left.

    If an entire article is duplicated across many sources, the copy with the lowest id is kept.
    """
    cleaned = remove_boilerplate(docs, spare_first=True).filter(
        F.col("text").rlike(WORD_PATTERN)
    )
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs.select(COLUMNS), n=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting a row each time a document is sampled."""
    return mix_sources(docs.select(COLUMNS), jobs.SOURCE_WEIGHTS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and whether they decode back to the original text."""
    return encode_and_decode(docs, Vocabulary.load(jobs.RANK_FILE)).selectExpr(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "decoded = binary(coalesce(text, '')) AS round_trips",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", keep_one_of_each),
    ("source_mix", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet for the next stage.

    Once an output is written, the previous output and the stage's intermediate tables are deleted.
    """
    docs = jobs.read(spark, sf_dir, "documents")
    with staging_loop() as clean_up_staging:
        for _, transform in STAGES:
            docs = stage(transform(spark, docs, sf_dir))
            clean_up_staging()
    return docs
