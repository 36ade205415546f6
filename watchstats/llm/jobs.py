"""Jobs that run each operator on a full table with the production parameters.

The source directory contains `documents`, `labels`, `pages`, `url_labels` and `embeddings`, each
stored as `<name>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchstats.llm.byte_bpe import Vocabulary, encode_and_decode
from watchstats.llm.host_rules import apply_host_rules
from watchstats.llm.jaccard_join import jaccard_components
from watchstats.llm.line_dedup import remove_boilerplate
from watchstats.llm.masked_lm import score_pseudo_likelihood, train_masked_model
from watchstats.llm.mixing import plan_mix
from watchstats.llm.periodic_runs import find_periodic_runs, get_most_repeated_run
from watchstats.llm.quality_classifier import score_quality, train_quality_model
from watchstats.llm.spelling import group_spelling_variants, extract_words
from watchstats.llm.top_k import build_block_index, quantise, search_top_k
from watchstats.llm.toxicity import score_toxicity, train_toxicity_model
from watchstats.llm.url_filter import UrlRule, filter_urls, train_url_model
from watchstats.llm.vantage_trees import (
    build_vantage_index,
    search_nearest,
    tune_factor,
)

MIN_TOXICITY = 0.5
MIN_QUALITY = 0.7
SOURCE_WEIGHTS = (1, 2, 3)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def read(spark: SparkSession, source: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{table}.parquet")


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the labels for evaluation."""
    docs = read(spark, source, "documents")
    is_holdout = _assign_fold(5) == 0
    model = train_toxicity_model(
        docs, read(spark, source, "labels").filter(~is_holdout)
    )
    return _select_predictions(score_toxicity(docs, model), is_holdout, MIN_TOXICITY)


def host_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Compute document metrics and accept a document if it and its source pass the quality rules."""
    return apply_host_rules(read(spark, source, "documents"))


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Compute how many words each document contributes to a mix the same size as the corpus."""
    docs = read(spark, source, "documents")
    mix_plan = plan_mix(docs, SOURCE_WEIGHTS, columns=["doc_id", "source"])
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Classify every page as allowed or blocked by its URL, training on the `url_labels` table."""
    return classify_pages(
        read(spark, source, "pages"), read(spark, source, "url_labels")
    )


def classify_pages(pages: DataFrame, url_labels: DataFrame) -> DataFrame:
    """Classify pages with `URL_RULES`, falling back to a model trained on `url` and `blocked`."""
    model = train_url_model(url_labels)
    return filter_urls(pages.select("page_id", "url"), model, URL_RULES).drop("url")


def token_digests(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning checksums of its token ids and decoded bytes."""
    vocabulary = Vocabulary.load(RANK_FILE, tokenizers)
    token_ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encode_and_decode(read(spark, source, "documents"), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(token_ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return jaccard_components(read(spark, source, "documents"), n=3, threshold=0.9)


def texts_without_boilerplate(spark: SparkSession, source: str) -> DataFrame:
    """Return every text after removing lines that occur in many sources."""
    cleaned = remove_boilerplate(read(spark, source, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def pseudo_likelihoods(spark: SparkSession, source: str) -> DataFrame:
    """Train a masked language model on the corpus, and score every document with it."""
    docs = read(spark, source, "documents")
    return score_pseudo_likelihood(docs, train_masked_model(docs))


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Find the top 5 matches among all embeddings, using every 50th `vec_id` as a query."""
    vectors = read(spark, source, "embeddings").withColumn(
        "weights", quantise("embedding")
    )
    return search_top_k(
        vectors.filter("vec_id % 50 = 0"), build_block_index(vectors), k=5
    )


def approximate_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Find 20 approximate nearest neighbours among all embeddings for every 20th `vec_id`."""
    vectors, k = read(spark, source, "embeddings"), 20
    queries = vectors.filter("vec_id % 20 = 0")
    index = build_vantage_index(vectors)
    return search_nearest(queries, index, k, tune_factor(queries, index, k))


def spelling_groups(spark: SparkSession, source: str) -> DataFrame:
    """Map spelling variants of long words to their much more frequent canonical form."""
    return group_spelling_variants(extract_words(read(spark, source, "documents")))


def periodic_runs(spark: SparkSession, source: str) -> DataFrame:
    """Count the periodic runs in every document and report the one with the most repetitions."""
    return summarize_periodic_runs(read(spark, source, "documents"))


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's most repeated run, with checksums of its runs and collapsed text."""
    run_lines_sql = "transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\\n'))"
    docs_with_runs = find_periodic_runs(docs.select("doc_id", "text"))
    return docs_with_runs.withColumn("best", get_most_repeated_run("runs")).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "best.*",
        "1000 * best.length div best.period AS exponent_milli",
        f"sha2(array_join({run_lines_sql}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for quality, holding out 25% of the labels for evaluation."""
    docs = read(spark, source, "documents")
    model = train_quality_model(docs, get_trusted_doc_ids(spark, source))
    return _select_predictions(
        score_quality(docs, model), _is_quality_holdout(), MIN_QUALITY
    )


def get_trusted_doc_ids(spark: SparkSession, source: str) -> DataFrame:
    """Return the label rows of high-quality documents, excluding the holdout set."""
    return read(spark, source, "labels").filter(
        ~_is_quality_holdout() & (F.col("quality") == 1)
    )


def _is_quality_holdout() -> Column:
    return _assign_fold(4) == 2


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _select_predictions(
    scored: DataFrame, is_holdout: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_holdout.alias("held_out"), "score", predicted)
