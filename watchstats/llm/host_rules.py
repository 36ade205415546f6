"""Document-level quality rules, and host-level filtering based on each host's failure rate."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstats.llm.tasks import apply_text_udf
from watchstats.llm.text import (
    distinct,
    is_space,
    count_remaining_items,
    hash_lines,
    hash_ngrams,
    to_utf8_bytes,
    words,
)
from watchstats.plans.joins import lookup_join
from watchstats.plans.staging import stage

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
TOO_SHORT_OR_REPETITIVE = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"
# Lower and upper bounds on the prior's strength, as a pseudo-count of documents per host.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2, 1000


def apply_host_rules(
    docs: DataFrame,
    host_col: str = "source",
    failure_condition: str = TOO_SHORT_OR_REPETITIVE,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Flag documents as `kept` if they pass the quality rules and their host is not rejected.

    Return `doc_id`, the `METRIC_COLUMNS`, `base_failed` (the SQL `failure_condition` evaluated on
    the metrics), `kept`, `host`, `host_failure_rate` and `host_rejected`. There is one output row
    per input row, duplicates are counted, and empty input gives empty output. Null text has no
    words, and null hosts are grouped as one host. A host is rejected only if its rate is strictly
    above `max_failure_rate`. Other input columns are ignored, regardless of their names.
    """
    metrics_col = apply_text_udf(
        docs, measure_texts, ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    )
    doc_metrics = stage(
        docs.select(
            "doc_id", F.col(host_col).alias("host"), metrics_col.alias("measures")
        )
        .select("doc_id", "host", "measures.*")
        .withColumns(
            {"base_failed": F.expr(failure_condition), "host_key": F.xxhash64("host")}
        )
    )
    is_host_rejected = F.col("host_failure_rate") > max_failure_rate
    return lookup_join(
        doc_metrics, _compute_smoothed_failure_rates(doc_metrics), "host_key"
    ).select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        (~F.col("base_failed") & ~is_host_rejected).alias("kept"),
        "host",
        "host_failure_rate",
        is_host_rejected.alias("host_rejected"),
    )


def measure_texts(texts: pa.Array) -> pa.StructArray:
    """Compute the `METRIC_COLUMNS` for each text. Words are delimited by ASCII whitespace.

    The metrics count words, code points in words, `SYMBOLS` characters, non-blank lines that
    duplicate an earlier line, and words covered by a repeated 8-gram.
    """
    text_bytes = to_utf8_bytes(texts)
    text_words = words(text_bytes)
    line_hashes = hash_lines(text_bytes)
    is_continuation_byte = text_bytes.values & 0xC0 == 0x80

    is_full_ngram = count_remaining_items(text_words) >= REPEAT_WINDOW
    ngram_hashes = hash_ngrams(text_words, REPEAT_WINDOW) + text_words.owners().view(
        np.uint64
    )
    repeats_started = np.cumsum(
        is_full_ngram & pd.Index(ngram_hashes).duplicated(keep=False)
    )
    repeats_ended = np.concatenate([np.zeros(REPEAT_WINDOW, int), repeats_started])[
        : len(repeats_started)
    ]

    columns = [
        text_words.sizes(),
        text_bytes.sizes()
        - text_bytes.counts(is_space(text_bytes.values) | is_continuation_byte),
        text_bytes.counts(
            np.logical_or.reduce([text_bytes.values == symbol for symbol in SYMBOLS])
        ),
        line_hashes.sizes() - distinct(line_hashes).sizes(),
        text_words.counts(repeats_started > repeats_ended),
    ]
    return pa.StructArray.from_arrays(columns, METRIC_COLUMNS)


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior on failure rates to per-host `documents` and `failures` counts.

    Return `(alpha, beta)`, estimated by the method of moments from the between-host variance,
    corrected for sampling variance (Kleinman, 1973).
    """
    n_hosts, n_docs, n_failures, weighted_sq_rate_sum, sq_size_sum = (
        host_counts.selectExpr(
            "count(1)",
            "sum(documents)",
            "sum(failures)",
            "sum(failures / documents * failures)",
            "sum(double(documents) * documents)",
        ).first()
    )
    mean = n_failures / n_docs if n_hosts else 0.0
    strength = STRONGEST_PRIOR
    if 1 < n_hosts < n_docs and 0 < mean < 1:
        chi_square = (weighted_sq_rate_sum - n_failures * mean) / (mean * (1 - mean))
        correlation = (chi_square - n_hosts + 1) / (
            n_docs - sq_size_sum / n_docs - n_hosts + 1
        )
        if correlation > 0:
            strength = min(max(1 / correlation - 1, WEAKEST_PRIOR), STRONGEST_PRIOR)
    return mean * strength, (1 - mean) * strength


def _compute_smoothed_failure_rates(doc_metrics: DataFrame) -> DataFrame:
    """Return each host's posterior mean failure rate. Small hosts shrink toward the corpus rate."""
    host_counts = doc_metrics.groupBy("host_key").agg(
        F.count("*").alias("documents"), F.count_if("base_failed").alias("failures")
    )
    alpha, beta = fit_beta_prior(host_counts)
    rate = (F.col("failures") + alpha) / (F.col("documents") + alpha + beta)
    return host_counts.select("host_key", rate.alias("host_failure_rate"))
