"""Allow or block URLs using explicit rules, falling back to a character n-gram model.

Parsing, rule matching and scoring are column expressions, so they run in one pass with no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchstats.llm.frames import pack, sample, unpack

GRAM_LENGTHS = (3, 4, 5)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Linear model of the log-odds of blocking a URL: `bias` plus its hashed n-gram weights."""

    weights: Sequence[float]
    bias: float


def filter_urls(
    pages: DataFrame, model: UrlModel, rules: Iterable[UrlRule] = ()
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` ('allow' or 'block') and `block_score` for each `url`.

    The longest matching rule takes precedence, with ties broken by rule order. If none matches,
    `rule` is null and URLs scoring above 0.5 are blocked. A URL that is null or lacks `://` has an
    empty host and path. Rows are classified independently, including duplicates, and empty input
    gives empty output. Existing columns with the same names as the added ones are overwritten.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = (
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    model_verdict = F.when(F.col("block_score") > 0.5, "block").otherwise("allow")
    classified_df = (
        pack(pages, **_parse_url_columns())
        .withColumn("block_score", _block_score(model))
        .withColumn(
            "decision", F.coalesce(*rule_matches, F.array(F.lit(None), model_verdict))
        )
        .withColumns({"rule": F.col("decision")[0], "verdict": F.col("decision")[1]})
    )
    return unpack(classified_df, "host", "path", "rule", "verdict", "block_score")


def train_url_model(
    labelled: DataFrame,
    max_per_class: int = 5_000,
    slots: int = 1 << 14,
    ridge: float = 1e-4,
) -> UrlModel:
    """Fit logistic regression on `url` and `blocked`, using up to `max_per_class` rows per class.

    Rows with nulls and duplicate rows are dropped. If only one class is present, the model always
    predicts that class. With no examples, it allows every URL.
    """
    valid_df = labelled.select(
        "url", F.col("blocked").cast("double").alias("label")
    ).dropna()
    allowed, blocked = (
        sample(valid_df.filter(valid_df.label == label), max_per_class)
        for label in (0, 1)
    )
    examples = allowed.union(blocked).coalesce(1).distinct()
    examples = (
        examples.withColumns(_parse_url_columns())
        .withColumn("grams", _hash_ngrams())
        .cache()
    )
    try:
        num_examples, num_positives = examples.selectExpr(
            "count(1)", "count_if(label = 1)"
        ).first()
        if num_positives in (0, num_examples):
            return UrlModel([0.0], 10.0 if num_positives else -10.0)
        hashing_tf = HashingTF(
            numFeatures=slots, binary=True, inputCol="grams", outputCol="features"
        )
        regression = LogisticRegression(
            regParam=ridge, standardization=False, maxIter=60
        )
        model = regression.fit(hashing_tf.transform(examples))
        return UrlModel(model.coefficients.toArray().tolist(), model.intercept)
    finally:
        examples.unpersist()


def _parse_url_columns() -> dict[str, Column]:
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    return {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}


def _hash_ngrams() -> Column:
    """Hash all character n-grams, treating host and path n-grams as separate features."""

    def hash_column_ngrams(col_name: str, n: int) -> Column:
        padded = F.concat(F.lit("^"), F.lower(col_name), F.lit("$"))
        ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))"), 1)
        return F.transform(ngrams, lambda ngram: F.hash(F.lit(col_name), ngram))

    return F.concat(
        *(
            hash_column_ngrams(col_name, n)
            for col_name in ("host", "path")
            for n in GRAM_LENGTHS
        )
    )


def _block_score(model: UrlModel) -> Column:
    # Constant folding turns this into one array literal, much faster than a literal per weight.
    weights = F.from_json(F.lit(json.dumps(list(model.weights))), "array<double>")
    # Match the feature index that HashingTF assigns to an integer.
    indices = F.transform(
        _hash_ngrams(), lambda ngram: F.pmod(F.hash(ngram), len(model.weights))
    )
    margin = F.aggregate(
        F.array_distinct(indices),
        F.lit(float(model.bias)),
        lambda acc, index: acc + weights[index],
    )
    return 1 / (1 + F.exp(-margin))
