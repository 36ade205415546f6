"""Score toxicity with two Kneser-Ney bigram models, trained on toxic and non-toxic text.

Each class backs off from its bigram counts to its continuation counts (the number of distinct
words that precede a word), and then to the pooled continuation counts of both classes.

Toxic text consists mostly of neutral words. With the standard discount of less than 1, sampling
noise in those words overwhelms the few informative ones. Each class's discount therefore also
subtracts the count explained by chance or by the other class's use of the same n-gram. That
probability mass moves to the pooled distribution, which is identical in both models.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchstats.llm.frames import sample
from watchstats.llm.linear import LinearScore, fit_logistic
from watchstats.llm.tasks import (
    Batches,
    apply_text_udf,
    map_text_slices,
    to_list_array,
    to_matrix,
)
from watchstats.llm.text import RaggedArray, mix64, tokens
from watchstats.plans.staging import stage, stage_counted

# One model pair uses whole words. A second uses five-byte prefixes, so that unseen variants of a
# known insult still match.
STEM_LENGTHS = (None, 5)
NUM_FOLDS = 3
DISCOUNT = 0.75
# Significance levels: discount by the number of occurrences that would all fall in one class by
# chance with this probability.
WORD_CHANCE, BIGRAM_CHANCE = 1e-3, 1e-8
# Also discount by this multiple of the count expected from the other class's rate.
CROSS_CLASS_DISCOUNT_FACTOR = 6
# Words retain at least this fraction of `count - DISCOUNT`, so small label sets still give a signal.
PLAIN_SHARE = 0.01
# Neutral tokens added to every text's length, so that one word cannot dominate a short text's score.
PADDING = 20

_START_TOKEN = 0


@dataclass(frozen=True)
class LanguageModelPair:
    """Non-toxic and toxic models. Arrays have a column per class and a final row for unseen keys."""

    words: pd.Index
    word_chances: np.ndarray
    contexts: pd.Index
    backoff_weights: np.ndarray
    bigrams: pd.Index
    bigram_chances: np.ndarray

    def chances(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the probability of each word given its context, under both models."""
        bigram_probs = self.bigram_chances.take(
            self.bigrams.get_indexer(mix64(contexts) + words), 0
        )
        weights = self.backoff_weights.take(self.contexts.get_indexer(contexts), 0)
        return bigram_probs + weights * self.word_chances.take(
            self.words.get_indexer(words), 0
        )

    def log_ratios(self, words: RaggedArray) -> np.ndarray:
        """Return length-normalized toxic/non-toxic log-likelihood ratios, offset so unseen words give 0."""
        non_toxic_probs, toxic_probs = self.chances(
            words.shifted(-1, _START_TOKEN), words.values
        ).T
        unseen_non_toxic, unseen_toxic = self.word_chances[-1]
        token_log_ratios = np.log(
            toxic_probs / non_toxic_probs * (unseen_non_toxic / unseen_toxic)
        )
        return words.sums(token_log_ratios) / (words.sizes() + PADDING)


@dataclass(frozen=True)
class ToxicityModel:
    """One model pair per `STEM_LENGTHS` entry, and a calibrator mapping log ratios to a probability."""

    pairs: Sequence[LanguageModelPair]
    calibration: LinearScore


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 10_000,
    max_bytes: int = 64 << 20,
) -> ToxicityModel:
    """Fit the models to `labels`, which has `doc_id` and `toxic` (1 or 0; null is ignored).

    Samples up to `max_labelled` labelled documents without truncating them, downsampling further
    to about `max_bytes` if needed. Examples are deduplicated by text and label. The models retain
    every word in the sample and every bigram whose count exceeds its discount. Scores are
    calibrated on out-of-fold log ratios. If either class has no examples, every text gets the same
    score.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    sampled_labels = F.broadcast(sample(valid_labels, max_labelled))
    examples = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .drop("doc_id")
        .distinct()
    )
    examples = examples.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(NUM_FOLDS)))
    examples, total_bytes = stage_counted(examples, "sum(octet_length(text))")
    if total_bytes > max_bytes:
        examples = stage(
            examples.filter(F.crc32("text") / 2**32 < max_bytes / total_bytes)
        )
    *fold_pairs, final_pairs = _fit_model_pairs(examples)

    def score_out_of_fold(batches: Batches) -> Batches:
        for batch in batches:
            for fold, pairs in enumerate(fold_pairs):
                held_out = batch.filter(batch["fold"].to_numpy() == fold)
                ratios = to_list_array(_compute_log_ratios(pairs, held_out["text"]))
                yield pa.record_batch({"toxic": held_out["toxic"], "ratios": ratios})

    scored = map_text_slices(
        examples, score_out_of_fold, "toxic boolean, ratios array<double>"
    ).toArrow()
    ratios = to_matrix(scored["ratios"], len(STEM_LENGTHS))
    return ToxicityModel(final_pairs, fit_logistic(ratios, scored["toxic"].to_numpy()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the whole text is toxic, without a shuffle.

    Rows are scored independently, including duplicates, and empty input produces empty output.
    Null or empty text gets the same score as neutral text. An existing `score` column is replaced.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            model.calibration.probabilities(_compute_log_ratios(model.pairs, texts))
        )

    return docs.withColumn("score", apply_text_udf(docs, score_batch, "double"))


def _compute_log_ratios(
    pairs: Sequence[LanguageModelPair], texts: pa.Array
) -> np.ndarray:
    spans = tokens(texts, punctuation=False)
    return np.column_stack(
        [pair.log_ratios(spans.hashes(n)) for pair, n in zip(pairs, STEM_LENGTHS)]
    )


def _extract_distinct_bigrams(batches: Batches) -> Batches:
    """Yield bigrams deduplicated within each text, so that repeated phrases add no weight."""
    for batch in batches:
        fold_class_ids = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy(
            zero_copy_only=False
        )
        spans = tokens(batch["text"], punctuation=False)
        for stem_index, stem_length in enumerate(STEM_LENGTHS):
            words = spans.hashes(stem_length)
            contexts = words.shifted(-1, _START_TOKEN)
            doc_indices = words.owners()
            dedup_keys = mix64(mix64(contexts) + words.values) + doc_indices.view(
                np.uint64
            )
            is_first = ~pd.Index(dedup_keys).duplicated()
            yield pa.record_batch(
                {
                    "view": np.full(is_first.sum(), stem_index),
                    "context": contexts[is_first].view(np.int64),
                    "word": words.values[is_first].view(np.int64),
                    "cell": fold_class_ids[doc_indices[is_first]],
                }
            )


def _fit_model_pairs(examples: DataFrame) -> list[tuple[LanguageModelPair, ...]]:
    """Fit model pairs with each fold held out, then on all folds, from one bigram aggregation."""
    bigrams = map_text_slices(
        examples,
        _extract_distinct_bigrams,
        "view long, context long, word long, cell long",
    )
    count_exprs = [
        F.count_if(F.col("cell") == i).alias(f"in_{i}") for i in range(2 * NUM_FOLDS)
    ]
    bigram_counts = stage(bigrams.groupBy("view", "context", "word").agg(*count_exprs))
    counts_by_stem = (
        bigram_counts.filter(F.col("view") == stem_index)
        for stem_index in range(len(STEM_LENGTHS))
    )
    return list(zip(*map(_fit_stem_models, counts_by_stem)))


def _fit_stem_models(counted: DataFrame) -> list[LanguageModelPair]:
    """Fit a model pair per training split from the bigram counts for one stem length.

    Collects all words to the driver, but only bigrams whose count exceeds the discount for at
    least one split and class.
    """
    splits = range(NUM_FOLDS + 1)
    counts = {
        (split, label): sum(
            F.col(f"in_{2 * fold + label}")
            for fold in range(NUM_FOLDS)
            if fold != split
        )
        for split in splits
        for label in (0, 1)
    }

    def map_counts(transform: Callable[[Column], Column], name: str) -> Column:
        return F.array(*map(transform, counts.values())).cast("array<int>").alias(name)

    continuation_counts = map_counts(lambda count: F.count_if(count > 0), "counts")
    words = counted.groupBy("word").agg(continuation_counts).toArrow().sort_by("word")
    discounts = [
        _compute_discounts(_get_count_matrix(words, "counts", split), BIGRAM_CHANCE)
        for split in splits
    ]
    discounted_counts = (
        count
        - discounts[split][0][label]
        - counts[split, 1 - label] * discounts[split][1][label]
        for (split, label), count in counts.items()
    )
    significant_df = counted.filter(F.greatest(*discounted_counts) > 0)
    significant_df = significant_df.select(
        "context", "word", map_counts(lambda count: count, "counts")
    )
    context_totals = counted.groupBy("context").agg(map_counts(F.sum, "totals"))
    bigrams = context_totals.join(significant_df, "context").toArrow()
    return [_smooth_counts(words, bigrams, split) for split in splits]


def _smooth_counts(words: pa.Table, bigrams: pa.Table, split: int) -> LanguageModelPair:
    """Convert one training split's counts into interpolated probabilities."""
    continuation_counts = _get_count_matrix(words, "counts", split)

    def apply_discounts(counts: np.ndarray, significance_level: float) -> np.ndarray:
        fixed_discounts, cross_class_rates = _compute_discounts(
            continuation_counts, significance_level
        )
        return np.maximum(
            counts - fixed_discounts - counts[:, ::-1] * cross_class_rates, 0
        )

    def get_hashes(table: pa.Table, column: str) -> np.ndarray:
        return table[column].to_numpy().view(np.uint64)

    class_totals = np.maximum(continuation_counts.sum(0), 1)
    pooled_probs = (
        np.maximum(continuation_counts.sum(1, keepdims=True) - DISCOUNT, 0)
        / class_totals.sum()
    )
    pooled_probs += (1 - pooled_probs.sum()) / len(pooled_probs)
    min_counts = PLAIN_SHARE * (continuation_counts - DISCOUNT)
    word_probs = (
        np.maximum(apply_discounts(continuation_counts, WORD_CHANCE), min_counts)
        / class_totals
    )

    context_totals = np.maximum(_get_count_matrix(bigrams, "totals", split), 1)
    bigram_probs = (
        apply_discounts(_get_count_matrix(bigrams, "counts", split), BIGRAM_CHANCE)
        / context_totals
    )
    nonzero_rows = np.flatnonzero(bigram_probs.any(1))
    context_hashes = get_hashes(bigrams, "context")[nonzero_rows]
    word_hashes = get_hashes(bigrams, "word")[nonzero_rows]
    contexts, context_indices = np.unique(context_hashes, return_inverse=True)
    backoff_weights = np.ones((len(contexts) + 1, 2))
    np.subtract.at(backoff_weights, context_indices, bigram_probs[nonzero_rows])
    return LanguageModelPair(
        pd.Index(get_hashes(words, "word")),
        word_probs + (1 - word_probs.sum(0)) * pooled_probs,
        pd.Index(contexts),
        backoff_weights,
        pd.Index(mix64(context_hashes) + word_hashes),
        bigram_probs[[*nonzero_rows, -1]],
    )


def _get_count_matrix(table: pa.Table, column: str, split: int) -> np.ndarray:
    """Return one training split's per-class counts, with a final row of zeros for unseen keys."""
    return np.vstack(
        [to_matrix(table[column], NUM_FOLDS + 1, 2)[:, split], np.zeros(2)]
    )


def _compute_discounts(
    continuation_counts: np.ndarray, significance_level: float
) -> tuple[list[float], list[float]]:
    """Return each class's fixed discount and its discount per occurrence in the other class."""
    class_totals = np.maximum(continuation_counts.sum(0), 1)
    fixed_discounts = np.log(significance_level) / np.log(
        class_totals / class_totals.sum()
    )
    return (
        fixed_discounts.tolist(),
        (CROSS_CLASS_DISCOUNT_FACTOR * class_totals / class_totals[::-1]).tolist(),
    )
