"""A positive-unlabelled (PU) quality classifier trained on trusted documents and web text.

The unlabelled web text is a mixture of high- and low-quality documents. The class prior (the
high-quality fraction) is estimated with the best-bin method (Garg et al., 2021). A linear model is
then fitted by minimising the non-negative unbiased risk (Kiryo et al., 2017).

Features cover a text's surface statistics and the rarity of its hashed words and trigrams in the
trusted documents. The model can only learn to reject what appears in the mixture, so the training
data is augmented with copies of a few unlabelled texts whose letters are randomised.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstats.llm.frames import sample
from watchstats.llm.linear import LinearScore, FeatureScaler, fit_logistic, sigmoid
from watchstats.llm.tasks import (
    Batches,
    apply_text_udf,
    map_text_slices,
    sum_partition_vectors,
    to_list_array,
    to_matrix,
)
from watchstats.llm.text import (
    RaggedArray,
    distinct,
    count_remaining_items,
    hash_lines,
    hash_ngrams,
    mix64,
    to_utf8_bytes,
    words,
)
from watchstats.plans.staging import stage

# Character classes whose proportions are used as features.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&|<>=~^_{}[]\\",
    "\n",
)
NUM_FEATURES = len(CHARACTER_CLASSES) + 7
# Words and trigrams are each hashed into 2^20 buckets.
HASH_BUCKET_BITS = 20
CORRUPTION_ONE_IN = 10
STEPS, STEP_SIZE = 600, 0.1


@dataclass(frozen=True)
class QualityClassifierModel:
    """A fitted linear model and its class prior, the assumed fraction of high-quality documents.

    `sightings` holds the trusted document frequency of each word and trigram bucket, capped at 255.
    """

    score: LinearScore
    prior: float
    sightings: np.ndarray


def train_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    max_sample: int = 20_000,
    prior: float | None = None,
) -> QualityClassifierModel:
    """Train a model to distinguish documents whose `doc_id` is in `trusted` from `docs` overall.

    Samples at most `max_sample` trusted and `max_sample` unlabelled documents, and collects only
    their features to the driver. Pass `prior` if the fraction of high-quality documents is known.
    With no trusted documents there is no training signal, and any text containing a word scores 0.5.
    """
    positive_ids = sample(trusted.select("doc_id").dropna(), max_sample)
    # The extra column makes this sample independent of the first.
    unlabelled_ids = sample(
        docs.select("doc_id", F.lit(False).alias("trusted")).dropna(), max_sample
    )
    flag_exprs = F.expr("bool_or(trusted) AS trusted"), F.expr(
        "NOT bool_and(trusted) AS unlabelled"
    )
    grouped_ids = (
        positive_ids.withColumn("trusted", F.lit(True))
        .union(unlabelled_ids)
        .groupBy("doc_id")
    )
    examples = docs.select("doc_id", "text").join(
        F.broadcast(stage(grouped_ids.agg(*flag_exprs))), "doc_id"
    )
    doc_freqs = sum_partition_vectors(
        examples.filter("trusted"), _count_document_frequencies, 2 << HASH_BUCKET_BITS
    )
    doc_freqs = np.minimum(doc_freqs, 255).astype(np.uint8).reshape(2, -1)
    table = _featurise_examples(examples, doc_freqs).toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("garbled", "ascending")])
    features = to_matrix(table["features"], NUM_FEATURES)
    positives, unlabelled, corrupted = (
        features[table[flag].to_numpy()]
        for flag in ("trusted", "unlabelled", "garbled")
    )
    uncorrupted_fraction = (
        len(unlabelled) / (len(unlabelled) + len(corrupted)) if len(unlabelled) else 1
    )
    scorer, prior = fit_positive_unlabelled(
        positives,
        np.vstack([unlabelled, corrupted]),
        None if prior is None else prior * uncorrupted_fraction,
    )
    return QualityClassifierModel(
        scorer, min(prior / uncorrupted_fraction, 1), doc_freqs
    )


def score_quality(docs: DataFrame, model: QualityClassifierModel) -> DataFrame:
    """Add `score`, from 0 (low quality) to 1 (similar to trusted documents), without a shuffle.

    Each row, including duplicates, is scored independently on its full text, so empty input gives
    empty output. Text that is null or has no words scores 0. An existing `score` is overwritten.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        text_bytes = to_utf8_bytes(texts)
        word_hashes = words(text_bytes)
        features = extract_text_features(text_bytes, word_hashes, model.sightings)
        return pa.array(model.score.probabilities(features) * (word_hashes.sizes() > 0))

    return docs.withColumn("score", apply_text_udf(docs, score_batch, "double"))


def extract_text_features(
    text_bytes: RaggedArray,
    word_hashes: RaggedArray,
    doc_freqs: np.ndarray,
    counted: bool = False,
) -> np.ndarray:
    """Compute character class ratios, word length, four repetition rates and two rarity scores.

    Set `counted` if the texts are included in `doc_freqs`, to exclude each text's own contribution
    (leave-one-out). Denominators are smoothed to avoid extreme values for very short texts.
    """
    class_by_byte = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(CHARACTER_CLASSES, 1):
        class_by_byte[list(characters.encode())] = class_id
    class_ids = class_by_byte.take(text_bytes.values)
    rarity_weights = 1 / np.maximum(np.arange(1, 257) - counted, 1)

    def compute_duplicate_rate(items: RaggedArray, smoothing: int) -> np.ndarray:
        return (items.sizes() - distinct(items).sizes()) / (items.sizes() + smoothing)

    def compute_rarity(
        buckets: RaggedArray, bucket_freqs: np.ndarray, smoothing: int
    ) -> np.ndarray:
        counts = bucket_freqs.take(buckets.values)
        rare_counts = RaggedArray(counts, buckets.offsets).where(counts < 255)
        return rare_counts.sums(rarity_weights.take(rare_counts.values)) / (
            buckets.sizes() + smoothing
        )

    return np.column_stack(
        [
            *(
                text_bytes.counts(class_ids == class_id) / (text_bytes.sizes() + 60)
                for class_id in np.unique(class_by_byte)[1:]
            ),
            np.log((text_bytes.sizes() + 60) / (word_hashes.sizes() + 10)),
            word_hashes.counts(word_hashes.values == word_hashes.shifted(1, 0))
            / (word_hashes.sizes() + 10),
            compute_duplicate_rate(word_hashes, 10),
            compute_duplicate_rate(
                RaggedArray(hash_ngrams(word_hashes, 3), word_hashes.offsets), 10
            ),
            compute_duplicate_rate(hash_lines(text_bytes), 3),
            *map(
                compute_rarity,
                _hash_words_and_trigrams(text_bytes, word_hashes),
                doc_freqs,
                (10, 60),
            ),
        ]
    )


def fit_positive_unlabelled(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float | None = None
) -> tuple[LinearScore, float]:
    """Fit a linear model and, unless given, the class prior by alternating between the two."""
    if not len(positives) or not len(unlabelled):
        return LinearScore(np.zeros(positives.shape[1]), 0.0), prior or 0.5
    if prior is not None:
        return _minimise_risk(positives, unlabelled, prior), prior
    is_positive = np.arange(len(positives) + len(unlabelled)) < len(positives)
    scorer = fit_logistic(np.vstack([positives, unlabelled]), is_positive, ridge=10)
    for _ in range(3):
        prior = estimate_prior(scorer.margins(positives), scorer.margins(unlabelled))
        scorer = _minimise_risk(positives, unlabelled, prior)
    return scorer, prior


def estimate_prior(
    positive_margins: np.ndarray, unlabelled_margins: np.ndarray
) -> float:
    """Estimate the fraction of positives in the unlabelled data from the margins of both samples.

    Above a threshold that no negative reaches, this fraction is the ratio of the two tail
    probabilities. Other thresholds overestimate it, so the one with the lowest upper confidence
    bound is used.
    """
    thresholds = np.sort(positive_margins)
    positive_tail = 1 - np.searchsorted(thresholds, thresholds) / len(positive_margins)
    ratio = (
        1
        - np.searchsorted(np.sort(unlabelled_margins), thresholds)
        / len(unlabelled_margins)
    ) / positive_tail
    error_bound = np.sqrt(2 / len(positive_margins)) + np.sqrt(
        2 / len(unlabelled_margins)
    )
    return float(
        np.clip(ratio[np.argmin(ratio + error_bound / positive_tail)], 0.01, 1)
    )


def compute_risk_terms(
    coefficients: np.ndarray,
    positives: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
) -> tuple[tuple[float, np.ndarray], tuple[float, np.ndarray]]:
    """Return `prior * R+(P)` and `R-(U) - prior * R-(P)` under sigmoid loss, with their gradients.

    The second term estimates the loss on the unobserved negatives.
    """

    def compute_negative_class_loss(design: np.ndarray) -> tuple[float, np.ndarray]:
        probs = sigmoid(design @ coefficients)
        return probs.mean(), (probs * (1 - probs)) @ design / len(design)

    (loss, grad), (unlabelled_loss, unlabelled_grad) = map(
        compute_negative_class_loss, (positives, unlabelled)
    )
    negative_term = unlabelled_loss - prior * loss, unlabelled_grad - prior * grad
    return (prior * (1 - loss), -prior * grad), negative_term


def _minimise_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> LinearScore:
    """Minimise the sum of `compute_risk_terms` with Adam, keeping the second term non-negative.

    A negative second term indicates overfitting, so that step does gradient ascent on it instead.
    The ridge penalty is stronger when there are fewer positives.
    """
    scaler = FeatureScaler.of(unlabelled)
    ridge = 1 / (len(positives) + 100)
    designs = scaler.design(positives), scaler.design(unlabelled)
    coefficients, momentum, second_moment = np.zeros((3, positives.shape[1] + 1))
    for step in range(1, STEPS + 1):
        (_, positive_grad), (negative_risk, grad) = compute_risk_terms(
            coefficients, *designs, prior
        )
        grad = (
            grad + positive_grad + ridge * coefficients if negative_risk >= 0 else -grad
        )
        momentum += 0.1 * (grad - momentum)
        second_moment += max(0.01, 1 / step) * (grad**2 - second_moment)
        coefficients -= (
            STEP_SIZE * (1 - step / STEPS) * momentum / (np.sqrt(second_moment) + 1e-9)
        )
    return scaler.score(coefficients)


def _hash_words_and_trigrams(
    text_bytes: RaggedArray, word_hashes: RaggedArray
) -> tuple[RaggedArray, RaggedArray]:
    """Return the hash buckets of each text's words and byte trigrams."""
    trigrams = (
        text_bytes.values.astype(np.uint32) << 8 | text_bytes.shifted(1, 0)
    ) << 8 | text_bytes.shifted(2, 0)
    return (
        RaggedArray(
            (word_hashes.values >> (64 - HASH_BUCKET_BITS)).view(np.int64),
            word_hashes.offsets,
        ),
        RaggedArray(
            trigrams * np.uint32(0x9E3779B1) >> (32 - HASH_BUCKET_BITS),
            text_bytes.offsets,
        ),
    )


def _count_document_frequencies(batches: Batches) -> np.ndarray:
    counts = np.zeros((2, 1 << HASH_BUCKET_BITS), np.float32)
    for text_bytes in (to_utf8_bytes(batch["text"]) for batch in batches):
        for bucket_freqs, buckets in zip(
            counts, _hash_words_and_trigrams(text_bytes, words(text_bytes))
        ):
            np.add.at(bucket_freqs, distinct(buckets).values, np.float32(1))
    return counts.ravel()


def _featurise_examples(examples: DataFrame, doc_freqs: np.ndarray) -> DataFrame:
    """Compute `features` for each example and for `garbled` copies of some unlabelled examples."""
    should_corrupt = F.col("unlabelled") & (
        F.pmod(F.hash("doc_id"), F.lit(CORRUPTION_ONE_IN)) == 0
    )
    corruption_flag = F.explode(
        F.when(should_corrupt, F.lit([False, True])).otherwise(F.lit([False]))
    )
    flag_exprs = {
        flag: F.col(flag) & ~F.col("garbled") for flag in ("trusted", "unlabelled")
    }
    examples = examples.withColumn("garbled", corruption_flag).withColumns(flag_exprs)

    def featurise_batches(batches: Batches) -> Batches:
        for batch in batches:
            trusted_mask, corrupted_mask = (
                np.asarray(batch[flag]) for flag in ("trusted", "garbled")
            )
            for mask in filter(
                np.any, (trusted_mask, corrupted_mask, ~trusted_mask & ~corrupted_mask)
            ):
                rows = batch.filter(mask)
                text_bytes = (
                    _randomise_letters(to_utf8_bytes(rows["text"]))
                    if mask is corrupted_mask
                    else to_utf8_bytes(rows["text"])
                )
                features = extract_text_features(
                    text_bytes,
                    words(text_bytes),
                    doc_freqs,
                    counted=mask is trusted_mask,
                )
                yield rows.drop_columns("text").append_column(
                    "features", to_list_array(features)
                )

    key_schema = examples.drop("text").schema
    features_df = map_text_slices(
        examples, featurise_batches, f"{key_schema.toDDL()}, features array<double>"
    )
    return features_df.groupBy(key_schema.names).agg(
        F.min("features").alias("features")
    )


def _randomise_letters(text_bytes: RaggedArray) -> RaggedArray:
    """Replace each ASCII letter with a pseudorandom letter of the same case."""
    letter_indices = (
        mix64(
            (count_remaining_items(text_bytes) << 8 | text_bytes.values).view(np.uint64)
        )
        % 26
    )
    is_letter = (text_bytes.values | 32) - np.uint8(ord("a")) < 26
    letters = text_bytes.values & 32 | letter_indices.astype(np.uint8) + ord("A")
    return RaggedArray(
        np.where(is_letter, letters, text_bytes.values), text_bytes.offsets
    )
