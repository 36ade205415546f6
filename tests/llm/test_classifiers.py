"""Tests for the toxicity and quality classifiers, evaluated on held-out labels."""

import math
import random
import re
import shutil
import zlib
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_records, collect_sorted_rows
from watchstats.llm import jobs, toxicity
from watchstats.llm.quality_classifier import (
    fit_positive_unlabelled,
    compute_risk_terms,
    score_quality,
    train_quality_model,
)
from watchstats.llm.text import tokens
from watchstats.llm.toxicity import score_toxicity, train_toxicity_model

# Maps each label to (job, number of folds, held-out fold, decision threshold).
JOBS = {
    "toxic": (jobs.toxicity_scores, 5, 0, 0.5),
    "quality": (jobs.quality_scores, 4, 2, 0.7),
}


def is_held_out(label, doc_id):
    _, num_folds, held_out_fold, _ = JOBS[label]
    return zlib.crc32(str(doc_id).encode()) % num_folds == held_out_fold


@pytest.mark.concurrent
@pytest.mark.parametrize(("label", "recall"), [("toxic", 0.9), ("quality", 0.95)])
def test_held_out_recall_and_specificity_meet_targets(spark, datasets, label, recall):
    job, *_, threshold = JOBS[label]
    predictions = {row.doc_id: row for row in job(spark, datasets["large"]).collect()}
    assert predictions.keys() == {
        row["doc_id"] for row in read_records(datasets["large"], "documents")
    }
    for id, row in predictions.items():
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        assert row.held_out == is_held_out(label, id)
    correct_by_class = {0: [], 1: []}
    for row in read_records(datasets["large"], "labels"):
        if predictions[row["doc_id"]].held_out:
            correct_by_class[row[label]].append(
                predictions[row["doc_id"]].predicted == row[label]
            )
    minority_correct, majority_correct = sorted(correct_by_class.values(), key=len)
    assert np.mean(minority_correct) >= recall and np.mean(majority_correct) >= 0.995


@pytest.mark.concurrent
@pytest.mark.parametrize("label", JOBS)
def test_held_out_labels_do_not_leak_into_scores(spark, small, tmp_path, label):
    flipped = [
        {**row, label: row[label] ^ is_held_out(label, row["doc_id"])}
        for row in read_records(small, "labels")
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    shutil.copy(f"{small}/documents.parquet", tmp_path)
    job = JOBS[label][0]
    assert_same_rows(job(spark, str(tmp_path)).collect(), job(spark, small).collect())


@pytest.fixture(scope="module")
def phrase_rows():
    """Synthetic texts in which a pair of harmless words is toxic in only one order."""
    rng = random.Random(3)
    phrases = ["turnip soggy", "soggy turnip"]
    return [
        (
            id,
            f"{generate_text(rng, 20)} {phrases[id % 4 == 0]} {generate_text(rng, 20)}",
        )
        for id in range(600)
    ]


@pytest.fixture(scope="module")
def phrase_model(spark, phrase_rows):
    docs = create_documents_df(spark, phrase_rows)
    return train_toxicity_model(
        docs, docs.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic")
    )


def test_toxicity_score_depends_on_word_order(spark, phrase_model):
    filler = generate_text(random.Random(4), 40)
    docs = create_documents_df(
        spark, [(1, f"{filler}, Soggy Turnip!"), (2, f"{filler} turnip soggy")]
    )
    (_, toxic_score), (_, non_toxic_score) = collect_sorted_rows(
        score_toxicity(docs, phrase_model), "doc_id", "score"
    )
    assert toxic_score > 0.9 and non_toxic_score < 0.1


def test_language_model_probabilities_sum_to_one_for_every_context(phrase_model):
    unseen = np.array([12345], np.uint64)
    for pair in phrase_model.pairs:
        words = np.concatenate([pair.words.to_numpy(), unseen])
        assert len(pair.contexts)
        for context in np.concatenate([pair.contexts.to_numpy(), unseen]):
            probs = pair.chances(np.full(len(words), context), words)
            assert probs.min() > 0 and probs.sum(0) == pytest.approx([1, 1])


def reference_kneser_ney(non_toxic, toxic):
    """Build a reference Kneser-Ney model from counts of each text's distinct bigrams.

    Returns a function that maps a class and a context to a dict of word probabilities.
    """
    bigrams = [
        Counter(pair for words in texts for pair in set(zip([None, *words], words)))
        for texts in (non_toxic, toxic)
    ]
    context_totals = [
        Counter(context for context, _ in counts.elements()) for counts in bigrams
    ]
    continuations = [Counter(word for _, word in counts) for counts in bigrams]
    sizes = [counts.total() for counts in continuations]
    pooled = continuations[0] + continuations[1]

    def discount_count(counts, label, key, chance_level):
        chance_discount = math.log(chance_level) / math.log(sizes[label] / sum(sizes))
        cross_class_discount = (
            toxicity.CROSS_CLASS_DISCOUNT_FACTOR
            * counts[1 - label][key]
            * sizes[label]
            / sizes[1 - label]
        )
        return max(counts[label][key] - chance_discount - cross_class_discount, 0)

    def get_unigram_mass(label, word):
        min_count = toxicity.PLAIN_SHARE * (
            continuations[label][word] - toxicity.DISCOUNT
        )
        return (
            max(
                discount_count(continuations, label, word, toxicity.WORD_CHANCE),
                min_count,
            )
            / sizes[label]
        )

    def get_bigram_mass(label, context, word):
        total = max(context_totals[label][context], 1)
        return (
            discount_count(bigrams, label, (context, word), toxicity.BIGRAM_CHANCE)
            / total
        )

    def interpolate(get_mass, lower_order):
        masses = {word: get_mass(word) for word in lower_order}
        backoff_weight = 1 - sum(masses.values())
        return {
            word: masses[word] + backoff_weight * lower_order[word]
            for word in lower_order
        }

    def get_probabilities(label, context):
        uniform_probs = dict.fromkeys([*pooled, "unseen"], 1 / (len(pooled) + 1))
        pooled_probs = interpolate(
            lambda w: max(pooled[w] - toxicity.DISCOUNT, 0) / sum(sizes), uniform_probs
        )
        unigram_probs = interpolate(
            lambda word: get_unigram_mass(label, word), pooled_probs
        )
        return interpolate(
            lambda word: get_bigram_mass(label, context, word), unigram_probs
        )

    return get_probabilities


def test_word_probabilities_match_reference_kneser_ney(phrase_rows, phrase_model):
    def hash_words(words):
        return tokens(pa.array(words), punctuation=False).hashes().values

    for pair, stem_length in zip(phrase_model.pairs, toxicity.STEM_LENGTHS):
        texts_by_class = [[], []]
        for id, text in phrase_rows:
            texts_by_class[id % 4 == 0].append(
                [word[:stem_length] for word in text.split()]
            )
        reference_model = reference_kneser_ney(*texts_by_class)
        for context in ["soggy", "turnip"[:stem_length], "er", "unseen"]:
            non_toxic = reference_model(0, context)
            toxic = reference_model(1, context)
            actual = pair.chances(
                hash_words([context] * len(toxic)), hash_words(list(toxic))
            )
            assert len(pair.words) == len(toxic) - 1
            assert actual == pytest.approx(
                np.transpose([[*non_toxic.values()], [*toxic.values()]])
            )


def test_max_bytes_limits_training_sample(spark, phrase_rows, phrase_model):
    docs = create_documents_df(spark, phrase_rows)
    labels = docs.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic")
    sampled_vocab = train_toxicity_model(docs, labels, max_bytes=10_000).pairs[0].words
    assert 0 < len(sampled_vocab) < len(phrase_model.pairs[0].words) / 2


@pytest.mark.parametrize("prior", [0.3, 0.6, 0.9])
def test_pu_learning_recovers_class_prior_and_negatives(prior):
    rng = np.random.default_rng(5)
    is_positive = rng.random(4000) < prior
    unlabelled = rng.normal(size=(4000, 3)) + np.outer(~is_positive, [4, -3, 0])
    model, estimated_prior = fit_positive_unlabelled(
        rng.normal(size=(1500, 3)), unlabelled
    )
    assert estimated_prior == pytest.approx(prior, abs=0.03)
    assert np.mean((model.probabilities(unlabelled) > 0.5) == is_positive) > 0.97


def test_pu_risk_matches_supervised_risk_and_numerical_gradient():
    rng = np.random.default_rng(6)
    positives = rng.normal(size=(30, 3))
    negatives = rng.normal(2, size=(10, 3))
    params = rng.normal(size=3)

    def reference_loss(weights, rows, sign):
        return sum(1 / (1 + math.exp(sign * sum(weights * row))) for row in rows) / 40

    terms = compute_risk_terms(
        params, positives, np.vstack([positives, negatives]), 0.75
    )
    for (loss, gradient), rows, sign in zip(terms, (positives, negatives), (1, -1)):
        numerical_gradient = [
            (reference_loss(params + step, rows, sign) - loss) / 1e-7
            for step in 1e-7 * np.eye(3)
        ]
        assert loss == pytest.approx(reference_loss(params, rows, sign))
        assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_quality_model_rejects_gibberish_and_blank_texts(spark, datasets):
    docs = jobs.read(spark, datasets["large"], "documents")
    rng = random.Random(7)
    trusted_ids = jobs.get_trusted_doc_ids(spark, datasets["large"])
    originals = [
        row.text
        for row in docs.join(trusted_ids, "doc_id").filter("n_chars > 300").take(100)
    ]
    # Deliberately corrupt the texts to create negative examples.
    corrupted = [
        re.sub("[a-z]", lambda _: rng.choice(ascii_lowercase), text)
        for text in originals
    ]
    eval_docs = create_documents_df(
        spark, list(enumerate([*originals, *corrupted, None, "", " \n"]))
    )
    scores = collect_sorted_rows(
        score_quality(eval_docs, train_quality_model(docs, trusted_ids)),
        "doc_id",
        "score",
    )
    assert [id for id, score in scores if score >= jobs.MIN_QUALITY] == list(range(100))


@pytest.mark.concurrent
@pytest.mark.parametrize("label", JOBS)
@pytest.mark.parametrize("labelling", ["doc_id % 2", "0", "1", "int(NULL)"])
@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS, "many words " * 150_000]], ids=len
)
def test_handles_edge_case_rows_and_missing_classes(spark, label, labelling, texts):
    rows = [(id or None, text) for id, text in enumerate(texts)] * 2
    docs = with_clashing_columns(create_documents_df(spark, rows))
    labels = docs.selectExpr("doc_id", f"{labelling} AS toxic")
    if label == "toxic":
        scored = score_toxicity(docs, train_toxicity_model(docs, labels))
    else:
        scored = score_quality(
            docs, train_quality_model(docs, labels.filter("toxic = 1"))
        )
    scores = [score for _, score in collect_sorted_rows(scored, "doc_id", "score")]
    assert scored.columns == docs.columns and len(scores) == len(rows)
    assert all(0 <= score <= 1 for score in scores) and scores[::2] == scores[1::2]
    null_text_scores = scores[:2]
    empty_text_scores = scores[2:4]
    assert null_text_scores == empty_text_scores
