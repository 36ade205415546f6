"""Test that word and line hashes preserve the equality semantics of their source strings."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import create_documents_df, split_words
from tests.support import collect_sorted_rows
from watchstats.llm import text
from watchstats.llm.tasks import apply_text_udf, map_text_slices, sum_partition_vectors

TEXTS = st.lists(st.none() | st.text("ab\x00é \t\n", max_size=40), max_size=6)


def assert_hashes_match_strings(hashed, strings):
    assert hashed.sizes().tolist() == list(map(len, strings))
    flattened = [string for doc_strings in strings for string in doc_strings]
    assert (
        len(set(flattened))
        == len(set(hashed.values))
        == len(set(zip(flattened, hashed.values)))
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_line_and_ngram_hashes_are_equal_iff_strings_are_equal(texts):
    data = text.to_utf8_bytes(pa.array(["skipped", *texts], pa.string())[1:])
    words = list(map(split_words, texts))
    lines = [
        list(filter(split_words, (doc_text or "").split("\n"))) for doc_text in texts
    ]
    trigrams = [
        [tuple(doc_words[i : i + 3]) for i in range(len(doc_words))]
        for doc_words in words
    ]
    hashed = text.words(data)
    assert_hashes_match_strings(hashed, words)
    assert_hashes_match_strings(text.hash_lines(data), lines)
    assert_hashes_match_strings(
        text.RaggedArray(text.hash_ngrams(hashed, 3), hashed.offsets), trigrams
    )


def test_tokenization_ignores_case_and_splits_punctuation():
    texts = pa.array(["Élan, “ÉLAN”… x2", "«élan»"])
    assert_hashes_match_strings(
        text.tokens(texts, False).hashes(), [["élan", "élan", "x2"], ["élan"]]
    )
    expected = [["élan", ",", "“", "élan", "”…", "x2"], ["«", "élan", "»"]]
    assert_hashes_match_strings(text.tokens(texts, True).hashes(), expected)


def test_slices_cover_each_row_once_without_splitting_texts():
    texts = pa.array(
        ["x" * size for size in (0, 3 * text.SLICE_BYTES, 5, text.SLICE_BYTES, 0)]
    )
    parts = [range(5)[part] for part in text.slice_by_bytes(texts)]
    assert len(parts) > 1 and [row for part in parts for row in part] == list(range(5))


def test_sums_vectors_across_partitions(spark):
    def compute_partition_vector(batches):
        return np.arange(40_000) * sum(map(len, batches))

    docs = create_documents_df(spark, [(id, "text") for id in range(7)])
    assert (
        sum_partition_vectors(docs, compute_partition_vector, 40_000)
        == 7 * np.arange(40_000)
    ).all()
    assert not sum_partition_vectors(
        docs.limit(0), compute_partition_vector, 40_000
    ).any()


def test_udfs_receive_invalid_utf8_as_replacement_characters(spark):
    # Deliberately malformed UTF-8: an invalid byte and a truncated multibyte sequence.
    docs = spark.createDataFrame([(b"ok \xff caf\xc3\xa9 \xe2\x80",)], "raw binary")
    docs = docs.selectExpr("string(raw) AS text")
    expected = [("ok \ufffd café \ufffd",)]

    def decode_texts(texts):
        return pa.array(texts.to_pylist())

    def decode_batches(batches):
        return (
            pa.record_batch({"text": decode_texts(batch["text"])}) for batch in batches
        )

    assert (
        collect_sorted_rows(docs.select(apply_text_udf(docs, decode_texts, "string")))
        == expected
    )
    assert (
        collect_sorted_rows(map_text_slices(docs, decode_batches, "text string"))
        == expected
    )
