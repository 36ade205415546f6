"""Build a compact shingle profile for every document, and full shingle sets on demand.

A shingle set is as large as its text, so sets are never materialised for the whole corpus. They
are recomputed from the text for the documents that need them.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchstats.llm.tasks import (
    Batches,
    apply_text_udf,
    map_text_slices,
    sum_partition_vectors,
)
from watchstats.llm.text import (
    RaggedArray,
    distinct,
    count_remaining_items,
    hash_ngrams,
    mix64,
    to_utf8_bytes,
    word_spans,
)

# Number of hashed counters used to aggregate shingle frequencies across the corpus.
NUM_COUNTERS = 1 << 22
# Number of `doc_id` hash buckets in the bitmap filter that selects documents for a second scan.
NUM_LOCATOR_BUCKETS = 1 << 27
# A 512-bit signature: each bit is the parity of the number of a set's shingles that hash to it.
SIGNATURE_COLUMNS = [f"bits_{word}" for word in range(8)]


def build_shingle_sets(texts: pa.Array, n: int) -> RaggedArray:
    """Return the distinct hashed word n-grams of each text, with A-Z lower-cased.

    A text shorter than `n` words is a single shingle. The high bits of a hash decrease with the
    shingle's length, so the longest shingles sort first.
    """
    spans = word_spans(to_utf8_bytes(pc.ascii_lower(texts)))
    word_hashes = spans.hashes()
    word_lengths = RaggedArray(spans.ends - spans.starts, word_hashes.offsets)
    length_keys = np.maximum(
        63 - sum(word_lengths.shifted(offset, 0) for offset in range(n)), 0
    )
    shingles = RaggedArray(
        length_keys.view(np.uint64) << 58 | hash_ngrams(word_hashes, n) >> 6,
        word_hashes.offsets,
    )
    required_words = np.repeat(np.minimum(word_hashes.sizes(), n), word_hashes.sizes())
    return distinct(
        shingles.where(count_remaining_items(word_hashes) >= required_words)
    )


def profile_shingle_sets(docs: DataFrame, n: int, threshold: Fraction) -> DataFrame:
    """Return `doc_id`, `locator`, `size`, `node`, `group`, `prefix` and `SIGNATURE_COLUMNS` per row.

    The prefix holds enough of the set's rarest shingles that two sets with a similarity of at least
    `threshold` must share one. `node` is a hash of the set, and `group` is a hash of its prefix and
    size.
    """
    frequency_levels = _estimate_frequency_levels(docs, n)

    def profile_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(texts, n)
        sizes = shingle_sets.sizes()
        # Any global ordering gives exact results. Sort rare shingles first and break frequency ties
        # by longest first, since those are the least likely to match by chance.
        keys = (
            frequency_levels.take(_counter_index(shingle_sets.values)).astype(np.uint64)
            << 56
            | shingle_sets.values >> 8
        )
        sorted_keys = RaggedArray(keys, shingle_sets.offsets)
        for doc_keys in sorted_keys.runs():
            doc_keys.sort()
        min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
        prefixes = sorted_keys.where(
            count_remaining_items(sorted_keys) >= np.repeat(min_overlap, sizes)
        )
        columns = (
            sizes,
            _hash_shingle_runs(shingle_sets, sizes),
            _hash_shingle_runs(prefixes, sizes),
            prefixes.to_arrow(),
        )
        names = ["size", "node", "group", "prefix", *SIGNATURE_COLUMNS]
        return pa.StructArray.from_arrays(
            [*columns, *_bitmap_signatures(shingle_sets)], names
        )

    signature_schema = ", ".join(f"{name} long" for name in SIGNATURE_COLUMNS)
    schema = f"size long, node long, group long, prefix array<long>, {signature_schema}"
    profiles = docs.select(
        "doc_id",
        _locator_column(),
        apply_text_udf(docs, profile_batch, schema).alias("profile"),
    )
    return profiles.select("doc_id", "locator", "profile.*")


def fetch_shingle_sets(docs: DataFrame, n: int, locators_df: DataFrame) -> DataFrame:
    """Return `node` and `shingles` for documents whose `locator` is in `locators_df`.

    Hash collisions may add a few false positives. The bitmap filter has a fixed size and is applied
    during the scan, so no text is shuffled.
    """
    bitmap_words = locators_df.groupBy(F.shiftright("locator", 6).alias("word"))
    bitmap_words = bitmap_words.agg(
        F.expr("bit_or(shiftleft(1L, locator & 63)) AS bits")
    ).toArrow()
    bitmap = np.zeros(NUM_LOCATOR_BUCKETS >> 6, np.int64)
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    compressed_bitmap = pa.compress(bitmap, "zstd", asbytes=True)

    def shingle_selected_docs(batches: Batches) -> Batches:
        bits = np.frombuffer(
            pa.decompress(compressed_bitmap, NUM_LOCATOR_BUCKETS >> 3, "zstd"), np.int64
        )
        for batch in batches:
            locators = batch["locator"].to_numpy()
            is_selected = bits[locators >> 6] >> (locators & 63) & 1 == 1
            shingle_sets = build_shingle_sets(batch["text"].filter(is_selected), n)
            set_hashes = _hash_shingle_runs(shingle_sets, shingle_sets.sizes())
            yield pa.record_batch(
                {"node": set_hashes, "shingles": shingle_sets.to_arrow()}
            )

    docs_with_locators = docs.select("text", _locator_column())
    return map_text_slices(
        docs_with_locators, shingle_selected_docs, "node long, shingles array<long>"
    ).distinct()


def _estimate_frequency_levels(docs: DataFrame, n: int) -> np.ndarray:
    """Return each counter's excess over the median count, log-quantised to one byte."""

    def count_shingles(batches: Batches) -> np.ndarray:
        counts = np.zeros(NUM_COUNTERS, np.float32)
        for batch in batches:
            np.add.at(
                counts,
                _counter_index(build_shingle_sets(batch["text"], n).values),
                np.float32(1),
            )
        return counts

    counts = sum_partition_vectors(docs.select("text"), count_shingles, NUM_COUNTERS)
    excess = np.maximum(counts - np.median(counts), 0, dtype=np.float32)
    return (4 * np.log2(1 + excess)).astype(np.uint8)


def _counter_index(shingles: np.ndarray) -> np.ndarray:
    return (shingles & (NUM_COUNTERS - 1)).view(np.int64)


def _locator_column() -> Column:
    return F.pmod(F.hash("doc_id"), F.lit(NUM_LOCATOR_BUCKETS)).alias("locator")


def _hash_shingle_runs(shingles: RaggedArray, sizes: np.ndarray) -> np.ndarray:
    cumulative_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(mix64(shingles.values))]
    )
    return mix64(
        np.diff(cumulative_sums[shingles.offsets]) + sizes.view(np.uint64)
    ).view(np.int64)


def _bitmap_signatures(shingle_sets: RaggedArray) -> np.ndarray:
    num_sets = len(shingle_sets.offsets) - 1
    bit_indices = (shingle_sets.values >> 32).view(np.int64) % (
        64 * len(SIGNATURE_COLUMNS)
    )
    signatures = np.zeros(len(SIGNATURE_COLUMNS) * num_sets, np.int64)
    np.bitwise_xor.at(
        signatures,
        (bit_indices >> 6) * num_sets + shingle_sets.owners(),
        1 << (bit_indices & 63),
    )
    return signatures.reshape(len(SIGNATURE_COLUMNS), num_sets)
