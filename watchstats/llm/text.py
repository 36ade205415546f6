"""Tokenise batches of text into 64-bit word and n-gram hashes, directly on the Arrow buffer.

Creating a Python string for every word would cost ten times as much. The probability of a hash
collision between two different spans is about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process batches in slices of this size so that temporary arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPACE, _LETTER, _MARK = 0, 1, 2


class RaggedArray(NamedTuple):
    """One variable-length row per text. Row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes())

    def runs(self) -> list[np.ndarray]:
        bounds = self.offsets.tolist()
        return [self.values[start:end] for start, end in zip(bounds, bounds[1:])]

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum `weights`, which has one entry per value, within each row."""
        return np.bincount(self.owners(), weights, len(self.offsets) - 1).astype(
            np.float64
        )

    def counts(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by `mask` in each row."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def where(self, mask: np.ndarray) -> RaggedArray:
        return RaggedArray.of_sizes(self.values[mask], self.counts(mask))

    def shifted(self, offset: int, fill_value: int) -> np.ndarray:
        """Return the value `offset` positions ahead of each value, or `fill_value` outside its row."""
        result = np.roll(self.values, -offset)
        for step in range(abs(offset)):
            boundary = (
                self.offsets[1:] - 1 - step if offset > 0 else self.offsets[:-1] + step
            )
            result[boundary[self.sizes() > step]] = fill_value
        return result

    def to_arrow(self) -> pa.Array:
        """Runs of 64-bit values as an `array<bigint>` column."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.view(np.int64)
        )


class Spans(NamedTuple):
    """Ordered, non-empty byte ranges within a batch of texts."""

    texts: RaggedArray
    starts: np.ndarray
    ends: np.ndarray

    def hashes(self, stem_length: int | None = None) -> RaggedArray:
        """Hash each span, or only its first `stem_length` bytes if given."""
        ends = (
            np.minimum(self.ends, self.starts + stem_length)
            if stem_length
            else self.ends
        )
        offsets = np.searchsorted(self.starts, self.texts.offsets)
        return RaggedArray(hash_spans(self.texts.values, self.starts, ends), offsets)


def slice_by_bytes(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive row slices of about `SLICE_BYTES` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES, prepend=-1)
    )
    bounds = [*starts.tolist(), len(texts)]
    return map(slice, bounds, bounds[1:])


def to_utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data or b"", np.uint8)
    return RaggedArray(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 32) | (data - np.uint8(9) < 5)


def word_spans(texts: RaggedArray) -> Spans:
    """Split texts into spans on ASCII whitespace."""
    return _find_spans(texts, ~is_space(texts.values))


def words(texts: RaggedArray) -> RaggedArray:
    """Hash each word from `word_spans` without normalising it."""
    return word_spans(texts).hashes()


def hash_lines(texts: RaggedArray) -> RaggedArray:
    """Hash each non-blank line."""
    _, starts, ends = _find_spans(texts, texts.values != 10)
    non_blank = np.logical_or.reduceat(~is_space(texts.values), starts)
    return Spans(texts, starts[non_blank], ends[non_blank]).hashes()


def tokens(texts: pa.Array, punctuation: bool) -> Spans:
    """Tokenise texts into lowercase alphanumeric spans and, optionally, punctuation spans."""
    texts = to_utf8_bytes(pc.utf8_lower(texts))
    data = texts.values
    punct_class = np.uint8(_MARK if punctuation else _SPACE)
    is_alnum = (data >= 128) | (data - np.uint8(97) < 26) | (data - np.uint8(48) < 10)
    char_classes = is_alnum.view(np.uint8) + punct_class * ~(is_alnum | is_space(data))
    # UTF-8 lead bytes of the Latin-1 symbols and of the general punctuation and symbol blocks.
    for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
        char_classes[np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)] = (
            punct_class
        )
    return _find_spans(texts, char_classes)


def hash_ngrams(items: RaggedArray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each item. N-grams are truncated at the end of a text."""
    combined = items.values
    for step in range(1, n):
        combined = combined * _GOLDEN_RATIO_64 + items.shifted(step, 0)
    return mix64(combined)


def count_remaining_items(items: RaggedArray) -> np.ndarray:
    """Count the items from each position to the end of its text, inclusive."""
    return np.repeat(items.offsets[1:], items.sizes()) - np.arange(len(items.values))


def distinct(items: RaggedArray) -> RaggedArray:
    """Return the distinct hashes of each text in ascending order."""
    sorted_items = RaggedArray(items.values.copy(), items.offsets)
    for row in sorted_items.runs():
        row.sort()
    is_first = sorted_items.values != np.roll(sorted_items.values, 1)
    is_first[items.offsets[:-1][items.sizes() > 0]] = True
    return sorted_items.where(is_first)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each non-empty span by mixing and summing its 8-byte chunks."""
    if not len(starts):
        return np.empty(0, np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    chunk_counts = (ends - starts + 7) >> 3
    first_chunks = np.cumsum(chunk_counts) - chunk_counts
    offsets = np.repeat(starts - 8 * first_chunks, chunk_counts) + np.arange(
        0, 8 * chunk_counts.sum(), 8
    )
    remaining_bytes = (np.repeat(ends, chunk_counts) - offsets).view(np.uint64)
    chunks = windows[offsets] << (64 - 8 * np.minimum(remaining_bytes, 8))
    return np.add.reduceat(
        mix64(mix64(chunks) + remaining_bytes * _GOLDEN_RATIO_64), first_chunks
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which each input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def _find_spans(texts: RaggedArray, char_classes: np.ndarray) -> Spans:
    """Find the maximal runs of bytes that share a non-zero character class within each text."""
    is_boundary = np.empty(len(char_classes) + 1, bool)
    np.not_equal(char_classes[1:], char_classes[:-1], out=is_boundary[1:-1])
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    nonzero_runs = np.flatnonzero(char_classes[boundaries[:-1]])
    return Spans(texts, boundaries[nonzero_runs], boundaries[nonzero_runs + 1])
