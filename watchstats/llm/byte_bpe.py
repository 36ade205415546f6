"""Byte-level BPE encoding and decoding with tiktoken-compatible token ids.

Text is split into pre-tokens, which are resolved in two tiers. A minimal perfect hash finds those
already in the vocabulary. The rest are merged from their bytes, lowest rank first, using a heap
over a linked list, so even a pre-token of a million bytes is encoded in `O(n log n)` time.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstats.llm.frames import pack, unpack
from watchstats.llm.perfect_hash import MinimalPerfectHash
from watchstats.llm.tasks import apply_text_udf, limit_arrow_batch_size
from watchstats.llm.text import RaggedArray, to_utf8_bytes

# Pre-tokenizer regex used by the published byte-level vocabularies.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Letters and digits added after Unicode 16.0, the version tiktoken uses.
NEWER_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
# Limits of the per-task merge cache: number of entries, and pre-token length in bytes.
MEMO_ENTRIES, MEMO_LENGTH = 340_000, 32

_NEWER_CHAR_CLASS = (
    "["
    + regex.sub(r"\s*(\w+)", lambda match: chr(int(match[1], 16)), NEWER_CODE_POINTS)
    + "]"
)


class Vocabulary:
    """A BPE vocabulary ordered by rank, which is also the token id. Must include all 256 bytes."""

    def __init__(self, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN):
        self._ranks = {token: rank for rank, token in enumerate(tokens)}
        # Compile the given pattern and a slower variant that treats newer characters as unassigned.
        pinned_pattern = regex.sub(
            r"\\p\{[LN]\}", lambda match: f"[{match[0]}--{_NEWER_CHAR_CLASS}]", pattern
        )
        self._patterns = regex.compile(pattern), regex.compile(
            pinned_pattern, regex.VERSION1
        )
        self._tokens = pa.array(tokens, pa.large_binary())
        self._hash = MinimalPerfectHash(self._tokens)
        self._id_in_slot = np.argsort(self._hash.slots(self._tokens)).astype(np.int32)
        self._byte_ids = [self._ranks[bytes([byte])] for byte in range(256)]
        self._byte_pair_ranks = [
            [self._ranks.get(bytes([first, second])) for second in range(256)]
            for first in range(256)
        ]
        self._memo: dict[bytes, bytes] = {}

    @classmethod
    def load(
        cls, name: str, folder: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Read a `.tiktoken` rank file from a local `folder`, by default `$TOKENIZER_DIR`."""
        with open(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb"
        ) as file:
            tokens = {
                int(rank): base64.b64decode(token)
                for token, rank in map(bytes.split, file)
            }
        return cls([tokens[rank] for rank in range(len(tokens))], pattern)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids, resolving each distinct pre-token once per batch."""
        texts = texts.fill_null("")
        has_newer_chars = pc.match_substring_regex(texts, _NEWER_CHAR_CLASS).to_pylist()
        pieces_per_text = [
            self._patterns[use_pinned].findall(text, concurrent=False)
            for text, use_pinned in zip(texts.to_pylist(), has_newer_chars)
        ]
        pieces = pa.array(pieces_per_text, pa.list_(pa.large_binary()))
        dict_encoded = pieces.values.dictionary_encode()
        ids = self._resolve(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, or to null if it is null or contains an unknown id."""
        flat_ids = ids.flatten()
        is_known = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(is_known, flat_ids, None))
        offsets = RaggedArray.of_sizes(
            flat_ids, ids.value_lengths().fill_null(0).to_numpy()
        ).offsets
        token_lists = pa.LargeListArray.from_arrays(offsets, tokens, mask=ids.is_null())
        return pc.binary_join(token_lists, pa.scalar(b"", pa.large_binary())).cast(
            pa.binary()
        )

    def _resolve(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each pre-token."""
        candidate_ids = self._id_in_slot[self._hash.slots(pieces)]
        is_miss = pc.not_equal(self._tokens.take(candidate_ids), pieces)
        get_cached = self._memo.get
        misses = pieces.filter(is_miss).to_numpy(zero_copy_only=False)
        merged = [get_cached(piece) or self._learn(piece) for piece in misses]
        candidate_bytes = (
            pa.array(candidate_ids).view(pa.binary(4)).cast(pa.large_binary())
        )
        packed = to_utf8_bytes(
            pc.replace_with_mask(
                candidate_bytes, is_miss, pa.array(merged, pa.large_binary())
            )
        )
        offsets = (packed.offsets // 4).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, packed.values.view(np.int32))

    def _learn(self, piece: bytes) -> bytes:
        packed = array("i", self._merge(piece)).tobytes()
        if len(piece) <= MEMO_LENGTH:
            if len(self._memo) >= MEMO_ENTRIES:
                self._memo.clear()
            self._memo[piece] = packed
        return packed

    def _merge(self, piece: bytes) -> list[int]:
        """Merge adjacent tokens by lowest rank, then leftmost. Tokens are indexed by start offset.

        A heap entry spans two tokens and becomes stale once either has merged with another.
        """
        get_rank = self._ranks.get
        pair_ranks = self._byte_pair_ranks
        size = len(piece)
        ids = [self._byte_ids[byte] for byte in piece]
        prev_pos = [*range(-1, size)]
        next_pos = [*range(1, size + 2)]
        heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := pair_ranks[piece[start]][piece[start + 1]]) is not None
        ]
        heapify(heap)
        while heap:
            rank, start, end = heappop(heap)
            middle = next_pos[start]
            if next_pos[middle] != end:
                continue
            ids[start], next_pos[start], prev_pos[end] = rank, end, start
            ids[middle], next_pos[middle] = None, size
            if start and (rank := get_rank(piece[prev_pos[start] : end])) is not None:
                heappush(heap, (rank, prev_pos[start], end))
            if (
                end < size
                and (rank := get_rank(piece[start : next_pos[end]])) is not None
            ):
                heappush(heap, (rank, start, next_pos[end]))
        return [token_id for token_id in ids if token_id is not None]


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `token_ids` by encoding each row's full `text`. Null text yields an empty list.

    Special tokens are not recognised and are encoded as ordinary text. Merges of equal rank are
    applied leftmost first. Every row is returned, including duplicates, and empty input gives
    empty output. An existing `token_ids` column is overwritten.
    """
    ids = apply_text_udf(docs, vocabulary.encode, "array<int>", once=True)
    return docs.withColumn("token_ids", ids)


def decode_ids(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, null for a null list or an unknown id."""

    def decode(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    limit_arrow_batch_size(rows)
    return rows.withColumn("decoded", F.arrow_udf(decode, "binary")("token_ids"))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the columns of `encode_texts` and `decode_ids`, using one Python process per task."""

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.decode(ids)], ["token_ids", "decoded"]
        )

    result_col = apply_text_udf(
        docs, round_trip, "token_ids array<int>, decoded binary"
    )
    return unpack(
        pack(docs, both=result_col).select("doc", "both.*"), "token_ids", "decoded"
    )
