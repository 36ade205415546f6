"""Detect periodic runs in text with online square detection over dyadic blocks (Kosolobov, 2015).

A *square* is a word sequence that occurs twice in a row. If its period is between 2B - 1 and
4B - 2 for a power of two B, its first half contains a complete aligned block of B words. Each
completed block therefore gets a *catcher*, which checks over the next 4B - 2 words whether the
text's suffix equals the block. Matches are extended word by word, and consecutive squares are
merged into a single run.

Words are compared exactly, with no lookahead. Documents are processed independently, so no shuffle
is needed.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchstats.llm.frames import pack, unpack
from watchstats.llm.tasks import apply_text_udf

# A run is guaranteed to be detected before its third period ends.
MIN_REPEATS = 3


class Run(NamedTuple):
    start: int
    length: int
    period: int


@dataclass(slots=True)
class _PeriodicSuffix:
    """A periodic suffix beginning at `start`, with the largest blocks deferred until it ends."""

    start: int
    held_block: int = 0
    inherited_block: int = 0


def find_periodic_runs(
    docs: DataFrame, min_length: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Add `runs`, each with `start`, `length` and `period` in words, and the `collapsed` text.

    A run is a maximal periodic span of at least `min_length` words and at least `min_repeats`
    times its smallest period. Runs may overlap or nest, and are sorted by start, then period.
    `collapsed` drops each run's words after its first period and joins the rest with spaces.

    Text that is null or has no words yields no runs and an empty string. Each row, including
    duplicates, is processed independently and in full, so empty input gives empty output. Existing
    `runs` and `collapsed` columns are overwritten.
    """
    if min_repeats < MIN_REPEATS:
        raise ValueError(f"min_repeats must be at least {MIN_REPEATS}")

    def detect_runs(texts: pa.Array) -> pa.Array:
        tokenised = [
            (text or b"").split() for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        runs = [RunFinder(min_length, min_repeats).read(words) for words in tokenised]
        columns = (
            pa.array(runs, pa.list_(pa.struct(dict.fromkeys(Run._fields, pa.int64())))),
            pa.array(list(map(_collapse_runs, tokenised, runs)), pa.string()),
        )
        return pa.StructArray.from_arrays(columns, ["runs", "collapsed"])

    schema = (
        "runs array<struct<start long, length long, period long>>, collapsed string"
    )
    runs_df = pack(docs, found=apply_text_udf(docs, detect_runs, schema)).select(
        "doc", "found.*"
    )
    return unpack(runs_df, "runs", "collapsed")


def get_most_repeated_run(runs: str) -> Column:
    """Return the first run with the highest exact length-to-period ratio, or null if none exist."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_more_repeats, run).otherwise(best)

    return F.reduce(runs, F.get(runs, 0), pick_more_repeated)


class RunFinder:
    """Online run detector. A run is appended to `runs` as soon as a word breaks its period."""

    def __init__(self, min_length: int, min_repeats: int):
        self.runs: list[Run] = []
        self._min_length = min_length
        self._min_repeats = min_repeats
        self._words: list[Hashable] = []
        # Maps a block's last word to (position of that word, last position to check for a match).
        self._catchers: dict[Hashable, list[tuple[int, int]]] = {}
        self._repeats: dict[int, _PeriodicSuffix] = {}

    def read(self, words: Iterable[Hashable]) -> list[Run]:
        """Consume a complete text and return its runs, sorted by start, then period."""
        for word in words:
            self.append(word)
        self.append(object())
        return sorted(self.runs, key=lambda run: (run.start, run.period))

    def append(self, word: Hashable) -> None:
        """Process the next word. All blocks completed by this word share one new catcher."""
        position = len(self._words)
        self._words.append(word)
        released_size = self._advance(position) if self._repeats else 0
        catchers = [
            catcher
            for catcher in self._catchers.get(word, ())
            if position <= catcher[1]
        ]
        for end, _ in catchers:
            self._catch(end, position - end)
        block_size = (position + 1) & ~position
        if self._repeats or released_size:
            block_size = max(self._hold(position, block_size), released_size)
        catchers.append((position, position + 4 * block_size - 2))
        self._catchers[word] = catchers

    def _advance(self, position: int) -> int:
        """Close suffixes broken by the latest word and return the largest released block size."""
        words = self._words
        seen_starts = set()
        released_size = 0
        shorter = None
        for period, suffix in sorted(self._repeats.items()):
            length = position - suffix.start
            if words[position - period] == words[position]:
                shorter = suffix if length + 1 >= 2 * period else shorter
                continue
            del self._repeats[period]
            if shorter:
                shorter.inherited_block = max(
                    shorter.inherited_block, suffix.held_block
                )
            released_size = max(
                released_size,
                suffix.inherited_block,
                0 if shorter else suffix.held_block,
            )
            long_enough = length >= max(self._min_length, self._min_repeats * period)
            if long_enough and suffix.start not in seen_starts:
                self.runs.append(Run(suffix.start, length, period))
            seen_starts.add(suffix.start)
        return released_size

    def _catch(self, end: int, period: int) -> None:
        """Start tracking `period` if the current suffix matches the block ending at `end`."""
        for tracked_period, suffix in self._repeats.items():
            if period % tracked_period == 0 and suffix.start <= end:
                return
        words, start = self._words, end
        while start and words[start - 1] == words[start - 1 + period]:
            start -= 1
        if period <= 4 * (end + 1 - start) - 2:
            self._repeats[period] = _PeriodicSuffix(start)

    def _hold(self, position: int, block_size: int) -> int:
        """Defer blocks that end in a square until its run ends. Return the remaining block size.

        Such a block would match throughout any later run of the same pattern, at quadratic cost.
        Extending it to the word that breaks the run makes matches rare. If that word ends a shorter
        square, the block is deferred until that run ends too. By the periodicity lemma, both end
        within one period of any run that the block must detect.
        """
        for period in sorted(self._repeats, reverse=True):
            suffix = self._repeats[period]
            if 2 * period <= min(block_size, position + 1 - suffix.start):
                suffix.held_block, block_size = (
                    max(suffix.held_block, block_size),
                    2 * period - 1,
                )
        return block_size


def _collapse_runs(words: list[bytes], runs: list[Run]) -> bytes:
    keep_mask = bytearray([1]) * len(words)
    for start, length, period in runs:
        keep_mask[start + period : start + length] = bytes(length - period)
    return b" ".join(compress(words, keep_mask))
