"""Match a stream of ratings to a stream of watches, regardless of arrival order.

A stream-stream join reads and writes Spark's keyed state several times per row. Here a few
thousand (user, movie) pairs share a state row, which is read and written once per batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from watchstats.plans.joins import TASK_ROWS

# Bucket by user id range and movie hash, so that neither a hot user nor a hot movie skews a block.
# The outer modulo groups sparse ids together, which bounds the number of calls into Python.
# Changing this formula breaks existing checkpoints.
_BLOCK_KEY_EXPR = (
    f"pmod(xxhash64(user_id div {1 << 14}, pmod(hash(movie_id), 64)), {1 << 18})"
)

# An event's `mark` is its score, or one of these sentinels outside the range of possible scores.
_WATCH, _NULL_SCORE = -(1 << 32), 1 << 32

_EVENT_COLUMNS = ("user_id", "movie_id", "mark")
_BLOCK_EVENTS_SCHEMA = ", ".join(
    ["block bigint", *(f"{name} array<bigint>" for name in _EVENT_COLUMNS)]
)
_MATCHES_SCHEMA = "user_id bigint, movie_id bigint, mark bigint"
_STATE_SCHEMA = "size bigint, sightings binary"


def match_ratings_to_watches(watches: DataFrame, ratings: DataFrame) -> DataFrame:
    """Emit each distinct (`user_id`, `movie_id`, `user_rate`) once it has a matching watch."""
    watch_events = watches.selectExpr("user_id", "movie_id", f"{_WATCH} AS mark")
    rating_events = ratings.selectExpr(
        "user_id", "movie_id", f"coalesce(rate, {_NULL_SCORE}) AS mark"
    )
    return (
        watch_events.unionByName(rating_events)
        .dropna()
        .selectExpr(*(f"bigint({name}) AS {name}" for name in _EVENT_COLUMNS))
        .selectExpr(f"{_BLOCK_KEY_EXPR} AS block", "*")
        .mapInArrow(_group_events_by_block, _BLOCK_EVENTS_SCHEMA)
        .groupBy("block")
        .applyInPandasWithState(
            _match_block_events,
            _MATCHES_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .selectExpr(
            "user_id", "movie_id", f"int(nullif(mark, {_NULL_SCORE})) AS user_rate"
        )
    )


def _group_events_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate events map-side and collect them into lists per block.

    Otherwise, every duplicate of an event would be shuffled to the same task.
    """
    for table in _coalesce_batches(batches):
        distinct = table.group_by(table.column_names, use_threads=False).aggregate([])
        blocks = distinct.group_by("block", use_threads=False)
        block_events = blocks.aggregate([(name, "list") for name in _EVENT_COLUMNS])
        list_columns = {name: block_events[f"{name}_list"] for name in _EVENT_COLUMNS}
        yield from pa.table(
            {"block": block_events["block"], **list_columns}
        ).to_batches()


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= TASK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _match_block_events(
    _: tuple, frames: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update one block's state and emit the matches in which the rating or its watch is new."""
    stored_events = (
        _decompress_events(*state.get)
        if state.exists
        else np.empty((len(_EVENT_COLUMNS), 0), np.int64)
    )
    incoming_events = [
        [np.concatenate(frame[name].to_numpy()) for name in _EVENT_COLUMNS]
        for frame in frames
    ]
    events = np.hstack([stored_events, *incoming_events])
    # A (user, movie) pair's watch sorts before its ratings, and a stored event before duplicates.
    order = np.lexsort(events[::-1])
    order = order[_run_start_mask(events[:, order])]
    events = events[:, order]
    is_new = order >= stored_events.shape[1]
    if not is_new.any():
        return
    state.update((events.nbytes, pa.compress(events.tobytes(), "zstd", asbytes=True)))
    is_pair_start = _run_start_mask(events[:2])
    pair_start_index = np.flatnonzero(is_pair_start)[np.cumsum(is_pair_start) - 1]
    is_watch = events[2] == _WATCH
    should_emit = (
        ~is_watch & is_watch[pair_start_index] & (is_new | is_new[pair_start_index])
    )
    if should_emit.any():
        yield pd.DataFrame(dict(zip(_EVENT_COLUMNS, events[:, should_emit])))


def _decompress_events(size: int, compressed: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(compressed, size, "zstd"), np.int64).reshape(
        len(_EVENT_COLUMNS), -1
    )


def _run_start_mask(fields: np.ndarray) -> np.ndarray:
    """Return a mask of the events that differ from the previous one in any of the given fields."""
    return np.append(True, (fields[:, 1:] != fields[:, :-1]).any(0))
