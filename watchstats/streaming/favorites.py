"""Compute each user's most watched genre with two chained streaming queries.

The first joins each micro-batch of watches to movies and counts them by user and genre. It is
stateless, so adaptive query execution can handle movie skew, and a hot user is reduced to a few
rows. The second accumulates those counts per genre in Spark's keyed state. That state is seeded
with the account ids, so neither query rereads `users` or earlier counts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from watchstats.database import Database
from watchstats.operators.reports import genre_counts
from watchstats.streaming.changes import ChangeFeed
from watchstats.streaming.sinks import (
    start_batch_folder_sink,
    start_upsert_sink,
    stream_folder,
)

# Number of consecutive ids that share a state row, since each row costs a call into Python.
USER_IDS_PER_BLOCK = 64

_COUNTS_SCHEMA = "user_id bigint, genre string, genre_count bigint"
_STATE_SCHEMA = "accounts array<bigint>, users array<bigint>, genres array<string>, counts array<bigint>"


def stream_genre_counts(
    watches: DataFrame, catalog: Database, store: str, interval: str | None = None
) -> StreamingQuery:
    """Write each micro-batch's genre counts for known movies, for `stream_favorite_genre`."""

    def count_genres(batch: DataFrame) -> DataFrame:
        return genre_counts(batch.dropna(subset="user_id"), catalog)

    folder = _counts_folder(store)
    return start_batch_folder_sink(
        watches, "genre_counts", store, folder, count_genres, interval
    )


def stream_favorite_genre(
    catalog: Database, store: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the `favorite_genre` table, with one row per known user who has a counted watch."""
    account_feed = ChangeFeed(stream_folder(store, "viewers"), ["users"], _user_ids)
    account_feed.catch_up(catalog)
    account_changes = account_feed.stream(catalog).filter("sign != 0")
    counts = catalog.spark.readStream.schema(_COUNTS_SCHEMA).parquet(
        f"{_counts_folder(store)}/[0-9]*"
    )
    favorites = (
        counts.unionByName(account_changes, allowMissingColumns=True)
        .fillna(0)
        .withColumn("block", F.expr(f"user_id div {USER_IDS_PER_BLOCK}"))
        .groupBy("block")
        .applyInPandasWithState(
            _update_genre_counts,
            f"{_COUNTS_SCHEMA}, watches bigint",
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    return start_upsert_sink(favorites, "favorite_genre", ["user_id"], store, interval)


def _user_ids(db: Database) -> DataFrame:
    return db.keyed("users", "user_id")


def _counts_folder(store: str) -> str:
    return stream_folder(store, "genre_count_batches")


def _update_genre_counts(
    _: tuple, frames: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update one block's genre counts and emit the favorite genre of each updated, known user.

    Ties are broken by genre in ascending order, nulls last.
    """
    known_ids, *stored_columns = state.get if state.exists else ([], [], [], [])
    accounts = Counter(known_ids)
    counts = defaultdict(Counter)
    updated_ids = set()
    for user_id, genre, count in zip(*stored_columns):
        counts[user_id][genre] = count
    for frame in frames:
        columns = (
            frame[name].tolist() for name in ("user_id", "genre", "genre_count", "sign")
        )
        for user_id, genre, count, sign in zip(*columns):
            updated_ids.add(user_id)
            accounts[user_id] += sign
            if count:
                counts[user_id][genre if isinstance(genre, str) else None] += count
    entries = [
        (user_id, *item)
        for user_id, user_counts in counts.items()
        for item in user_counts.items()
    ]
    state.update(
        (
            list(accounts.elements()),
            *([entry[i] for entry in entries] for i in range(3)),
        )
    )

    def get_favorite_genre(user_counts: Counter) -> tuple[str | None, int, int]:
        genre = min(
            user_counts, key=lambda genre: (-user_counts[genre], genre is None, genre)
        )
        return genre, user_counts[genre], user_counts.total()

    if rows := [
        (u, *get_favorite_genre(counts[u]))
        for u in updated_ids & counts.keys()
        if accounts[u] > 0
    ]:
        yield pd.DataFrame(rows, columns=["user_id", "genre", "genre_count", "watches"])
