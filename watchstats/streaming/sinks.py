"""Exactly-once streaming sinks: store commits and append-only Parquet folders.

Each sink keeps its checkpoint inside the output folder, so restarting a job on the same folder
resumes it. Without an `interval`, a query stops after processing all available input.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from watchstats.database import Database, format_schema
from watchstats.plans.staging import staging_scope
from watchstats.session import default_settings
from watchstats.sources.files import Location, publish
from watchstats.sources.store import commit, read_store

# State grows with the number of movies or users, so it is kept on disk rather than on the heap,
# and each batch checkpoints only its changes. Explicit session settings take precedence.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A table that every batch scans in full is compacted once it exceeds this many upserts.
MAX_UPSERTS = 8

# Commits a batch's changes and returns the committed database.
SaveCallback = Callable[[Database], Database]


def into_store(
    stream: DataFrame,
    name: str,
    store: str,
    initial: Database,
    apply: Callable[[Database, DataFrame], Database],
    interval: str | None = None,
) -> StreamingQuery:
    """Commit `apply(db, batch)` for every micro-batch, creating the store from `initial` if new."""
    open_or_create(initial, store)
    return start_foreach_batch(
        stream, name, store, lambda db, rows, save: save(apply(db, rows)), interval
    )


def start_upsert_sink(
    rows: DataFrame,
    name: str,
    key: Sequence[str],
    store: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert a stateful query's output into a table, without reading the table."""

    def upsert_batch(db: Database, batch: DataFrame) -> Database:
        return db.upsert(name, batch, key)

    initial = Database(rows.sparkSession).declare(name, format_schema(rows))
    return into_store(rows, name, store, initial, upsert_batch, interval)


def start_foreach_batch(
    stream: DataFrame,
    name: str,
    store: str,
    handler: Callable[[Database, DataFrame, SaveCallback], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Call `handler(db, batch, save)` for every micro-batch not yet committed to the store.

    Spark replays any batch that it has not recorded as complete. The batch id is committed
    atomically with its changes, so replaying a committed batch is a no-op. Batch ids are tracked
    per query id, since a copied store may carry those of the query that wrote the original.
    """
    spark = stream.sparkSession

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        metadata = json.loads(
            Location(spark, f"{stream_folder(store, name)}/metadata").read_text()
        )
        db = read_store(spark, store)
        mark_key = f"batch.{name}.{metadata['id']}"
        if batch_id <= db.marks.get(mark_key, -1):
            # A stateful query must still execute the batch to checkpoint its own state.
            batch.write.format("noop").mode("append").save()
            return
        with staging_scope():
            handler(
                db,
                batch,
                lambda updated_db: commit(updated_db.mark(mark_key, batch_id), store),
            )

    writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    return _start_query(spark, writer, store, name, interval)


def start_batch_folder_sink(
    stream: DataFrame,
    name: str,
    output: str,
    folder: str,
    transform: Callable[[DataFrame], DataFrame],
    interval: str | None = None,
) -> StreamingQuery:
    """Write `transform(batch)` to `<folder>/<batch id>`, as input for a downstream query."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if not Location(stream.sparkSession, f"{folder}/{batch_id}").exists():
            publish(transform(batch), folder, str(batch_id))

    writer = stream.writeStream.foreachBatch(write_batch)
    return _start_query(stream.sparkSession, writer, output, name, interval)


def start_parquet_sink(
    stream: DataFrame, name: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to the Parquet folder `<output>/<name>`."""
    writer = stream.writeStream.format("parquet").option("path", f"{output}/{name}")
    return _start_query(stream.sparkSession, writer, output, name, interval)


def open_or_create(initial: Database, store: str) -> Database:
    """Open a store, creating it from `initial` if it does not exist."""
    return read_store(initial.spark, store) or commit(initial, store)


def compact_upserts(db: Database, *table_names: str) -> Database:
    """Schedule a rewrite of the given tables that exceed `MAX_UPSERTS`, to keep reads cheap."""
    to_compact = (
        name
        for name in table_names
        if name in db and len(db.tables[name].overlay) > MAX_UPSERTS
    )
    return db.rewrite(*to_compact)


def stream_folder(output: str, name: str) -> str:
    """Return the folder for a query's checkpoint or auxiliary files."""
    return f"{output}/_streams/{name}"


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", stream_folder(output, name)
    )
    # A query copies the session config at startup, so the defaults are needed only for `start()`.
    with default_settings(spark, STATE_DEFAULTS):
        return writer.start()
