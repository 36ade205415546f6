"""Maintenance jobs for a store that ingests many small batches."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchstats.database import Database, Part, Table
from watchstats.operators.audit import stale_totals
from watchstats.operators.loads import rejection_summary
from watchstats.operators.totals import SCORE_TOTALS, score_totals
from watchstats.operators.waiting_calls import (
    summarise_missing_parents,
    give_up_waiting,
)
from watchstats.plans.concurrency import map_together
from watchstats.plans.joins import union_all
from watchstats.plans.staging import stage
from watchstats.schema import MOVIE_AGGREGATE_COLUMNS
from watchstats.sources.files import Location
from watchstats.sources.layout import LAYOUTS, write_rows
from watchstats.sources.store import commit, open_store, list_unreferenced_folders
from watchstats.sources.tables import table_path

# Parts of this size or larger are not worth rewriting during compaction.
SMALL_PART_BYTES = 8 * 2**30


def reconcile_totals(spark: SparkSession, source: str) -> DataFrame:
    """Recompute movie totals from the fact tables. Return movies whose stored totals differ."""
    return stale_totals(open_store(spark, source))


def repair_totals(spark: SparkSession, source: str) -> DataFrame:
    """Upsert recomputed totals for the movies `reconcile_totals` reports. Return those movies."""
    db = open_store(spark, source)
    stale = stage(stale_totals(db))
    repaired = (
        db["movie"]
        .drop(*MOVIE_AGGREGATE_COLUMNS)
        .join(stale, "id")
        .select(db["movie"].columns)
    )
    db = db.upsert("movie", repaired, ["id"])
    commit(db.put(**{SCORE_TOTALS: score_totals(db["movie_rate"])}), source)
    return stale


def waiting_calls(spark: SparkSession, source: str) -> DataFrame:
    """List missing parent rows, with the count and oldest time of their pending streamed calls."""
    return summarise_missing_parents(open_store(spark, source))


def expire_waiting_calls(spark: SparkSession, source: str, cutoff: date) -> DataFrame:
    """Reject calls from before `cutoff` that still lack a parent row. Return a summary by rule.

    Micro-batches revalidate all pending calls, so expiring them keeps the cost per batch from
    growing as the store ages. Stop the store's writer first.
    """
    db, expired_calls = give_up_waiting(open_store(spark, source), cutoff)
    commit(db, source)
    return rejection_summary(expired_calls)


def export_store(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Export each table to a new `<table>.parquet` folder for other tools. Return the row counts.

    Watches, ratings and credits keep their layout, so a lookup by either key skips most data.
    """
    db = open_store(spark, source)

    def export_table(name: str) -> DataFrame:
        write_rows(db[name], table_path(output, name), name)
        exported = spark.read.schema(db[name].schema).parquet(table_path(output, name))
        return exported.selectExpr(f"'{name}' AS table_name", "count(1) AS row_count")

    return union_all(map_together(spark, export_table, db.tables))


def compact_store(spark: SparkSession, source: str) -> DataFrame:
    """Compact the table parts written by earlier batches. Return the unreferenced folders.

    Stop the store's writer first. Nothing is deleted: earlier commits stay readable until their
    folders are removed.
    """
    db = open_store(spark, source)
    commit(
        replace(db, tables={name: _compact_table(db, name) for name in db.tables}),
        source,
    )
    unreferenced = [(path,) for path in list_unreferenced_folders(spark, source)]
    return spark.createDataFrame(unreferenced, "folder string")


def _compact_table(db: Database, name: str) -> Table:
    """Merge all parts of a table that has upserts; otherwise merge only its small parts.

    Tables without a layout are also sorted, so file statistics allow data skipping on the first
    column.
    """
    table = db.tables[name]
    parts_to_merge, unchanged_parts = [], []
    for part in table.parts:
        is_small = Location(db.spark, part.rows).size() < SMALL_PART_BYTES
        (parts_to_merge if is_small or table.overlay else unchanged_parts).append(part)
    if len(parts_to_merge) < 2:
        return table
    merged = Database(db.spark, {name: Table(table.schema, tuple(parts_to_merge))})[
        name
    ]
    if name in LAYOUTS:
        return Table(table.schema, (*unchanged_parts, Part(merged)))
    # Add a salt as the last sort key so heavily duplicated rows can be spread across tasks.
    salted = merged.withColumn("_salt", F.spark_partition_id())
    return Table(
        table.schema,
        (*unchanged_parts, Part(salted.orderBy(salted.columns).drop("_salt"))),
    )
