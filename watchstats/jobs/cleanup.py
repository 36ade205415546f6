"""Jobs that write a cleaned, self-contained copy of a store or export."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchstats.jobs import EXPORT_DAY, resolve_separate_output_folder
from watchstats.jobs.loads import count_movie_activity, get_table_sizes
from watchstats.operators import cleanup
from watchstats.operators.loads import backfill_export
from watchstats.operators.totals import store_totals
from watchstats.plans.joins import union_all
from watchstats.plans.staging import stage
from watchstats.schema import EXPORTED_TABLES, MOVIE_AGGREGATE_COLUMNS
from watchstats.sources.store import commit, open_database

# An account with no watches in the year before the export is considered dormant.
DORMANT_BEFORE = EXPORT_DAY - timedelta(days=365)


def repair_store(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Write a store of valid rows and quarantine the rest. Return counts by table and outcome."""
    output = resolve_separate_output_folder(spark, source, output)
    db = commit(cleanup.repair_database(open_database(spark, source), as_of), output)
    valid_counts = get_table_sizes(db, EXPORTED_TABLES).filter("row_count > 0")
    quarantined_df = union_all(
        db[cleanup.QUARANTINE_PREFIX + table].selectExpr(
            f"'{table}' AS table_name", "outcome"
        )
        for table in EXPORTED_TABLES
    )
    invalid_counts = quarantined_df.groupBy("table_name", "outcome").agg(
        F.expr("count(1) AS row_count")
    )
    return union_all(
        [invalid_counts, valid_counts.withColumn("outcome", F.lit("kept"))], fill=True
    )


def erase_dormant_users(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = DORMANT_BEFORE,
) -> DataFrame:
    """Write a store excluding unsubscribed users who last watched before `cutoff` or never did.

    Their watches, ratings, log rows and rejected calls are also removed. The data remains in
    `source` until its owner deletes it. Return each movie's old and new totals and log row count.
    """
    output = resolve_separate_output_folder(spark, source, output)
    old_db = open_database(spark, source)
    old_db = (
        store_totals(old_db, *MOVIE_AGGREGATE_COLUMNS)
        if old_db.origin
        else backfill_export(old_db, EXPORT_DAY)
    )
    old_db = old_db.put(movie=stage(old_db["movie"]))
    new_db = cleanup.erase_users(old_db, cleanup.find_dormant_users(old_db, cutoff))
    new_db = commit(new_db.rewrite(*new_db.tables), output)
    old_totals = old_db["movie"].selectExpr(
        "id", "attendee AS old_attendee", "rate AS old_rate"
    )
    return old_totals.join(
        count_movie_activity(new_db).select("id", "attendee", "rate", "logged"), "id"
    )
