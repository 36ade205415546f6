"""Serve a store's parameterized reports through SQL, keeping results current across loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchstats.database import Database
from watchstats.functions.means import to_tenths
from watchstats.jobs import resolve_separate_output_folder
from watchstats.jobs.loads import backfill_store
from watchstats.operators import table_functions
from watchstats.operators.loads import load_dataset
from watchstats.operators.table_functions import REPORT_KEYS
from watchstats.plans.joins import union_all
from watchstats.schema import FEEDS
from watchstats.sources.store import commit
from watchstats.sources.tables import read_feeds

# Maps each report parameter to the table and column that contain its possible values.
_ARGUMENTS = {
    "movie_id": ("movie", "id"),
    "user_id": ("users", "id"),
    "director_id": ("director", "id"),
    "actor_id": ("actor", "id"),
    "producer_id": ("producer", "id"),
    "genre": ("movie", "genre"),
}


def serve_reports(
    spark: SparkSession, source: str, sql: str | None = None
) -> DataFrame:
    """Register a store's reports as SQL table functions over its stored aggregates and run `sql`.

    If `sql` is omitted, returns row counts and totals for each parameterized report and argument.
    """
    db = table_functions.serve_reports(spark, source)
    return spark.sql(sql) if sql else _summarize_report_results(db)


def compare_served_reports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    calls: str | None = None,
) -> DataFrame:
    """Serve a new store's reports and summarize their results `before` and `after` loading inserts.

    Simulates a day in production: the reports are registered once and pick up the loaded data.
    """
    output = resolve_separate_output_folder(spark, source, output)
    backfill_store(spark, source, output)
    db = table_functions.serve_reports(spark, output)
    summary_before = _summarize_report_results(db)
    db = commit(load_dataset(db, read_feeds(spark, calls or source, *FEEDS)), output)
    summaries = {"before": summary_before, "after": _summarize_report_results(db)}
    return union_all(
        df.selectExpr(f"'{state}' AS state", "*") for state, df in summaries.items()
    )


def _summarize_report_results(db: Database) -> DataFrame:
    """Aggregate each registered report for every stored key, using one lateral join per report."""

    def summarize_report(report: str) -> DataFrame:
        table, column = _ARGUMENTS[REPORT_KEYS[report][0]]
        keys = (
            db[table].select(column)
            if column == "id"
            else db[table].select(column).distinct()
        )
        # Grouping directly by the join key would prevent Spark from splitting a skewed key. User
        # reports are already partitioned by user, so grouping by the key saves a shuffle there.
        argument_expr = "k.id" if table == "users" else f"concat('', k.{column})"
        results = db.spark.sql(
            f"SELECT {argument_expr} AS argument, r.* "
            f"FROM {{keys}} AS k, LATERAL {report}(k.{column}) AS r",
            keys=keys,
        )
        rating_exprs = [
            to_tenths(name)
            for name in ("rate", "movie_rate")
            if name in results.columns
        ]
        count_columns = [
            name for name in ("audiences", "genre_count") if name in results.columns
        ]
        null_bigint = F.lit(None).cast("bigint")
        summary = results.groupBy(F.lit(report).alias("report"), "argument").agg(
            F.expr("count(1) AS row_count"),
            (F.sum(F.coalesce(*rating_exprs, null_bigint)) / 10).alias("rate_total"),
            F.sum(F.coalesce(*count_columns, null_bigint)).alias("count_total"),
        )
        return summary.withColumn("argument", F.expr("string(argument)"))

    return union_all(map(summarize_report, REPORT_KEYS))
