"""Backfill watches and ratings in weekly batches that can resume after any interruption."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchstats.database import Database
from watchstats.functions.dates import utc_day, week_start
from watchstats.jobs import resolve_output_folder
from watchstats.operators.loads import load_dataset
from watchstats.operators.totals import SCORE_TOTALS, store_totals
from watchstats.plans.concurrency import map_together
from watchstats.plans.joins import union_all
from watchstats.plans.staging import stage
from watchstats.schema import MOVIE_AGGREGATE_COLUMNS
from watchstats.sources.store import commit, open_database, read_store, write_changes
from watchstats.sources.tables import read_feeds

# Table with one row of control totals per completed batch.
HISTORY_TABLE = "weekly_loads"
# Prefix of the per-feed tables that track the `seq` of each loaded call.
LOADED_PREFIX = "loaded_"

_FEEDS = ("watch_calls", "rating_calls")
_LOG_METRICS = ("watch_logs", "rate_logs")
_ROW_COUNT_METRICS = {"watch_rows": "user_movie", "rating_rows": "movie_rate"}
_CONTROL_METRICS = (*_LOG_METRICS, *_ROW_COUNT_METRICS, "attendee_total")


class WeekProgress(NamedTuple):
    """Status of a week whose facts are written. `committed` means its totals are committed too."""

    week: date
    committed: bool
    last: bool


def load_weekly(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    calls: str | None = None,
) -> DataFrame:
    """Load all calls not yet in the store at `output`. Return the control totals per week.

    The totals are the week's log row counts and the table totals after its latest batch.
    """
    output = resolve_output_folder(spark, output)
    for _ in weekly_steps(spark, source, output, calls or source):
        pass
    aggs = [
        (F.sum if name in _LOG_METRICS else F.max)(name).alias(name)
        for name in _CONTROL_METRICS
    ]
    return read_store(spark, output)[HISTORY_TABLE].groupBy("week_start").agg(*aggs)


def resume_batch_loads(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    calls: str | None = None,
) -> DataFrame:
    """Test recovery by interrupting and restarting a load. Return the result of `load_weekly`.

    The load stops at the worst point: after the last week's facts are written, before its totals.
    """
    output = resolve_output_folder(spark, output)
    for progress in weekly_steps(spark, source, output, calls or source):
        if progress.last and not progress.committed:
            break
    return load_weekly(spark, source, output, calls)


def weekly_steps(
    spark: SparkSession, source: str, output: str, calls: str
) -> Iterator[WeekProgress]:
    """Load one batch per week of `called_at` (from Monday, UTC), oldest first, yielding progress.

    The store at `output` is initialised from `source`. Each commit records the calls it loaded, so
    redelivered calls are skipped, an interrupted batch is reloaded, and late-arriving calls form
    an additional batch for their week.
    """
    db = read_store(spark, output) or commit(_load_initial_state(spark, source), output)
    feeds = _get_unloaded_calls(db, calls)
    weeks = _collect_weeks(feeds)
    row_counts = {
        name: db[table].count() for name, table in _ROW_COUNT_METRICS.items() if weeks
    }
    for week in weeks:
        batch = {
            name: feed.filter(f"week = DATE '{week}'") for name, feed in feeds.items()
        }
        prev_part_counts = {name: len(table.parts) for name, table in db.tables.items()}
        db = load_dataset(db, batch)
        for name, feed in batch.items():
            db = db.append(LOADED_PREFIX + name, feed.select("seq"))
        db = write_changes(db, output, set(db.tables) - {"movie", SCORE_TOTALS})
        yield WeekProgress(week, committed=False, last=week == weeks[-1])
        db = write_changes(db, output)
        totals = stage(_compute_control_totals(db, week, prev_part_counts, row_counts))
        row_counts = totals.select(*_ROW_COUNT_METRICS).first().asDict()
        db = commit(db.append(HISTORY_TABLE, totals), output)
        yield WeekProgress(week, committed=True, last=week == weeks[-1])


def _load_initial_state(spark: SparkSession, source: str) -> Database:
    db = store_totals(open_database(spark, source), *MOVIE_AGGREGATE_COLUMNS)
    for feed in _FEEDS:
        db = db.declare(LOADED_PREFIX + feed, "seq bigint")
    return db.declare(
        HISTORY_TABLE,
        ", ".join(["week_start date", *(f"{m} bigint" for m in _CONTROL_METRICS)]),
    )


def _get_unloaded_calls(db: Database, folder: str) -> dict[str, DataFrame]:
    """Return each feed's calls not yet loaded into `db`, with a `week` column added."""
    feeds = read_feeds(db.spark, folder, *_FEEDS)

    def stage_new_calls(name: str) -> DataFrame:
        calls = feeds[name].join(db[LOADED_PREFIX + name], "seq", "left_anti")
        calls_with_week = calls.withColumn("week", week_start(utc_day("called_at")))
        return stage(calls_with_week.sortWithinPartitions("week"))

    return dict(zip(feeds, map_together(db.spark, stage_new_calls, feeds)))


def _collect_weeks(feeds: Mapping[str, DataFrame]) -> list[date]:
    weeks = union_all(feed.select("week") for feed in feeds.values())
    return sorted(week for (week,) in weeks.distinct().collect())


def _compute_control_totals(
    db: Database,
    week: date,
    prev_part_counts: Mapping[str, int],
    prev_row_counts: Mapping[str, int],
) -> DataFrame:
    """Compute a batch's control totals, reading only the new parts of the fact and log tables."""

    def read_new_rows(table: str) -> DataFrame:
        return db.rows_in(table, slice(prev_part_counts[table], None))

    metric_dfs = [
        read_new_rows("user_log").selectExpr(
            "int(actions = 'watch') AS watch_logs", "int(actions = 'rate') AS rate_logs"
        ),
        *(
            read_new_rows(table).selectExpr(f"1 AS {name}")
            for name, table in _ROW_COUNT_METRICS.items()
        ),
        db["movie"].selectExpr("attendee AS attendee_total"),
    ]
    sum_exprs = (
        f"coalesce(sum({m}), 0) + {prev_row_counts.get(m, 0)} AS {m}"
        for m in _CONTROL_METRICS
    )
    return union_all(metric_dfs, fill=True).selectExpr(
        f"DATE '{week}' AS week_start", *sum_exprs
    )
