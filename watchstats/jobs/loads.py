"""Batch jobs that apply calls to the tables. Each job commits all of its tables atomically."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchstats.database import Database
from watchstats.functions.means import to_tenths
from watchstats.jobs import (
    EXPORT_DAY,
    resolve_output_folder,
    resolve_separate_output_folder,
)
from watchstats.operators import activity_log, loads, totals, user_changes
from watchstats.operators.activity_log import count_log_rows_by_movie
from watchstats.operators.loads import LoadResult
from watchstats.plans.concurrency import map_together
from watchstats.plans.joins import union_all
from watchstats.plans.staging import stage
from watchstats.schema import (
    FEEDS,
    INSERT_CALLS,
    KEYED_TABLES,
    MOVIE_AGGREGATE_COLUMNS,
    TABLES,
    get_column_names,
)
from watchstats.sources import call_files
from watchstats.sources.deliveries import read_delivery
from watchstats.sources.store import (
    commit,
    open_database,
    open_store,
    read_store,
    write_changes,
)
from watchstats.sources.tables import read_calls, read_feeds

_ACCOUNT_COLUMNS = ("id", "first_name", "last_name", "age", "email")


def create_store(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Build a nine-table store from an export, including aggregates and the activity log.

    Existing watches and ratings are logged with date `as_of` (default: today). Returns table sizes.
    """
    db = loads.backfill_export(open_database(spark, source, verify=True), as_of)
    return get_table_sizes(
        commit(db.rewrite(*db.tables), resolve_output_folder(spark, output)), TABLES
    )


def backfill_store(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run `create_store` with the service's export date as the log date."""
    return create_store(spark, source, output, EXPORT_DAY)


def load_dataset(
    spark: SparkSession,
    source: str | None = None,
    output: str | None = None,
    calls: str | None = None,
) -> DataFrame:
    """Load all insert calls, parent tables first, and write a nine-table store plus rejected rows.

    All feeds are optional. Without a `source`, calls are loaded into an empty store and ids start
    at 1. Returns each movie with its credit count, aggregates and number of new log rows.
    """
    output = resolve_separate_output_folder(spark, source, output)
    db = open_database(spark, source, verify=True) if source else Database.of(spark)
    # Any existing log is rewritten as a single part, and new rows are appended as later parts.
    existing_log_parts = min(len(db.tables["user_log"].parts), 1)
    db = db.rewrite("user_log") if existing_log_parts else db
    db = loads.load_dataset(db, read_feeds(spark, calls or source, *FEEDS))
    db = totals.store_totals(db, *MOVIE_AGGREGATE_COLUMNS)
    db = commit(db.rewrite(*db.drop("user_log").tables), output)
    return build_movie_overview(
        db,
        count_log_rows_by_movie(
            db.rows_in("user_log", slice(existing_log_parts, None))
        ),
    )


def load_delivery(
    spark: SparkSession,
    source: str,
    delivery: str,
    as_of: date | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Load inserts from a folder of `<feed>.jsonl` files directly into the store at `source`.

    All feeds are optional. Activity is logged with date `as_of` (default: today), and malformed
    lines go to the `quarantine` table. The store tracks processed files under the name `batch`
    (default: the delivery path), so a rerun loads only new files and refuses any file that has
    been modified. Returns the store's rejection counts by rule.
    """
    return _process_delivery(loads.load_dataset, spark, source, delivery, as_of, batch)


def apply_delivery(
    spark: SparkSession,
    source: str,
    delivery: str,
    as_of: date | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Like `load_delivery`, but also apply patches and renames, as if all calls ran in `seq` order.

    Account changes are applied first, so the delivery's watches and ratings reference the updated
    accounts. All tables are committed atomically, so an interrupted job applies no changes.
    """
    return _process_delivery(
        user_changes.apply_all_calls, spark, source, delivery, as_of, batch
    )


def load_batch(spark: SparkSession, source: str, calls: str, batch: str) -> DataFrame:
    """Apply a folder of calls of any kind to the store at `source`, writing only the changes.

    The store records each `batch` name, so reruns are idempotent. Returns the store's rejection
    counts by table and rule.
    """
    db = open_store(spark, source)
    batch_marker = f"loaded.{batch}"
    if batch_marker not in db.marks:
        db = user_changes.apply_all_calls(db, read_feeds(spark, calls, *FEEDS))
        db = commit(db.mark(batch_marker, 1), source)
    return loads.rejection_summary(db)


def account_changes(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Return every account with its changes from the latest load and its log rows for one date.

    The date is `as_of` (default: today).
    """
    db = open_store(spark, source)
    version = db.origin.version
    previous_db = (
        read_store(spark, source, version - 1) if version > 1 else Database.of(spark)
    )
    return user_changes.account_changes(
        previous_db, db, as_of or datetime.now(UTC).date()
    )


def preview_rejects(
    spark: SparkSession, source: str, calls: str | None = None
) -> DataFrame:
    """Dry-run `load_dataset` and return its rejection counts by table and rule."""
    feeds = read_feeds(spark, calls or source, *FEEDS)
    return loads.rejection_summary(
        loads.load_dataset(open_database(spark, source), feeds)
    )


def retry_rejects(spark: SparkSession, source: str) -> DataFrame:
    """Reload rejected rows whose parent rows now exist. Returns the remaining rejection counts."""
    return loads.rejection_summary(
        commit(loads.retry_rejects(open_store(spark, source)), source)
    )


def add_users(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    calls: str | None = None,
) -> DataFrame:
    """Load sign-ups with new ids and unique emails. Returns each call with id and rejection rule."""
    return _run_insert_load(loads.add_users, "users", spark, source, output, calls)


def add_directors(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    calls: str | None = None,
) -> DataFrame:
    """Load new directors. Returns each call with its id and rejection rule."""
    return _run_insert_load(
        loads.add_directors, "director", spark, source, output, calls
    )


def add_actors(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    calls: str | None = None,
) -> DataFrame:
    """Load new actors. Returns each call with its id and rejection rule."""
    return _run_insert_load(loads.add_actors, "actor", spark, source, output, calls)


def add_producers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    calls: str | None = None,
) -> DataFrame:
    """Load new producers. Returns each call with its id and rejection rule."""
    return _run_insert_load(
        loads.add_producers, "producer", spark, source, output, calls
    )


def add_movies(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    calls: str | None = None,
) -> DataFrame:
    """Load movies whose director and producer exist. Returns each call with id and rejection rule."""
    return _run_insert_load(loads.add_movies, "movie", spark, source, output, calls)


def add_cast(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    calls: str | None = None,
) -> DataFrame:
    """Load each cast list atomically. Returns each credit with its call's rejection rule."""
    return _run_insert_load(loads.add_cast, "movie_actor", spark, source, output, calls)


def add_watches(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    calls: str | None = None,
) -> DataFrame:
    """Load and log watches, and update watch counts. Returns each row with its rejection rule."""
    return _run_insert_load(
        loads.add_watches, "user_movie", spark, source, output, calls, "attendee"
    )


def add_ratings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    calls: str | None = None,
) -> DataFrame:
    """Load and log ratings, and update mean ratings. Returns each row with its rejection rule."""
    return _run_insert_load(
        loads.add_ratings, "movie_rate", spark, source, output, calls, "rate"
    )


def patch_users(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    calls: str | None = None,
) -> DataFrame:
    """Merge partial updates into users. Returns each user with accepted and rejected call counts."""
    users = _apply_user_changes(user_changes.patch_users, spark, source, output, calls)
    return users.select(*_ACCOUNT_COLUMNS, "accepted", "rejected")


def rename_users(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    calls: str | None = None,
) -> DataFrame:
    """Update users' first names. Returns the renamed users."""
    users = _apply_user_changes(user_changes.rename_users, spark, source, output, calls)
    return users.filter("accepted > 0").select(*_ACCOUNT_COLUMNS)


def replay_user_calls(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    calls: str | None = None,
) -> DataFrame:
    """Apply sign-ups, patches and renames as if sequentially. Returns each user's final state."""
    users = _apply_user_changes(
        user_changes.replay_user_calls, spark, source, output, calls
    )
    return users.selectExpr(*_ACCOUNT_COLUMNS, "accepted AS applied")


def account_history(
    spark: SparkSession, source: str, calls: str | None = None
) -> DataFrame:
    """Return each account's version history under the calls, with `seq` validity ranges."""
    feed = read_calls(spark, calls or source, "user_calls")
    return user_changes.account_history(open_database(spark, source), feed)


def log_watches(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    calls: str | None = None,
) -> DataFrame:
    """Append a log row for every valid watch in the calls. Returns the new rows."""
    return _append_activity_log(
        activity_log.log_watches, "user_movie", spark, source, output, calls
    )


def log_ratings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    calls: str | None = None,
) -> DataFrame:
    """Append a log row for every valid rating in the calls. Returns the new rows."""
    return _append_activity_log(
        activity_log.log_ratings, "movie_rate", spark, source, output, calls
    )


def update_attendance(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    calls: str | None = None,
) -> DataFrame:
    """Add the valid watches in the calls to the stored counts. Returns old and new counts."""
    output = resolve_separate_output_folder(spark, source, output)
    previous_db, watches = _prepare_totals_and_facts(
        "attendee", "user_movie", spark, source, output, calls
    )
    updated_db = commit(
        previous_db.put(movie=totals.update_attendance(previous_db["movie"], watches)),
        output,
    )
    previous_counts = previous_db["movie"].selectExpr("id", "attendee AS old_attendee")
    return previous_counts.join(updated_db["movie"].select("id", "attendee"), "id")


def update_ratings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    calls: str | None = None,
) -> DataFrame:
    """Update the stored mean rating of movies rated in the calls. Returns old and new ratings."""
    output = resolve_separate_output_folder(spark, source, output)
    previous_db, ratings = _prepare_totals_and_facts(
        "rate", "movie_rate", spark, source, output, calls
    )
    score_totals = totals.add_scores(previous_db[totals.SCORE_TOTALS], ratings)
    updated_db = previous_db.upsert(totals.SCORE_TOTALS, score_totals, ["movie_id"])
    updated_db = commit(
        updated_db.put(movie=totals.update_ratings(previous_db["movie"], score_totals)),
        output,
    )
    return (
        previous_db["movie"]
        .selectExpr("id", "rate AS old_rate")
        .join(_count_rows_per_movie(ratings, "new_ratings"), "id", "left")
        .fillna(0, "new_ratings")
        .join(updated_db["movie"].select("id", "rate"), "id")
    )


def read_call_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    feed: str = "watch_calls",
) -> DataFrame:
    """Parse a folder of JSON Lines calls and write malformed lines to `quarantine`."""
    calls, malformed_lines = call_files.read_call_files(spark, source, feed)
    parsed_db = Database(spark).put(**{feed: calls}, quarantine=malformed_lines)
    return commit(parsed_db, resolve_output_folder(spark, output))[feed]


def get_accepted_rows(db: Database, table: str, calls: str) -> DataFrame:
    """Return the rows for `table` in the `calls` folder that pass load validation."""
    return loads.accepted_rows(
        db, table, read_calls(db.spark, calls, INSERT_CALLS[table].feed)
    )


def get_table_sizes(db: Database, tables: Iterable[str]) -> DataFrame:
    """Return each table's `row_count`, plus the sums of `attendee` and `rate` for `movie`."""

    def summarize_table(table: str) -> DataFrame:
        columns = [F.expr(f"'{table}' AS table_name"), F.expr("count(1) AS row_count")]
        if table == "movie":
            columns.append(F.expr("coalesce(sum(attendee), 0) AS attendee_total"))
            columns.append(
                F.coalesce(F.sum(to_tenths("rate")) / 10, F.lit(0.0)).alias(
                    "rate_total"
                )
            )
        return db[table].select(columns)

    return union_all(map(summarize_table, tables), fill=True)


def build_movie_overview(
    db: Database, log_counts: DataFrame | None = None
) -> DataFrame:
    """Return each movie with its aggregates, credit count and `count_movie_activity` result."""
    return (
        count_movie_activity(
            db.put(movie=totals.movies_with(db, *MOVIE_AGGREGATE_COLUMNS)), log_counts
        )
        .join(_count_rows_per_movie(db["movie_actor"], "credits"), "id", "left")
        .fillna(0, "credits")
        .select("id", "name", "release_date", "credits", "attendee", "rate", "logged")
    )


def count_movie_activity(
    db: Database, log_counts: DataFrame | None = None
) -> DataFrame:
    """Return each movie with its log row count from `log_counts` (default: count the full log)."""
    log_counts = (
        count_log_rows_by_movie(db["user_log"]) if log_counts is None else log_counts
    )
    return db["movie"].join(log_counts, "id", "left").fillna(0, "logged")


def _process_delivery(
    load: Callable[[Database, Mapping[str, DataFrame], date], Database],
    spark: SparkSession,
    source: str,
    delivery: str,
    as_of: date | None,
    batch: str | None,
) -> DataFrame:
    db, feeds = read_delivery(open_store(spark, source), delivery, batch)
    if feeds:
        db = load(db, feeds, as_of or datetime.now(UTC).date())
        db = commit(totals.store_totals(db, *MOVIE_AGGREGATE_COLUMNS), source)
    return loads.rejection_summary(db)


def _append_activity_log(
    entries: Callable[[DataFrame], DataFrame],
    table: str,
    spark: SparkSession,
    source: str,
    output: str | None,
    calls: str | None,
) -> DataFrame:
    output = resolve_separate_output_folder(spark, source, output)
    db = open_database(spark, source)
    db = commit(
        db.append("user_log", entries(get_accepted_rows(db, table, calls or source))),
        output,
    )
    return db.rows_in("user_log", slice(-1, None))


def _prepare_totals_and_facts(
    total: str,
    table: str,
    spark: SparkSession,
    source: str,
    output: str,
    calls: str | None,
) -> tuple[Database, DataFrame]:
    """Concurrently materialize the aggregate, if missing, and validate and stage the new rows."""
    db = open_database(spark, source)
    facts = get_accepted_rows(db, table, calls or source)
    tasks = [
        lambda: write_changes(totals.store_totals(db, total), output),
        lambda: stage(
            facts.select([c for c in ("movie_id", "rate") if c in facts.columns])
        ),
    ]
    return tuple(map_together(spark, lambda task: task(), tasks))


def _count_rows_per_movie(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy("movie_id").count().toDF("id", name)


def _run_insert_load(
    load: Callable[[Database, DataFrame], LoadResult],
    table: str,
    spark: SparkSession,
    source: str,
    output: str | None,
    calls: str | None,
    total: str | None = None,
) -> DataFrame:
    output = resolve_separate_output_folder(spark, source, output)
    feed = read_calls(spark, calls or source, INSERT_CALLS[table].feed)
    result = load(open_database(spark, source), feed)
    # The load already updated any stored aggregate. An export has none, so compute it from all facts.
    db = totals.store_totals(result.db, total) if total else result.db
    commit(db, output)
    position_columns = [] if table in KEYED_TABLES else ["pos"]
    return result.judged.select(
        "seq", *position_columns, *get_column_names(table), "rule"
    )


def _apply_user_changes(
    change: Callable[[Database, DataFrame], LoadResult],
    spark: SparkSession,
    source: str,
    output: str | None,
    calls: str | None,
) -> DataFrame:
    output = resolve_separate_output_folder(spark, source, output)
    result = change(
        open_database(spark, source), read_calls(spark, calls or source, "user_calls")
    )
    db = commit(result.db.rewrite("users"), output)
    return user_changes.users_with_call_counts(replace(result, db=db))
