"""Validated bulk inserts.

Every load takes a database and a DataFrame of calls, ordered by a unique `seq`. An invalid call
does not fail the load: its rows go to `rejected_<table>` with the first rule they violate, one of
`bad_date`, `skipped`, `length`, `not_null`, `domain`, `reference` and `unique`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstats.database import Database
from watchstats.operators.activity_log import (
    build_activity_log,
    log_ratings,
    log_watches,
)
from watchstats.operators.calls import (
    LIST_ARGUMENTS,
    parse_insert_calls,
    explode_list_arguments,
)
from watchstats.operators.integrity import (
    ROW_RULES,
    apply_defaults,
    assign_ids,
    violation_condition,
    check_references,
    find_unique_conflicts,
    flag_orphans,
    reserve_ids,
)
from watchstats.operators.totals import (
    refresh_totals,
    store_totals,
    backfill_movie_totals,
)
from watchstats.plans.concurrency import map_together
from watchstats.plans.joins import lookup_join, union_all
from watchstats.plans.staging import stage
from watchstats.schema import (
    INSERT_CALLS,
    KEYED_TABLES,
    MOVIE_AGGREGATE_COLUMNS,
    get_column_names,
)
from watchstats.sources.layout import COMPACT

# Parent tables load before their children. Tables in the same stage are independent.
LOAD_STAGES = (
    ("users", "director", "actor", "producer"),
    ("movie",),
    ("movie_actor", "user_movie", "movie_rate"),
)

REJECTED_PREFIX = "rejected_"

# Callback applied to a table's rows after validation. It records the invalid rows and returns the
# rows to pass downstream, of which only the valid ones are loaded.
ResolveCallback = Callable[[Database, str, DataFrame], tuple[Database, DataFrame]]


@dataclass(frozen=True)
class LoadResult:
    """The database after a load, and every input row with its violated `rule` (null if accepted)."""

    db: Database
    judged: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.judged.filter("rule IS NULL").drop("rule")

    @property
    def rejected(self) -> DataFrame:
        return self.judged.filter("rule IS NOT NULL")


def add_users(db: Database, calls: DataFrame) -> LoadResult:
    """Add unsubscribed users. Reject emails already stored or used by an earlier valid call."""
    return _load_table(db, "users", calls)


def add_directors(db: Database, calls: DataFrame) -> LoadResult:
    """Add directors. Names need not be unique, so a duplicate call inserts another row."""
    return _load_table(db, "director", calls)


def add_actors(db: Database, calls: DataFrame) -> LoadResult:
    """Add actors, under the same rules as directors."""
    return _load_table(db, "actor", calls)


def add_producers(db: Database, calls: DataFrame) -> LoadResult:
    """Add producers. The country is optional."""
    return _load_table(db, "producer", calls)


def add_movies(db: Database, calls: DataFrame) -> LoadResult:
    """Add movies whose director and producer exist in `db`, with totals initialized to zero."""
    return _load_table(db, "movie", calls)


def add_cast(db: Database, calls: DataFrame) -> LoadResult:
    """Add a credit per listed actor. An invalid element or a null list rejects the whole call."""
    return _load_table(db, "movie_actor", calls)


def add_watches(
    db: Database, calls: DataFrame, as_of: date | None = None
) -> LoadResult:
    """Add each call's watches up to the first invalid one, then log them and refresh the counts.

    An unparseable date anywhere in a call rejects the whole call.
    """
    return _load_table(db, "user_movie", calls, as_of)


def add_ratings(
    db: Database, calls: DataFrame, as_of: date | None = None
) -> LoadResult:
    """Add each call's ratings up to the first invalid one, then log them and refresh the means."""
    return _load_table(db, "movie_rate", calls, as_of)


def reject_faulty(
    db: Database, table: str, judged: DataFrame
) -> tuple[Database, DataFrame]:
    """Append invalid rows to `rejected_<table>`. This is the default `ResolveCallback`."""
    return db.append(REJECTED_PREFIX + table, judged.filter("rule IS NOT NULL")), judged


def load_dataset(
    db: Database,
    feeds: Mapping[str, DataFrame],
    as_of: date | None = None,
    settle: ResolveCallback = reject_faulty,
) -> Database:
    """Apply the insert calls in `feeds`, keyed by feed name. Patches and renames are ignored.

    Parent tables load first, so a call may reference a row added by a later call in the same load.
    """
    for stage_tables in LOAD_STAGES:
        calls = {
            t: feeds[INSERT_CALLS[t].feed]
            for t in stage_tables
            if INSERT_CALLS[t].feed in feeds
        }
        db, _ = _load_stage(db, calls, as_of, settle)
    return db


def retry_rejects(db: Database, as_of: date | None = None) -> Database:
    """Revalidate rejected movies, credits, watches and ratings, and load those that now pass.

    A row with a late-arriving parent ends up as if both had been loaded together: a movie keeps its
    originally assigned id, and positions skipped after an invalid watch or rating are retried too.
    """
    for stage_tables in LOAD_STAGES[1:]:
        db = _retry_stage(
            db,
            [table for table in stage_tables if REJECTED_PREFIX + table in db],
            as_of,
        )
    return db


def rejection_summary(db: Database) -> DataFrame:
    """Count rejected `rows` and distinct `calls` by table and rule, with the first `seq` of each."""
    rejected_dfs = [
        db[name].selectExpr(
            f"'{name.removeprefix(REJECTED_PREFIX)}' AS table_name", "rule", "seq"
        )
        for name in db.tables
        if name.startswith(REJECTED_PREFIX)
    ]
    empty_df = db.spark.range(0).selectExpr(
        "'' AS table_name", "'' AS rule", "id AS seq"
    )
    return (
        union_all([empty_df, *rejected_dfs])
        .groupBy("table_name", "rule")
        .agg(
            F.expr("count(1) AS rows"),
            F.expr("count(DISTINCT seq) AS calls"),
            F.expr("min(seq) AS first_seq"),
        )
    )


def backfill_export(db: Database, as_of: date | None = None) -> Database:
    """Backfill an export with movie totals and a log row for every stored watch and rating."""
    log = build_activity_log(db["user_movie"], db["movie_rate"], as_of)
    return store_totals(db, *MOVIE_AGGREGATE_COLUMNS).put(user_log=log)


def validate_calls(db: Database, table: str, calls: DataFrame) -> DataFrame:
    """Return the candidate rows for `table`, each with its `rule`. Runs no actions or writes.

    For list elements, only the ids are joined to the parent tables. The few violations are joined
    back to the calls, which are exploded last, so the exploded rows are never shuffled.
    """
    calls = parse_insert_calls(calls, table)
    if table not in LIST_ARGUMENTS:
        df = _with_row_rule(flag_orphans(calls, db, table, calls.columns), table)
        return _enforce_unique_email(df, db["users"]) if table == "users" else df
    violations = _first_violations_from_calls(db, table, calls)
    df = _with_call_rule(
        explode_list_arguments(calls.join(violations, "seq", "left"), table), table
    )
    return (
        df.unionByName(_reject_null_cast_lists(calls)) if table == "movie_actor" else df
    )


def revalidate_rejects(db: Database, table: str, rejects: DataFrame) -> DataFrame:
    """Revalidate rejects in isolation, as they hold all of a call's rows from its first violation on."""
    df = rejects.withColumn("bad_date", F.expr("rule = 'bad_date'"))
    flagged = flag_orphans(df, db, table, df.columns)
    if table not in LIST_ARGUMENTS:
        return _with_row_rule(flagged, table)
    return _with_call_rule(
        df.join(_first_violations(flagged, table), "seq", "left"), table
    )


def accepted_rows(db: Database, table: str, calls: DataFrame) -> DataFrame:
    """Return the rows that a load of `calls` into `table` would accept."""
    return LoadResult(db, validate_calls(db, table, calls)).accepted


def _first_violation_sql(df: DataFrame, table: str) -> str:
    """Build SQL for a row's first violated rule, checking row-level rules before the `orphan` flag."""
    when_clauses = " ".join(
        f"WHEN {violation_condition(r, table, df.columns)} THEN '{r}'"
        for r in ROW_RULES
    )
    return f"CASE {when_clauses} WHEN orphan THEN 'reference' END"


def _with_row_rule(df: DataFrame, table: str) -> DataFrame:
    rule = F.expr(f"if(bad_date, 'bad_date', {_first_violation_sql(df, table)})")
    return df.withColumn("rule", rule).drop("bad_date", "orphan")


def _first_violations(df: DataFrame, table: str) -> DataFrame:
    """Return each invalid call's `seq`, with the `pos` and `rule` of its first violation as `fault`."""
    violations = df.selectExpr(
        "seq", "pos", f"{_first_violation_sql(df, table)} AS rule"
    ).dropna(subset="rule")
    return violations.groupBy("seq").agg(F.expr("min(struct(pos, rule)) AS fault"))


def _first_violations_from_calls(
    db: Database, table: str, calls: DataFrame
) -> DataFrame:
    """Like `_first_violations`, but check each violation type separately to avoid shuffling lists."""
    df = explode_list_arguments(calls, table).selectExpr("*", "false AS orphan")
    row_violations = df.selectExpr(
        "seq", "pos", f"{_first_violation_sql(df, table)} AS rule"
    ).dropna(subset="rule")
    element_column, *_ = LIST_ARGUMENTS[table].values()
    # The call-level foreign key is checked once per call. A missing parent fails the first position.
    references = (
        calls.selectExpr("*", "1 AS pos"),
        df.select("seq", "pos", element_column),
    )
    orphans = (
        check_references(ref, db, table).select(row_violations.columns)
        for ref in references
    )
    first_violation = F.expr(
        "min(struct(pos, rule = 'reference' AS comes_last, rule)) AS fault"
    )
    return union_all([row_violations, *orphans]).groupBy("seq").agg(first_violation)


def _with_call_rule(df: DataFrame, table: str) -> DataFrame:
    """Set `rule` from a call's `fault`: reject a whole cast list, or other lists from that position on."""
    positional_rule = """
        CASE WHEN bad_date THEN 'bad_date'
             WHEN pos = fault.pos THEN fault.rule
             WHEN pos > fault.pos THEN 'skipped'
        END"""
    rule = "fault.rule" if table == "movie_actor" else positional_rule
    return df.withColumn("rule", F.expr(rule)).drop("bad_date", "fault")


def _enforce_unique_email(df: DataFrame, users: DataFrame) -> DataFrame:
    """Flag duplicate emails. Calls already rejected by another rule do not cause conflicts."""
    conflicts = find_unique_conflicts(df.filter("rule IS NULL"), "email", users)
    is_duplicate = "stored_id IS NOT NULL OR winner_seq < seq"
    return (
        lookup_join(df, conflicts, "email", "left")
        .withColumn(
            "rule", F.expr(f"coalesce(rule, if({is_duplicate}, 'unique', NULL))")
        )
        .select(df.columns)
    )


def _reject_null_cast_lists(calls: DataFrame) -> DataFrame:
    return calls.filter("actor_ids IS NULL").selectExpr(
        "seq",
        "called_at",
        "movie_id",
        "0 AS pos",
        "bigint(NULL) AS actor_id",
        "'not_null' AS rule",
    )


def _load_table(
    db: Database, table: str, calls: DataFrame, as_of: date | None = None
) -> LoadResult:
    db, validated = _load_stage(db, {table: calls}, as_of, reject_faulty)
    return LoadResult(db, validated[table])


def _load_stage(
    db: Database,
    calls: Mapping[str, DataFrame],
    as_of: date | None,
    settle: ResolveCallback,
) -> tuple[Database, dict[str, DataFrame]]:
    """Validate the calls for independent tables concurrently, then store the accepted rows."""

    def validate_and_stage(table: str) -> tuple[DataFrame, int | None]:
        df = validate_calls(db, table, calls[table])
        if table in KEYED_TABLES:
            return assign_ids(db, table, df)
        return stage(df, options=COMPACT), None

    results = dict(zip(calls, map_together(db.spark, validate_and_stage, calls)))
    validated = {
        table: apply_defaults(df, table, as_of) for table, (df, _) in results.items()
    }
    for table, (_, last_id) in results.items():
        db, validated[table] = settle(db, table, validated[table])
        if last_id is not None:
            db = reserve_ids(db, table, last_id)
    return _store_accepted(db, validated, as_of), validated


def _retry_stage(db: Database, tables: list[str], as_of: date | None) -> Database:
    def revalidate_and_stage(table: str) -> DataFrame:
        return stage(revalidate_rejects(db, table, db[REJECTED_PREFIX + table]))

    validated = dict(zip(tables, map_together(db.spark, revalidate_and_stage, tables)))
    rejects = {
        REJECTED_PREFIX + table: df.filter("rule IS NOT NULL")
        for table, df in validated.items()
    }
    return _store_accepted(db.put(**rejects), validated, as_of)


def _store_accepted(
    db: Database, judged: Mapping[str, DataFrame], as_of: date | None
) -> Database:
    """Append each table's valid rows, and update the movie totals and the activity log."""
    accepted = {table: df.filter("rule IS NULL") for table, df in judged.items()}
    if "movie" in accepted:
        accepted["movie"] = backfill_movie_totals(db, accepted["movie"])
    watches = accepted.get("user_movie")
    ratings = accepted.get("movie_rate")
    db = refresh_totals(db, watches, ratings)
    if watches is not None:
        db = db.append("user_log", log_watches(watches, as_of))
    if ratings is not None:
        db = db.append("user_log", log_ratings(ratings, as_of))
    for table, df in accepted.items():
        db = db.append(table, df.select(get_column_names(table)))
    return db
