"""Data quality jobs that profile and audit stored tables and validate incoming calls."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from watchstats.database import Database
from watchstats.jobs import resolve_output_folder
from watchstats.operators import audit, integrity, look_alikes
from watchstats.operators.calls import extract_insert_rows
from watchstats.plans.concurrency import map_together
from watchstats.plans.joins import union_all
from watchstats.schema import FEEDS, INSERT_CALLS, KEYED_TABLES, TABLES
from watchstats.sources.store import commit, open_database
from watchstats.sources.tables import read_calls, read_feeds


def profile_tables(spark: SparkSession, source: str) -> DataFrame:
    """Validate every stored file against its declared schema, and profile every column."""
    return audit.profile_columns(open_database(spark, source, verify=True))


def audit_stored_tables(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write stored rows that violate a rule to `violations`, and return one result per rule."""
    db = open_database(spark, source, verify=True)
    audit_db = Database(spark).put(violations=audit.find_violations(db))
    return audit.audit_verdicts(
        db, commit(audit_db, resolve_output_folder(spark, output))["violations"]
    )


def assign_ids(spark: SparkSession, source: str, calls: str | None = None) -> DataFrame:
    """Return the id to be assigned to each incoming user, director, actor, producer or movie."""
    db = open_database(spark, source)
    return _check_incoming_rows(
        spark,
        calls or source,
        KEYED_TABLES,
        lambda df, table: integrity.assign_ids(db, table, df.select("seq"))[0],
        ["seq", "id"],
    )


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Find nulls in required columns of the incoming rows."""
    columns = ["seq", "pos", "column_name"]
    return _check_incoming_rows(
        spark, source, INSERT_CALLS, integrity.check_not_null, columns
    )


def check_length(spark: SparkSession, source: str) -> DataFrame:
    """Find incoming strings that exceed their column's maximum length."""
    columns = ["seq", "column_name", "text_length", "max_length"]
    return _check_incoming_rows(
        spark,
        source,
        _get_tables_with_rule("max_length"),
        integrity.check_length,
        columns,
    )


def check_domain(spark: SparkSession, source: str) -> DataFrame:
    """Find incoming ages, durations, minutes watched and scores that are out of range."""
    columns = ["seq", "pos", "column_name", "bad_value"]
    return _check_incoming_rows(
        spark, source, _get_tables_with_rule("domain"), integrity.check_domain, columns
    )


def check_references(
    spark: SparkSession, source: str, calls: str | None = None
) -> DataFrame:
    """Find incoming foreign keys with no matching row in the stored parent table."""
    db = open_database(spark, source)
    return _check_incoming_rows(
        spark,
        calls or source,
        _get_tables_with_rule("parent"),
        lambda df, table: integrity.check_references(df, db, table),
        ["seq", "pos", "column_name", "missing_id"],
    )


def check_unique(
    spark: SparkSession, source: str, calls: str | None = None
) -> DataFrame:
    """Find otherwise valid sign-ups with a duplicate email, and the conflicting user or call."""
    signups_df = extract_insert_rows(
        read_calls(spark, calls or source, "user_calls"), "users"
    )
    is_invalid = " OR ".join(
        integrity.violation_condition(r, "users", signups_df.columns)
        for r in integrity.ROW_RULES
    )
    valid_df = signups_df.filter(f"({is_invalid}) IS NOT TRUE")
    duplicates_df = integrity.check_unique(
        valid_df, "email", open_database(spark, source)["users"]
    )
    return duplicates_df.select("seq", "email", "stored_id", "winner_seq")


def repeated_calls(spark: SparkSession, source: str) -> DataFrame:
    """Find calls that duplicate an earlier call's arguments and would be loaded again."""
    return look_alikes.find_duplicate_calls(read_feeds(spark, source, *FEEDS))


def spelling_variants(spark: SparkSession, source: str) -> DataFrame:
    """Find stored genres, countries and emails that are variants of a more common spelling."""
    return look_alikes.find_spelling_variants(open_database(spark, source))


def _get_tables_with_rule(attribute: str) -> list[str]:
    return [
        t for t in INSERT_CALLS if any(getattr(field, attribute) for field in TABLES[t])
    ]


def _check_incoming_rows(
    spark: SparkSession,
    calls: str,
    tables: Iterable[str],
    examine: Callable[[DataFrame, str], DataFrame],
    columns: list[str],
) -> DataFrame:
    """Run `examine` on each table's incoming rows and union the results, tagged by `table_name`."""
    feeds = read_feeds(spark, calls, *{INSERT_CALLS[table].feed for table in tables})

    def check_table(table: str) -> DataFrame:
        incoming_df = extract_insert_rows(feeds[INSERT_CALLS[table].feed], table)
        return examine(incoming_df, table).selectExpr(
            f"'{table}' AS table_name", *columns
        )

    return union_all(map_together(spark, check_table, tables))
