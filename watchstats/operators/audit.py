"""Profile stored tables and audit the constraints that their file format cannot enforce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstats.database import Database
from watchstats.operators.integrity import check_domain, check_references, check_unique
from watchstats.operators.totals import movies_with
from watchstats.plans.joins import union_all
from watchstats.schema import EXPORTED_TABLES, MOVIE_AGGREGATE_COLUMNS, TABLES


def profile_columns(db: Database, tables: Sequence[str] = EXPORTED_TABLES) -> DataFrame:
    """Return each column's type, row and null counts and max string length, in one scan per table."""

    def profile_table(table: str) -> DataFrame:
        column_stats_sql = ", ".join(
            f"""struct(
                '{name}' AS column_name,
                '{dtype}' AS data_type,
                count(1) AS row_count,
                count(1) - count({name}) AS null_count,
                {f"max(length({name}))" if dtype == "string" else "int(NULL)"} AS max_length)"""
            for name, dtype in db[table].dtypes
        )
        summary = db[table].selectExpr(f"array({column_stats_sql}) AS columns")
        return summary.selectExpr(f"'{table}' AS table_name", "inline(columns)")

    return union_all(map(profile_table, tables))


def find_violations(db: Database, tables: Sequence[str] = EXPORTED_TABLES) -> DataFrame:
    """Return rows that violate a foreign key, domain or unique constraint, serialized as JSON."""
    violations = []
    for table in tables:
        df, rules = db[table], _get_audit_rules(table)
        rule_types = {rule for _, rule in rules}
        checks = [
            check_unique(df, name, order="id")
            for name, rule in rules
            if rule == "unique"
        ]
        if "domain" in rule_types:
            checks.append(check_domain(df, table))
        if "reference" in rule_types:
            checks.append(check_references(df, db, table))
        row_json_sql = f"to_json(struct({', '.join(df.columns)})) AS row"
        violations += [
            check.selectExpr(
                f"'{table}' AS table_name", "column_name", "rule", row_json_sql
            )
            for check in checks
        ]
    return union_all(violations)


def audit_verdicts(
    db: Database, violations: DataFrame, tables: Sequence[str] = EXPORTED_TABLES
) -> DataFrame:
    """Count the values `checked` and the `violations` for each rule, including rules that pass."""
    counts = [
        violations.selectExpr("table_name", "column_name", "rule", "1L AS violations")
    ]
    for table in filter(_get_audit_rules, tables):
        rules_sql = ", ".join(
            f"struct('{name}' AS column_name, '{rule}' AS rule, count({name}) AS checked)"
            for name, rule in _get_audit_rules(table)
        )
        summary = db[table].selectExpr(f"array({rules_sql}) AS rules")
        counts.append(summary.selectExpr(f"'{table}' AS table_name", "inline(rules)"))
    return (
        union_all(counts, fill=True)
        .groupBy("table_name", "column_name", "rule")
        .agg(
            F.max("checked").alias("checked"), F.count("violations").alias("violations")
        )
    )


def stale_totals(db: Database) -> DataFrame:
    """Return movies with a stale `attendee` or `rate`, with the stored and recomputed values."""
    stored = db["movie"].selectExpr(
        "id", "attendee AS stored_attendee", "rate AS stored_rate"
    )
    audit_db = Database(db.spark).put(
        movie=stored, **{t: db[t] for t in ("user_movie", "movie_rate")}
    )
    recomputed = movies_with(audit_db, *MOVIE_AGGREGATE_COLUMNS)
    return recomputed.filter(
        "NOT (stored_attendee <=> attendee AND stored_rate <=> rate)"
    )


def _get_audit_rules(table: str) -> list[tuple[str, str]]:
    fields = TABLES[table]
    return [
        *((field.name, "reference") for field in fields if field.parent),
        *((field.name, "domain") for field in fields if field.domain),
        *(
            (field.name, "unique")
            for field in fields
            if field.unique and field.name != "id"
        ),
    ]
