"""Default values, id generation and constraint checks for the nine tables.

Each `check_*` function takes an incoming batch or a full stored table. It returns the offending
rows unchanged, once per violation, with `column_name`, `rule` and any rule-specific details.
Only columns present in `rows` are checked, so a batch can be validated before ids are assigned.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchstats.database import Database
from watchstats.functions.dates import load_day
from watchstats.plans.concurrency import map_together
from watchstats.plans.joins import lookup_join, union_all
from watchstats.plans.ordering import number_rows
from watchstats.plans.staging import stage
from watchstats.schema import LOAD_DATE_DEFAULT, TABLES, Field, get_column_names

# Row-level constraints, in the order in which a load reports their violations.
ROW_RULES = ("length", "not_null", "domain")


def apply_defaults(rows: DataFrame, table: str, as_of: date | None = None) -> DataFrame:
    """Add any table columns missing from `rows` with their defaults, preserving explicit nulls.

    Columns outside the table schema come first, followed by the table's in declared order.
    """

    def resolve_column(field: Field) -> Column | str:
        if field.name in rows.columns:
            return field.name
        default = (
            load_day(as_of)
            if field.default is LOAD_DATE_DEFAULT
            else F.lit(field.default)
        )
        return default.cast(field.type).alias(field.name)

    extra_columns = [
        name for name in rows.columns if name not in get_column_names(table)
    ]
    return rows.select(*extra_columns, *map(resolve_column, TABLES[table]))


def assign_ids(db: Database, table: str, rows: DataFrame) -> tuple[DataFrame, int]:
    """Assign consecutive ids to `rows` in `seq` order, starting after the last id of `table`.

    Calls reference new rows by these ids, so every row gets one, valid or not: a rejected row
    leaves a gap instead of shifting the rest. Returns the rows and the last id used. Pass that id
    to `reserve_ids`, or the next batch would reuse the ids of rows rejected at the end of this one.
    """
    return number_rows(rows, "seq", "id", after=get_last_id(db, table))


def get_last_id(db: Database, table: str) -> int:
    """Return the highest id allocated for `table`, or 0 if there is none."""
    last_id = db.marks.get(_last_id_key(table))
    return (
        db[table].selectExpr("coalesce(max(id), 0)").first()[0]
        if last_id is None
        else last_id
    )


def reserve_ids(db: Database, table: str, last_id: int) -> Database:
    """Reserve all ids of `table` through `last_id` so they are never reused."""
    return db.mark(_last_id_key(table), last_id)


def persist_last_ids(db: Database, *tables: str) -> Database:
    """Record each table's last id as a high-water mark that no longer depends on its rows."""
    for table, last_id in zip(
        tables, map_together(db.spark, lambda name: get_last_id(db, name), tables)
    ):
        db = reserve_ids(db, table, last_id)
    return db


def check_not_null(rows: DataFrame, table: str) -> DataFrame:
    """Return rows with a null in a required column. Empty strings do not count as null."""
    return _find_rule_violations(rows, table, "not_null")


def check_length(rows: DataFrame, table: str) -> DataFrame:
    """Return rows exceeding a length limit, with `text_length` and `max_length` in code points."""
    return _find_rule_violations(
        rows, table, "length", text_length="length({name})", max_length="{max_length}"
    )


def check_domain(rows: DataFrame, table: str) -> DataFrame:
    """Return rows with a value outside its allowed range or list, as `bad_value`. Nulls pass."""
    return _find_rule_violations(rows, table, "domain", bad_value="{name}")


def check_references(rows: DataFrame, db: Database, table: str) -> DataFrame:
    """Return rows with a foreign key that has no parent in `db`, as `missing_id`. Nulls pass."""
    violations = [
        rows.limit(0).selectExpr("*", "'' AS column_name", "bigint(NULL) AS missing_id")
    ]
    for field in _foreign_key_fields(table, rows.columns):
        non_null_rows = rows.filter(f"{field.name} IS NOT NULL")
        orphans = lookup_join(
            non_null_rows, db.keyed(field.parent, field.name), field.name, "left_anti"
        )
        violations.append(
            orphans.selectExpr(
                "*", f"'{field.name}' AS column_name", f"{field.name} AS missing_id"
            )
        )
    return union_all(violations).selectExpr("*", "'reference' AS rule")


def check_unique(
    rows: DataFrame,
    column: str,
    stored: DataFrame | None = None,
    order: str | None = "seq",
) -> DataFrame:
    """Return rows that violate uniqueness on `column`, identifying the row each conflicts with.

    Values are compared exactly. A row in `stored` takes precedence (`stored_id`), then the first
    row by `order` (`winner_<order>`). Omit `stored` to audit a table against itself. If no column
    uniquely identifies its rows, pass `order=None` to report all but one row per value.
    """
    if order is None:
        numbered = stage(
            rows.selectExpr("*", "monotonically_increasing_id() AS row_number")
        )
        return check_unique(numbered, column, stored, "row_number").drop(
            "row_number", "winner_row_number"
        )
    candidates = rows.filter(f"{column} IS NOT NULL")
    duplicates = lookup_join(
        candidates, find_unique_conflicts(candidates, column, stored, order), column
    ).filter(f"NOT {order} <=> winner_{order}")
    return duplicates.selectExpr("*", f"'{column}' AS column_name", "'unique' AS rule")


def find_unique_conflicts(
    candidates: DataFrame, column: str, stored: DataFrame | None, order: str = "seq"
) -> DataFrame:
    """Return one row per conflicting value, with `stored_id` if stored, else `winner_<order>`."""
    value_stats = candidates.groupBy(column).agg(
        F.min(order).alias("_first"), F.count("*").alias("_claims")
    )
    if stored is None:
        with_stored_id = value_stats.selectExpr("*", "bigint(NULL) AS stored_id")
    else:
        stored_matches = lookup_join(
            stored, value_stats.select(column), column, "left_semi"
        )
        with_stored_id = value_stats.join(
            stored_matches.groupBy(column).agg(F.min("id").alias("stored_id")),
            column,
            "left",
        )
    return with_stored_id.filter("_claims > 1 OR stored_id IS NOT NULL").selectExpr(
        column, "stored_id", f"if(stored_id IS NULL, _first, NULL) AS winner_{order}"
    )


def violation_condition(rule: str, table: str, columns: Sequence[str]) -> str:
    """Return the SQL predicate for violating `rule` (one of `ROW_RULES`) in any of `columns`."""
    return (
        " OR ".join(_violation_conditions_by_field(rule, table, columns).values())
        or "false"
    )


def flag_orphans(
    rows: DataFrame, db: Database, table: str, columns: Sequence[str]
) -> DataFrame:
    """Set `orphan` on rows where any foreign key in `columns` matches no stored parent."""
    if "orphan" not in rows.columns:
        rows = rows.selectExpr("*", "false AS orphan")
    for field in _foreign_key_fields(table, columns):
        parents = db.keyed(field.parent, field.name, "true AS _known")
        joined = lookup_join(rows, parents, field.name, "left")
        rows = joined.withColumn("orphan", F.expr("orphan OR _known IS NULL")).drop(
            "_known"
        )
    return rows


def _last_id_key(table: str) -> str:
    return f"last_id.{table}"


def _foreign_key_fields(table: str, columns: Sequence[str]) -> list[Field]:
    return [field for field in TABLES[table] if field.parent and field.name in columns]


def _violation_conditions_by_field(
    rule: str, table: str, columns: Sequence[str]
) -> dict[Field, str]:
    fields = [field for field in TABLES[table] if field.name in columns]
    return {
        "length": {
            f: f"length({f.name}) > {f.max_length}" for f in fields if f.max_length
        },
        "not_null": {f: f"{f.name} IS NULL" for f in fields if f.required},
        "domain": {f: f"NOT ({f.domain})" for f in fields if f.domain},
    }[rule]


def _find_rule_violations(
    rows: DataFrame, table: str, rule: str, **details: str
) -> DataFrame:
    """Check all columns for `rule` in one scan. `details` are SQL templates over `Field` attributes."""
    conditions = _violation_conditions_by_field(rule, table, rows.columns)
    if not conditions:
        null_columns = [f"int(NULL) AS {name}" for name in details]
        return rows.limit(0).selectExpr(
            "*", "'' AS column_name", *null_columns, f"'{rule}' AS rule"
        )

    def build_violation_expr(field: Field, condition: str) -> str:
        detail_exprs = "".join(
            f", {sql.format(**vars(field))} AS {key}" for key, sql in details.items()
        )
        return f"if({condition}, struct('{field.name}' AS column_name{detail_exprs}), NULL)"

    violation_exprs = ", ".join(
        build_violation_expr(field, condition)
        for field, condition in conditions.items()
    )
    return rows.filter(" OR ".join(conditions.values())).selectExpr(
        "*", f"inline(array_compact(array({violation_exprs})))", f"'{rule}' AS rule"
    )
