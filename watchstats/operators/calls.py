"""Parse raw insert calls into candidate rows, without validating them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstats.functions.dates import parse_day
from watchstats.schema import INSERT_CALLS

# Maps each list argument to its target column, by table. The first list sets the row count.
LIST_ARGUMENTS = {
    "movie_actor": {"actor_ids": "actor_id"},
    "user_movie": {
        "movie_ids": "movie_id",
        "seen_mins": "seen_min",
        "watch_dates": "watch_date",
    },
    "movie_rate": {"movie_ids": "movie_id", "rates": "rate"},
}


def parse_insert_calls(calls: DataFrame, table: str) -> DataFrame:
    """Return the insert calls for `table` with `seq`, `called_at`, their arguments and `bad_date`.

    `calls` is either a full feed or calls of one kind with no `kind` column; `called_at` is
    optional. An unparseable date becomes null and sets `bad_date`, at any position in a list.
    """
    call_spec = INSERT_CALLS[table]
    if call_spec.kind and "kind" in calls.columns:
        calls = calls.filter(f"kind = '{call_spec.kind}'")
    called_at = (
        "called_at" if "called_at" in calls.columns else "timestamp(NULL) AS called_at"
    )
    calls = calls.selectExpr(
        "seq", called_at, *call_spec.arguments, "false AS bad_date"
    )
    if table == "movie":
        parsed = calls.withColumn("_parsed", parse_day(F.expr("string(release_date)")))
        return _apply_parsed_argument(
            parsed, "release_date", "release_date IS NOT NULL AND _parsed IS NULL"
        )
    if table == "user_movie":
        date_strings = F.expr("CAST(watch_dates AS array<string>)")
        parsed = calls.withColumn("_parsed", F.transform(date_strings, parse_day))
        parse_failed = "array_size(array_compact(_parsed)) < array_size(array_compact(watch_dates))"
        return _apply_parsed_argument(
            parsed, "watch_dates", f"coalesce({parse_failed}, false)"
        )
    return calls


def explode_list_arguments(calls: DataFrame, table: str) -> DataFrame:
    """Explode each call's first list into rows with a 1-based `pos` (0 for calls without lists).

    Other lists are aligned by position: missing elements become null and extra ones are ignored.
    """
    list_arguments = LIST_ARGUMENTS.get(table)
    if not list_arguments:
        return calls.selectExpr("*", "0 AS pos")
    (first_list, element_column), *other_lists = list_arguments.items()
    scalar_columns = [name for name in calls.columns if name not in list_arguments]
    return calls.selectExpr(
        "*", f"posexplode({first_list}) AS (_index, {element_column})"
    ).selectExpr(
        *scalar_columns,
        "_index + 1 AS pos",
        element_column,
        *(f"get({argument}, _index) AS {column}" for argument, column in other_lists),
    )


def extract_insert_rows(calls: DataFrame, table: str) -> DataFrame:
    """Return all candidate rows to insert into `table`, each with its `seq` and `pos`."""
    return explode_list_arguments(parse_insert_calls(calls, table), table)


def _apply_parsed_argument(
    calls: DataFrame, argument: str, bad_date_condition: str
) -> DataFrame:
    flagged = calls.withColumn("bad_date", F.expr(bad_date_condition))
    return flagged.withColumn(argument, F.col("_parsed")).drop("_parsed")
