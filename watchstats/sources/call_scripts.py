"""Read call feeds from SQL scripts, the format used by database seed data and dumps.

    CALL add_producer('D''Or', NULL);
    CALL user_seen_movies(7, ARRAY[3], ARRAY[95], ARRAY[TO_DATE('2024-02-01', 'YYYY-MM-DD')]);

The scripts are parsed with column expressions and are never executed.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import and_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchstats.plans.ordering import number_rows
from watchstats.plans.staging import stage
from watchstats.schema import FEEDS, INSERT_CALLS, get_column_names
from watchstats.sources.statements import CHUNK_LINES, read_statements

# The service's stored procedures. Each takes the arguments of its `InsertCall`, in order.
PROCEDURES = {
    "add_user": INSERT_CALLS["users"],
    "add_director": INSERT_CALLS["director"],
    "add_actor": INSERT_CALLS["actor"],
    "add_producer": INSERT_CALLS["producer"],
    "add_movie": INSERT_CALLS["movie"],
    "add_actors_to_movie": INSERT_CALLS["movie_actor"],
    "user_seen_movies": INSERT_CALLS["user_movie"],
    "user_rate_movies": INSERT_CALLS["movie_rate"],
}
ARGUMENT_TYPES = {
    field.name: field.type
    for call in PROCEDURES.values()
    for field in FEEDS[call.feed]
    if field.name in call.arguments
}

_STRING_LITERAL = r"(?:'[^']*+')++"
# Comments and casts do not affect the parsed value, and dates are kept as strings.
_IGNORED = rf"(?s)({_STRING_LITERAL})|--[^\n]*+|/\*.*?\*/|::\s*+\w++(?:\[\])?"
_DATE = rf"(?i)({_STRING_LITERAL})|\bTO_DATE\s*\(\s*({_STRING_LITERAL}|NULL)\s*,\s*'Y{{3,4}}-MM-DD'\s*\)"
_SCALAR = rf"{_STRING_LITERAL}|[-+]?\w++"
_LIST = r"\s*+(?:(?:{0})\s*+(?:,\s*+(?:{0})\s*+)*+)?".format
_VALUE = rf"(?i:ARRAY)\s*+\[{_LIST(_SCALAR)}\]|{_SCALAR}"
_CALL = rf"(?i)\A\s*+CALL\s++(\w++)\s*+\({_LIST(_VALUE)}\)\s*+;?\z"


def read_call_scripts(
    spark: SparkSession, path: str, called_at: datetime, chunk_lines: int = CHUNK_LINES
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return the four feeds by name, with `seq` in script order, and the quarantined statements.

    Comments and blank lines are ignored. Invalid statements are quarantined whole, as `file`, `text`
    and `reason`. The reason is `syntax`, `procedure` (unknown procedure) or `arguments` (wrong count
    or type). Argument values are not validated here, and dates remain strings.
    """
    parsed = stage(_parse_statements(read_statements(spark, path, chunk_lines)))
    calls, _ = number_rows(parsed.filter("reason IS NULL").drop("text"), "place", "seq")
    kind = _select_by_procedure(
        {name: F.lit(call.kind) for name, call in PROCEDURES.items()}
    )
    calls = calls.withColumns({"called_at": F.lit(called_at), "kind": kind})

    def select_feed(name: str) -> DataFrame:
        procedures = [
            procedure for procedure, call in PROCEDURES.items() if call.feed == name
        ]
        return calls.filter(F.col("procedure").isin(procedures)).select(
            get_column_names(name)
        )

    quarantine_df = parsed.filter("reason IS NOT NULL").select(
        "place.file", "text", "reason"
    )
    return {name: select_feed(name) for name in FEEDS}, quarantine_df


def _parse_statements(statements: DataFrame) -> DataFrame:
    """Return `place`, `procedure` and typed argument columns, with `reason` and `text` on failure."""
    normalized_text = F.regexp_replace(
        F.regexp_replace("text", _IGNORED, "$1 "), _DATE, "$1$2 "
    )
    procedure = F.translate(
        F.regexp_extract("bare", _CALL, 1), ascii_uppercase, ascii_lowercase
    )
    # The CALL keyword and the procedure name also match as values, hence the offset of two.
    values = F.regexp_extract_all("bare", F.lit(_VALUE), 0)
    arity = _select_by_procedure(
        {name: F.lit(2 + len(call.arguments)) for name, call in PROCEDURES.items()}
    )
    has_valid_types = reduce(
        and_,
        (
            _matches_type(F.col(name), data_type)
            for name, data_type in ARGUMENT_TYPES.items()
        ),
    )
    reason = (
        F.when(F.col("procedure") == "", "syntax")
        .when(arity.isNull(), "procedure")
        .when((F.size("values") != arity) | ~has_valid_types, "arguments")
    )
    rejected_text = F.when(
        F.col("reason").isNotNull(), F.btrim("text", F.lit(" \t\r\n"))
    )
    return (
        statements.withColumn("bare", normalized_text)
        .filter(F.col("bare").rlike(r"[^\s;]"))
        .withColumns({"procedure": procedure, "values": values})
        .withColumns({name: _get_argument_literal(name) for name in ARGUMENT_TYPES})
        .withColumn("reason", reason)
        .withColumns(
            {
                name: _parse_literal(F.col(name), data_type)
                for name, data_type in ARGUMENT_TYPES.items()
            }
        )
        .select(
            "place", "procedure", *ARGUMENT_TYPES, "reason", rejected_text.alias("text")
        )
    )


def _select_by_procedure(values: dict[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col("procedure") == name, v) for name, v in values.items())
    )


def _get_argument_literal(argument: str) -> Column:
    """Return an argument's raw SQL literal, or null if the procedure has no such argument."""
    signatures = {
        name: call.arguments
        for name, call in PROCEDURES.items()
        if argument in call.arguments
    }
    return _select_by_procedure(
        {
            name: F.get("values", 2 + args.index(argument))
            for name, args in signatures.items()
        }
    )


def _parse_literal(literal: Column, data_type: str) -> Column:
    """Parse a SQL literal as `data_type`, returning null on a type mismatch."""
    if data_type.startswith("array"):
        return F.transform(
            _extract_array_elements(literal),
            lambda element: _parse_literal(element, data_type[6:-1]),
        )
    if data_type == "string":
        unquoted = literal.substr(F.lit(2), F.length(literal) - 2)
        return F.when(
            literal.startswith("'"), F.replace(unquoted, F.lit("''"), F.lit("'"))
        )
    if data_type == "boolean":
        literal = F.when(literal.rlike("(?i)^(true|false)$"), literal)
    return literal.try_cast(data_type)


def _matches_type(literal: Column, data_type: str) -> Column:
    if data_type.startswith("array"):
        is_valid = F.forall(
            _extract_array_elements(literal),
            lambda element: _matches_type(element, data_type[6:-1]),
        )
    else:
        is_valid = _parse_literal(literal, data_type).isNotNull()
    return literal.isNull() | is_valid.eqNullSafe(True) | literal.rlike("(?i)^NULL$")


def _extract_array_elements(literal: Column) -> Column:
    array_text = F.when(literal.endswith("]"), F.substr(literal, F.instr(literal, "[")))
    return F.regexp_extract_all(array_text, F.lit(_SCALAR), 0)
