"""Read and write call feeds as JSON Lines, the format that clients submit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchstats.plans.staging import stage
from watchstats.schema import FEEDS, Field, get_column_names, to_ddl

# Name of the table or folder that holds malformed input.
QUARANTINE = "quarantine"

# Spark writes millisecond precision by default, which would truncate call timestamps.
_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}
_READ_OPTIONS = {
    "columnNameOfCorruptRecord": "_unreadable",
    "allowSingleQuotes": "false",
    "timeZone": "UTC",
}

# Spark's JSON reader coerces any value to a string, and numbers to timestamps. Columns of these
# types are therefore validated against an explicit list of JSON types.
_ALLOWED_JSON_TYPES = {
    "string": ("STRING", "VOID"),
    "timestamp": ("STRING", "VOID"),
    "array<string>": ("ARRAY<STRING>", "ARRAY<VOID>", "VOID"),
}


def to_json_line(columns: list[str | Column]) -> Column:
    """Serialize a call as one line of JSON, including null fields."""
    return F.to_json(F.struct(*columns), _WRITE_OPTIONS)


def write_call_files(calls: DataFrame, path: str, feed: str) -> None:
    """Append calls to a folder of JSON Lines files."""
    calls.select(to_json_line(get_column_names(feed))).write.mode("append").text(path)


def read_call_files(
    spark: SparkSession, path: str, feed: str, file_paths: list[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Parse JSON Lines with a feed's declared schema. Return the calls and the quarantined lines.

    A whole line is quarantined, as `file` and `line`, if it is not exactly one JSON object, has a
    value of the wrong type, or lacks `seq`, `called_at` or `kind`. Argument values are not
    validated here. If `file_paths` is given, only files with those full paths are included.
    """
    fields, lines = FEEDS[feed], spark.read.text(path)
    if file_paths is not None:
        lines = lines.filter(F.col("_metadata.file_path").isin(file_paths))
    lines = lines.select(
        F.expr("_metadata.file_path AS file"),
        F.expr("value AS line"),
        F.from_json(
            "value", f"{to_ddl(fields)}, _unreadable string", _READ_OPTIONS
        ).alias("call"),
        # Wrap in brackets so that text after the first object is detected instead of ignored.
        F.expr("try_parse_json('[' || value || ']') AS tree"),
    )
    parsed = stage(
        lines.withColumn("readable", _is_valid_record(fields)).selectExpr(
            "if(readable, call, NULL) AS call",
            "if(readable, NULL, file) AS file",
            "if(readable, NULL, line) AS line",
        )
    )
    calls = parsed.filter("line IS NULL").select("call.*").drop("_unreadable")
    return calls, parsed.filter("line IS NOT NULL").select("file", "line")


def _is_valid_record(fields: tuple[Field, ...]) -> Column:
    conditions = [
        "tree IS NOT NULL",
        "variant_get(tree, '$[1]') IS NULL",
        "call._unreadable IS NULL",
    ]
    for field in fields:
        if field.required:
            conditions.append(f"call.{field.name} IS NOT NULL")
        if field.type in _ALLOWED_JSON_TYPES:
            actual_type = f"coalesce(schema_of_variant(variant_get(tree, '$[0].{field.name}')), 'VOID')"
            conditions.append(f"{actual_type} IN {_ALLOWED_JSON_TYPES[field.type]}")
    return F.expr(" AND ".join(conditions))
