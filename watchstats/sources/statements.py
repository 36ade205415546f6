"""Split SQL scripts of any size into statements, in parallel.

Semicolons and line breaks can occur in string literals or comments, so a task cannot find statement
boundaries from its own lines alone. Scripts are therefore divided into chunks of lines, and each
chunk records its final lexer state for every possible start state. One short pass over these
transitions resolves each chunk's actual start state. The chunks are then split independently, and
the fragments on either side of each chunk boundary are merged.
"""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchstats.plans.staging import stage

CHUNK_LINES = 1024

# Lexer states at the end of a line: top level, string literal, block comment or routine body.
_OPEN_DELIMITERS = ("", "'", "/*", "$$")
_OPEN_DELIMITER = r"'|/\*|\$\$"
_CLOSED_SPAN = r"'[^']*+'|--[^\n]*+|/\*.*?\*/|\$\$.*?\$\$"
_UNCLOSED_DELIMITER = (
    rf"(?s)\A(?:[^'/$-]++|{_CLOSED_SPAN}|(?!{_OPEN_DELIMITER}).)*+({_OPEN_DELIMITER})?"
)
# A line starting with CALL ends the previous statement, so stray text cannot corrupt the call.
_TOKEN = (
    rf"[^'/$;\n-]++|{_CLOSED_SPAN}|(?:{_OPEN_DELIMITER}).*+|[/$-]|\n(?![ \t]*+CALL\b)"
)
_STATEMENT = rf"(?si)(?!\z)(?:{_TOKEN})*+[;\n]?"


def read_statements(
    spark: SparkSession, path: str, chunk_lines: int = CHUNK_LINES
) -> DataFrame:
    """Return the `text` of every statement in the files under `path`, including leading comments.

    `place` sorts by `file` and then by position. Every character belongs to exactly one statement,
    so stray text and trailing comments are statements too. `chunk_lines` never affects the result.
    """
    chunks = stage(_read_chunks(spark, path, chunk_lines))
    state_schema = "file string, split bigint, chunk bigint, opener string"
    start_states = (
        chunks.drop("text")
        .groupBy("file")
        .applyInArrow(_resolve_start_states, state_schema)
    )
    fragments = stage(
        chunks.join(start_states, ["file", "split", "chunk"])
        .withColumn("pieces", _split_statements(F.concat("opener", "text")))
        .selectExpr(
            "*", "size(pieces) - 1 AS last", "posexplode(pieces) AS (number, piece)"
        )
        .selectExpr(
            "struct(file, split, chunk, number) AS place",
            "substr(piece, 1 + if(number = 0, length(opener), 0)) AS text",
            "number IN (0, last) AS at_seam",
        )
    )
    boundary_id_expr = "count_if(place.number > 0) OVER (PARTITION BY place.file ORDER BY place) AS seam"
    boundary_statements = (
        fragments.filter("at_seam")
        .selectExpr("*", boundary_id_expr)
        .groupBy("place.file", "seam")
        .agg(
            F.min("place").alias("place"),
            _concat_in_order("place", F.col("text")).alias("text"),
        )
        .select(
            "place",
            F.posexplode(_split_statements(F.col("text"))).alias("more", "text"),
        )
        .withColumn(
            "place", F.col("place").withField("number", F.expr("place.number + more"))
        )
    )
    return (
        fragments.filter("NOT at_seam")
        .drop("at_seam")
        .union(boundary_statements.drop("more"))
    )


def _read_chunks(spark: SparkSession, path: str, chunk_lines: int) -> DataFrame:
    """Chunk consecutive lines within each file split, recording the end state per start state."""
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line",
        "value",
    )
    end_states = (
        F.regexp_extract(F.concat(F.lit(delimiter), "text"), _UNCLOSED_DELIMITER, 1)
        for delimiter in _OPEN_DELIMITERS
    )
    return (
        lines.groupBy("file", "split", F.expr(f"line div {chunk_lines} AS chunk"))
        .agg(_concat_in_order("line", F.concat("value", F.lit("\n"))).alias("text"))
        .withColumn("left_open", F.array(*end_states))
    )


def _resolve_start_states(chunks: pa.Table) -> pa.Table:
    """Determine which delimiter, if any, is open at the start of each chunk of one file."""
    chunks = chunks.sort_by([("split", "ascending"), ("chunk", "ascending")])
    transitions = chunks["left_open"].to_pylist()[:-1]
    start_states = accumulate(
        transitions,
        lambda state, end_states: end_states[_OPEN_DELIMITERS.index(state)],
        initial="",
    )
    return chunks.drop_columns("left_open").append_column(
        "opener", [list(start_states)]
    )


def _split_statements(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_STATEMENT), 0)


def _concat_in_order(order_by: str, text: Column) -> Column:
    sorted_parts = F.sort_array(F.collect_list(F.struct(order_by, text.alias("text"))))
    return F.array_join(sorted_parts["text"], "")
