"""Helpers to build DataFrames, run reference SQL queries and compare results."""

from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.datasets import build_arrow_table
from watchstats import Database


def create_df(spark, table, rows):
    return spark.createDataFrame(build_arrow_table(table, rows))


def create_database(spark, **tables):
    return Database.of(
        spark, **{name: create_df(spark, name, rows) for name, rows in tables.items()}
    )


def read_records(folder, table):
    """Read a Parquet table from `folder` as a list of dicts."""
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def normalize_rows(rows):
    """Return rows as sorted tuples. The sort puts nulls first and ignores tiny float differences."""

    def sort_key(row):
        return [
            (v is not None, round(v, 9) if isinstance(v, float) else v) for v in row
        ]

    def normalize_value(value):
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    return sorted((tuple(map(normalize_value, row)) for row in rows), key=sort_key)


def collect_sorted_rows(df, *columns):
    return normalize_rows((df.select(*columns) if columns else df).collect())


def run_sql(folder, sql):
    """Run a DuckDB query over the tables in `folder` and return its column names and rows."""
    with duckdb.connect(config={"threads": 1}) as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_same_rows(actual, expected):
    actual = normalize_rows(actual)
    expected = normalize_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        approx_values = (
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )
        assert actual_row == tuple(approx_values)


def assert_matches_sql(df, folder, sql):
    columns, expected = run_sql(folder, sql)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


def get_physical_plan(df):
    """Return the physical plan as text. After an action on `df`, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df, table):
    """Return the number of rows the last action on `df` scanned from the files of `table`."""

    def sum_scanned_rows(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            paths = node.relation().location().rootPaths().mkString(" ")
            scans_table = f"/{table}/" in paths or f"/{table}.parquet" in paths
            return node.metrics().apply("numOutputRows").value() if scans_table else 0
        if node_type == "AdaptiveSparkPlanExec":
            return sum_scanned_rows(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_scanned_rows(node.plan())
        return sum(
            sum_scanned_rows(node.children().apply(n))
            for n in range(node.children().size())
        )

    return sum_scanned_rows(df._jdf.queryExecution().executedPlan())
