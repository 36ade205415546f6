"""Parquet layouts for the large tables, enabling data skipping in single-key reports.

Watches, ratings and credits are looked up by either foreign key. They are range-partitioned and
sorted by one key, so Parquet's min/max statistics locate the matching row group. For the other key,
each row group has a Bloom filter that lets readers skip it when the value is absent.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Layout(NamedTuple):
    sorted_by: str
    filtered_by: str


LAYOUTS = {
    "user_movie": Layout("user_id", "movie_id"),
    "movie_rate": Layout("user_id", "movie_id"),
    "movie_actor": Layout("actor_id", "movie_id"),
}

# ID columns compress much better with Zstandard than with the default codec.
COMPACT = {"compression": "zstd"}

ROW_GROUP_ROWS = 1 << 17
# DataFrames estimated at this size or less are written as one file and sorted without a shuffle.
ONE_FILE_BYTES = 8 << 20


def write_rows(rows: DataFrame, path: str, table: str, mode: str = "error") -> None:
    """Write Parquet files using the table's layout. Tables without a layout are written as is."""
    if table not in LAYOUTS:
        rows.write.options(**COMPACT).parquet(path, mode)
        return
    layout = LAYOUTS[table]
    options = {
        "parquet.block.row.count.limit": ROW_GROUP_ROWS,
        f"parquet.bloom.filter.enabled#{layout.filtered_by}": True,
        "parquet.bloom.filter.adaptive.enabled": True,
        "parquet.bloom.filter.max.bytes": 2 * ROW_GROUP_ROWS,
        # Parquet omits Bloom filters for dictionary-encoded columns, and a dictionary is far larger.
        f"parquet.enable.dictionary#{layout.filtered_by}": False,
    }
    sorted_df = _repartition_by_range(rows, layout).sortWithinPartitions(*layout)
    sorted_df.write.options(**COMPACT, **options).parquet(path, mode)


def _repartition_by_range(rows: DataFrame, layout: Layout) -> DataFrame:
    if (
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= ONE_FILE_BYTES
    ):
        return rows.coalesce(1)
    # Salt the range key so that heavily duplicated rows can be spread across tasks.
    salted_df = rows.withColumn("_salt", F.spark_partition_id())
    return salted_df.repartitionByRange(*layout, "_salt").drop("_salt")
