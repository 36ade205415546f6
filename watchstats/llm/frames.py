"""DataFrame helpers shared by several operators. None of them runs Python on the executors."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a `doc` struct alongside `columns` to avoid column name collisions."""
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return docs.select(F.struct("*").alias("doc"), *aliased_columns)


def unpack(packed: DataFrame, *output_columns: str) -> DataFrame:
    """Flatten the `doc` struct, adding `output_columns` or overwriting fields of the same name."""
    doc = F.col("doc")
    for name in output_columns:
        doc = doc.withField(name, F.col(name))
    return packed.select(doc.alias("doc")).select("doc.*")


def sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most `max_rows` rows, selected by content hash.

    Filter first, because a limit alone would send `max_rows` rows from every partition to one task.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64(*df.columns), 1)
    fraction = (math.sqrt(max_rows) + 4) ** 2 / max(df.count(), 1)
    return df.filter(row_hash / 2.0**63 <= fraction).orderBy(row_hash).limit(max_rows)
