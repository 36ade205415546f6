"""Row numbers, running totals and ranks that avoid sorting a whole table or hot key in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchstats.plans.joins import lookup_join
from watchstats.plans.staging import stage


def number_rows(
    df: DataFrame, order_by: str, output_col: str, after: int = 0
) -> tuple[DataFrame, int]:
    """Assign consecutive row numbers starting at `after + 1`. `order_by` must be a unique column.

    Each task sorts and numbers one range partition. Only per-partition statistics are collected,
    to compute the offsets. Returns the staged rows and the last number assigned.
    """
    partitioned = stage(
        df.repartitionByRange(order_by)
        .sortWithinPartitions(order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _slot",
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_slot"), F.count("_slot")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = after + 1 - first_row_id
        after += row_count
    offset_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    return (
        partitioned.withColumn(output_col, F.expr(f"_slot + {offset_sql}")).drop(
            "_range", "_slot"
        ),
        after,
    )


def running_totals(
    df: DataFrame,
    key: str,
    order_by: Sequence[str | Column],
    sums: Mapping[str, str],
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a running sum or maximum per key for each `name: expression`, including the current row.

    Rows are range-partitioned by (key, order_by), so a hot key spans multiple partitions. Each
    partition computes its local running aggregates and combines them with the key's totals from
    preceding partitions. Keys must not be null.
    """
    partitioned = stage(
        df.repartitionByRange(key, *order_by).selectExpr(
            "*", "spark_partition_id() AS _range"
        )
    )
    agg_specs = [
        (name, F.expr(expr), F.sum, _add_offset) for name, expr in sums.items()
    ]
    agg_specs += [
        (name, F.expr(expr), F.max, F.greatest) for name, expr in (maxima or {}).items()
    ]
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals = (
        partitioned.groupBy(key, "_range")
        .agg(*(agg_fn(expr).alias(name) for name, expr, agg_fn, _ in agg_specs))
        .withColumns(
            {
                name: agg_fn(name).over(preceding_window)
                for name, _, agg_fn, _ in agg_specs
            }
        )
    )
    running_window = (
        Window.partitionBy(key, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_columns = {
        name: merge_fn(name, agg_fn(expr).over(running_window))
        for name, expr, agg_fn, merge_fn in agg_specs
    }
    return (
        partitioned.join(preceding_totals, [key, "_range"])
        .withColumns(running_columns)
        .drop("_range")
    )


def top_n_per_group(
    df: DataFrame, partition_by: str, order_by: str, n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with their row number as `place`.

    `partition_by` and `order_by` are comma-separated SQL expressions. Spark also applies the limit
    before the shuffle, so a skewed group shuffles at most `n` rows per task.
    """
    row_number_sql = (
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS place"
    )
    return df.selectExpr("*", row_number_sql).filter(f"place <= {n}")


def with_rank(df: DataFrame, value_col: str) -> DataFrame:
    """Add `place`, the descending rank by `value_col`. Ties share a rank, as in SQL `RANK()`.

    Only the distinct values are sorted in a single task. Use this for low-cardinality columns, such
    as ratings rounded to one decimal or counts that sum to a table's row count.
    """
    preceding_window = Window.orderBy(F.desc(value_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = F.coalesce(F.sum("count").over(preceding_window), F.lit(0)) + 1
    return lookup_join(
        df,
        df.groupBy(value_col).count().select(value_col, rank.alias("place")),
        value_col,
    )


def _add_offset(carried: str, own: Column) -> Column:
    return F.coalesce(carried, F.lit(0)) + own
