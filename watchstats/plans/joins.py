"""Join utilities that handle data skew.

None of these force a broadcast. Spark broadcasts a side when its size is below
`spark.sql.autoBroadcastJoinThreshold`, and shuffles both sides otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A cheap injective (one-to-one) SQL expression for each join key type.
_INJECTIVE_KEY_TEMPLATES = {
    "bigint": "~{}",
    "int": "~{}",
    "double": "-{}",
    "string": "binary({})",
}

# Number of rows that a single task can sort or aggregate with little memory.
TASK_ROWS = 500_000


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may be skewed on the join key, to a lookup table with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if the join has its own shuffle on
    both sides and no downstream operator reuses its partitioning. A plain join to a per-key
    aggregate fails the first condition, and one followed by `groupBy(key)` fails the second.
    Joining on an injective function of the key satisfies both without changing the result.
    """
    first_key, *other_keys = keys = [on] if isinstance(on, str) else list(on)
    encode_key = _INJECTIVE_KEY_TEMPLATES[dict(rows.dtypes)[first_key]].format
    conditions = [
        f"{encode_key(first_key)} = {encode_key(f'_{first_key}')}",
        *(f"{key} = _{key}" for key in other_keys),
    ]
    key_aliases = {key: f"_{key}" for key in keys}
    joined = rows.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop(*key_aliases.values())


def hint_hash_join(df: DataFrame) -> DataFrame:
    """Hint that a narrow table should be the build side of a shuffle hash join.

    A sort-merge join would buffer all rows of a hot key that is below Spark's skew threshold. The
    hint prevents a broadcast join, so it is skipped for tables small enough to broadcast.
    """
    broadcast_threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    can_broadcast = (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= broadcast_threshold
    )
    return df if can_broadcast else df.hint("shuffle_hash")


def tiled_pairs(
    rows: DataFrame, bucket: str, member: str, tile: int = 256
) -> DataFrame:
    """Self-join within each bucket, returning structs `a` and `b` with `a.member < b.member`.

    Intended for buckets already filtered to likely matches. Large buckets are split into a grid of
    tiles with about `tile` members per side to distribute the work across the cluster.
    """
    grid_sizes = (
        rows.groupBy(bucket)
        .count()
        .filter("count > 1")
        .selectExpr(bucket, f"int(ceil(count / {tile})) AS _side")
    )
    with_grid_size = lookup_join(rows, grid_sizes, bucket)
    row_struct = f"struct({', '.join(rows.columns)})"
    salt = f"pmod(hash({member}), _side)"
    all_salts = "explode(sequence(0, _side - 1))"
    left = with_grid_size.selectExpr(
        bucket, f"{salt} AS _x", f"{all_salts} AS _y", f"{row_struct} AS a"
    )
    right = with_grid_size.selectExpr(
        bucket, f"{all_salts} AS _x", f"{salt} AS _y", f"{row_struct} AS b"
    )
    pairs = left.join(right, [bucket, "_x", "_y"])
    return pairs.filter(f"a.{member} < b.{member}").select("a", "b")


def spread(rows: DataFrame, *keys: str, into: int = 0) -> DataFrame:
    """Repartition rows before a fan-out. `into` is the expected output row count, if known.

    AQE sizes tasks by their input, so it would create far too few partitions for the output.
    """
    default_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(default_partitions, into // TASK_ROWS), *keys)


def null_safe_equal(left: str, right: str, columns: Sequence[str]) -> Column:
    """Build a null-safe equality join condition between two table aliases."""
    return F.expr(" AND ".join(f"{left}.{name} <=> {right}.{name}" for name in columns))


def union_all(dfs: Iterable[DataFrame], fill: bool = False) -> DataFrame:
    """Union DataFrames by column name. If `fill` is set, missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=fill), dfs)
