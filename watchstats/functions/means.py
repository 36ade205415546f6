"""Exact arithmetic on means.

A mean is represented as an integer sum and count for as long as possible. Floating-point error
would round 6.95 down instead of up to 7.0, and would make two equal means compare as unequal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_mean(total: str, count: str) -> Column:
    """Round `total / count` to one decimal, half away from zero. Return null if `count` is 0."""
    abs_tenths = f"(20 * abs({total}) + {count}) div nullif(2 * {count}, 0)"
    return F.expr(f"if({total} < 0, -1, 1) * ({abs_tenths}) / 10")


def to_tenths(rating: str) -> Column:
    """Convert a one-decimal rating to integer tenths, which sum without rounding error."""
    return F.expr(f"bigint(rint({rating} * 10))")


def mean_is_below(total: str, count: str, other_total: str, other_count: str) -> Column:
    """Check whether `total / count < other_total / other_count`, exactly and without overflow."""
    dtype = "decimal(19, 0)"
    return F.expr(
        f"cast({total} AS {dtype}) * {other_count} < cast({other_total} AS {dtype}) * {count}"
    )


def mean_ceiling(column: str) -> Column:
    """Return an aggregate expression for the ceiling of the exact mean of a count column."""
    return F.expr(
        f"(sum({column}) + count({column}) - 1) div nullif(count({column}), 0)"
    )
