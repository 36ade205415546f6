"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict yyyy-MM-dd. Spark's cast alone would also accept year 0, `2024-1-5` and trailing text.
_DAY_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_day(text: Column) -> Column:
    """Parse `text` as a yyyy-MM-dd date, returning null if it is invalid."""
    return F.when(text.rlike(_DAY_PATTERN), text.try_cast("date"))


def utc_day(timestamp_column: str) -> Column:
    """Return the UTC date of a timestamp column."""
    micros = f"unix_micros({timestamp_column})"
    per_day = 86_400_000_000
    return F.expr(
        f"date_from_unix_date(int(({micros} - pmod({micros}, {per_day})) div {per_day}))"
    )


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def load_day(as_of: date | None) -> Column:
    """Return the load date: `as_of` if provided, otherwise the current UTC date."""
    if as_of is None:
        return utc_day("current_timestamp()")
    return F.lit(as_of.isoformat()).cast("date")
