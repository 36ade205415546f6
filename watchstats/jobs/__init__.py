"""Job entry points that take a Spark session and folder paths, and return one DataFrame.

`source` is an export (a folder of `<table>.parquet`) or a store written by an earlier job. The
call feeds are read from `calls`, which defaults to `source`. A job that modifies tables commits
them to the store in `output`; if that is omitted, it does a dry run in a new scratch folder. Batch
jobs are idempotent: they always start from `source`, so a rerun overwrites the output without
creating duplicates. For that reason they refuse to write to `source`. To update a store in place,
use `load_batch`, `load_delivery` or `apply_delivery`.

Each module has a companion `<module>_sql.py` with equivalent queries in plain DuckDB SQL.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import SparkSession

from watchstats.plans.staging import new_scratch_path
from watchstats.sources.files import Location

# The export date of the service's database. Backfills use it as the log date for exported rows.
EXPORT_DAY = date(2024, 2, 1)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output`, defaulting to a new folder in the shared scratch space."""
    if not output:
        output = new_scratch_path(spark, "output")
        logging.getLogger(__name__).info(
            "No output folder given; writing to %s", output
        )
    return output


def resolve_separate_output_folder(
    spark: SparkSession, source: str | None, output: str | None
) -> str:
    """Resolve `output` with `resolve_output_folder` and require it to differ from `source`.

    Use this for jobs that would apply their calls twice if rerun on their own output.
    """
    output = resolve_output_folder(spark, output)
    if (
        source
        and Location(spark, source).absolute() == Location(spark, output).absolute()
    ):
        raise ValueError(
            "output must not be source; load_batch changes a store in place"
        )
    return output
