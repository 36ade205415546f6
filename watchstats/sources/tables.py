"""Read and append to Parquet tables and call feeds using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchstats.plans.concurrency import map_together
from watchstats.schema import Field, to_ddl, get_exported_fields, get_fields
from watchstats.sources.files import Location
from watchstats.sources.layout import write_rows

# Timestamps written without a time zone are read as UTC.
_READ_TYPE_OVERRIDES = {"timestamp_ntz": "timestamp"}

# Cap the micro-batch size when processing a backlog, to limit reprocessing after a crash.
MAX_BATCH_BYTES = 64 * 2**30


class SchemaMismatchError(ValueError):
    """A file or a batch lacks a required column, or has a column of the wrong type."""


def table_path(folder: str, table: str) -> str:
    """Return the path of a table or feed in an export. It may be a single file or a folder."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a table or feed with its declared schema, without filtering or modifying rows.

    One Parquet footer is validated eagerly; `verify_files` covers the rest. Missing optional
    columns are read as null. Movie aggregate columns are returned only if the files contain them.
    """
    fields = _resolve_fields(dict(spark.read.parquet(path).dtypes), table, path)
    return spark.read.schema(to_ddl(fields)).parquet(path)


def read_calls(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Read one of the four call feeds from a folder."""
    return read_table(spark, table_path(folder, feed), feed)


def read_feeds(spark: SparkSession, folder: str, *feeds: str) -> dict[str, DataFrame]:
    """Read the given call feeds that exist in a folder, keyed by name. At least one must exist."""
    existing_feeds = [
        feed for feed in feeds if Location(spark, table_path(folder, feed)).exists()
    ]
    if not existing_feeds:
        raise FileNotFoundError(f"{folder} holds none of {', '.join(feeds)}")
    dfs = map_together(
        spark, lambda feed: read_calls(spark, folder, feed), existing_feeds
    )
    return dict(zip(existing_feeds, dfs))


def verify_files(spark: SparkSession, path: str, table: str) -> None:
    """Raise if any file of a table lacks a required column or has a column of the wrong type.

    Schema merging detects type mismatches but hides a missing column, which reads as all null.
    Files in which a required column is entirely null are therefore validated individually.
    """
    merged = spark.read.option("mergeSchema", "true").parquet(path)
    fields = _resolve_fields(dict(merged.dtypes), table, path)
    required = [field.name for field in fields if field.required]
    # For valid files, Parquet statistics resolve this filter without scanning any rows.
    null_rows = merged.filter(" OR ".join(f"{name} IS NULL" for name in required))
    if Location(spark, path).is_file() or null_rows.isEmpty():
        return
    non_null_counts = merged.groupBy("_metadata.file_path").agg(
        dict.fromkeys(required, "count")
    )
    suspect_files = non_null_counts.filter(
        " OR ".join(f"`count({name})` = 0" for name in required)
    )
    for (file_path,) in suspect_files.select("file_path").toLocalIterator():
        read_table(spark, file_path, table)


def append_rows(df: DataFrame, path: str, table: str) -> None:
    """Append rows to a table folder, matching columns by name and keeping duplicates."""
    fields = _resolve_fields(dict(df.dtypes), table, "the batch")
    write_rows(df.select([field.name for field in fields]), path, table, "append")


def stream_table(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table or feed as a stream, in file arrival order."""
    reader = spark.readStream.schema(to_ddl(get_exported_fields(table)))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    path = table_path(folder, table)
    if Location(spark, path).is_file():
        # The file source requires a folder or a glob, so match a single file with a glob.
        path = table_path(folder, f"{{{table}}}")
    return reader.parquet(path)


def _resolve_fields(
    dtypes: dict[str, str], table: str, source: str
) -> tuple[Field, ...]:
    errors = []
    for field in get_fields(table):
        if field.name not in dtypes:
            if field.required:
                errors.append(f"{field.name} is missing")
        elif (
            _READ_TYPE_OVERRIDES.get(dtypes[field.name], dtypes[field.name])
            != field.type
        ):
            errors.append(f"{field.name} is {dtypes[field.name]}, not {field.type}")
    if errors:
        raise SchemaMismatchError(f"{source} does not fit {table}: {'; '.join(errors)}")
    exported = get_exported_fields(table)
    return tuple(
        field
        for field in get_fields(table)
        if field in exported or field.name in dtypes
    )
