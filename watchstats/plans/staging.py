"""Intermediate tables in the cluster's shared checkpoint directory.

Staging a DataFrame materializes it and truncates its lineage. Unlike a cache, the staged copy
survives executor loss and gives the planner accurate size statistics.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchstats.session import default_settings
from watchstats.sources.files import Location

# Upstream shuffle files are no longer needed once the data is staged. By default they would stay
# on the executors' disks until the next garbage collection in the driver JVM.
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Options for multi-megabyte rows. By default, Parquet buffers 100 rows before checking the size.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

_staged_in_scope: ContextVar[list[Location] | None] = ContextVar("staged", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under `spark.checkpoint.dir`. Only a local session may leave that unset."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="watchstats-")
        context.setCheckpointDir(root)
    return f"{root.rstrip('/')}/watchstats/{prefix}-{uuid.uuid4().hex}"


def stage(
    rows: DataFrame,
    read_as: StructType | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write `rows` to a new scratch folder and read them back, by default with their own schema.

    The folder is removed when the enclosing `staging_scope` exits, or otherwise on application exit.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "staged")
    with default_settings(spark, _SHUFFLE_CLEANUP_CONFIG):
        rows.write.options(**options or {}).parquet(path)
    _schedule_cleanup(Location(spark, path))
    return spark.read.schema(read_as or rows.schema).parquet(path)


class StagedSteps:
    """Staged rows partitioned by `step`, so that each step reads only its own partition."""

    def __init__(self, rows: DataFrame):
        self._nothing = rows.limit(0).drop("step")
        self._path = new_scratch_path(rows.sparkSession, "steps")
        self.add(rows)
        _schedule_cleanup(Location(rows.sparkSession, self._path))

    def add(self, rows: DataFrame) -> None:
        rows.hint("rebalance", "step").write.partitionBy("step").mode("append").parquet(
            self._path
        )

    def __getitem__(self, step: int) -> DataFrame:
        spark = self._nothing.sparkSession
        path = f"{self._path}/step={step}"
        if not Location(spark, path).exists():
            return self._nothing
        return spark.read.schema(self._nothing.schema).parquet(path)


def stage_counted(rows: DataFrame, measure: str = "count(1)") -> tuple[DataFrame, int]:
    """Stage `rows` and compute their count, or another integer aggregate, in the same pass."""
    staged_df, metrics = stage_with_metrics(rows, measure=f"coalesce({measure}, 0)")
    return staged_df, metrics["measure"]


def stage_with_metrics(rows: DataFrame, **aggregates: str) -> tuple[DataFrame, dict]:
    """Stage `rows` and compute the named SQL aggregates in the same pass."""
    observation = Observation()
    columns = (F.expr(sql).alias(name) for name, sql in aggregates.items())
    return stage(rows.observe(observation, *columns)), observation.get


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete the block's staged data on exit, so that long-running jobs do not fill the disk."""
    with _track_staged_folders(Location.remove):
        yield


@contextmanager
def staging_loop() -> Iterator[Callable[[], None]]:
    """Limit disk usage in loops where each iteration depends only on the previous one.

    Yields a function that deletes every table staged in the block except the latest. Tables that
    remain on exit have the same lifetime as if they had been staged outside the block.
    """

    def keep_only_latest() -> None:
        while len(folders) > 1:
            folders.pop(0).remove()

    with _track_staged_folders(_schedule_cleanup) as folders:
        yield keep_only_latest


@contextmanager
def _track_staged_folders(
    finish: Callable[[Location], None],
) -> Iterator[list[Location]]:
    folders: list[Location] = []
    token = _staged_in_scope.set(folders)
    try:
        yield folders
    finally:
        _staged_in_scope.reset(token)
        for folder in folders:
            finish(folder)


def _schedule_cleanup(folder: Location) -> None:
    scope = _staged_in_scope.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
