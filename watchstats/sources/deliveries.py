"""Read deliveries: folders in which each feed is a file or subfolder named `<feed>.jsonl`.

The store records every loaded file with a checksum, so loading a delivery is idempotent and
late-arriving files are loaded exactly once.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchstats.database import Database
from watchstats.plans.concurrency import map_together
from watchstats.plans.joins import union_all
from watchstats.plans.staging import stage
from watchstats.schema import FEEDS
from watchstats.sources.call_files import QUARANTINE, read_call_files
from watchstats.sources.files import Location

DELIVERED_FILES = "delivered_files"


class DeliveryChangedError(ValueError):
    """A previously loaded file has changed, so reloading it could duplicate calls."""


def read_delivery(
    db: Database, folder: str, delivery_name: str | None = None
) -> tuple[Database, dict[str, DataFrame]]:
    """Read calls, by feed, from the files that `db` has not yet loaded under `delivery_name`.

    The name defaults to the folder's path. The returned database records those files as loaded and
    quarantines their malformed lines. Previously loaded files are recognized even if renamed.
    """
    location = Location(db.spark, folder)
    if not location.exists():
        raise FileNotFoundError(f"there is no delivery in {folder}")
    root = location.absolute()
    db = db.declare(
        DELIVERED_FILES, "delivery string, file string, lines bigint, checksum bigint"
    )
    loaded_files = db[DELIVERED_FILES].filter(
        F.col("delivery") == (delivery_name or root)
    )
    new_files = stage(
        _list_files(db.spark, root)
        .join(loaded_files, "checksum", "left_anti")
        .join(loaded_files.selectExpr("file", "true AS changed"), "file", "left")
    )
    paths_by_feed = defaultdict(list)
    for file in new_files.collect():
        if file.changed:
            raise DeliveryChangedError(
                f"{file.path} has changed; if all of it is new, name a new batch"
            )
        paths_by_feed[file.feed].append(file.path)

    def read_feed(feed: str) -> tuple[DataFrame, DataFrame]:
        return read_call_files(
            db.spark, f"{root}/{feed}.jsonl", feed, paths_by_feed[feed]
        )

    if not paths_by_feed:
        return db, {}
    call_dfs, quarantine_dfs = zip(*map_together(db.spark, read_feed, paths_by_feed))
    file_records = new_files.withColumn(
        "delivery", F.lit(delivery_name or root)
    ).select(loaded_files.columns)
    db = db.append(DELIVERED_FILES, file_records).append(
        QUARANTINE, union_all(quarantine_dfs)
    )
    return db, dict(zip(paths_by_feed, call_dfs))


def _list_files(spark: SparkSession, root: str) -> DataFrame:
    """Return `feed`, `path`, `file` (relative path), `lines` and `checksum` per non-empty file."""
    line_dfs = [spark.range(0).selectExpr("'' AS feed", "'' AS path", "id AS line")]
    for feed in FEEDS:
        if Location(spark, path := f"{root}/{feed}.jsonl").exists():
            columns = (
                f"'{feed}' AS feed",
                "_metadata.file_path AS path",
                "xxhash64(value) AS line",
            )
            line_dfs.append(spark.read.text(path).selectExpr(*columns))
    depth = len(re.split("/+", root.rstrip("/")))
    return (
        union_all(line_dfs)
        .groupBy("feed", "path")
        .agg(
            F.expr("count(1) AS lines"),
            F.expr("xxhash64(bit_xor(line), sum(shiftright(line, 40))) AS checksum"),
        )
        .withColumn("file", F.get(F.split("path", "/+", depth + 1), depth))
    )
