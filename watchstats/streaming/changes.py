"""A change feed over stored tables, used to seed and update Spark's keyed state."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstats.database import Database, format_schema
from watchstats.plans.joins import union_all
from watchstats.sources.files import Location, publish


@dataclass(frozen=True)
class ChangeFeed:
    """Versioned folders of the rows inserted into and deleted from a `view` over `tables`.

    Each row has its folder's `version` and a `sign`, positive for inserts and negative for
    deletes. The first folder is a full snapshot. Every folder also has a marker row of nulls with
    a sign of 0, so readers can track their progress. A folder's name includes a fingerprint of
    the tables' file paths at that version, so later changes are detected without reading any data.
    """

    folder: str
    tables: Sequence[str]
    view: Callable[[Database], DataFrame]

    def catch_up(self, db: Database) -> None:
        """Backfill missing changes on the first run, after a crash, or after another job writes."""
        version, fingerprint = self._last(db)
        if fingerprint != self._state_of(db):
            recorded_changes = self.since(db, 0).drop("version") if version else None
            self._add(db, recorded_changes, self.view(db))

    def record(self, db: Database, before: DataFrame, after: DataFrame) -> None:
        """Record the changes that produced `db` by diffing the potentially affected rows."""
        if self._last(db)[1] != self._state_of(db):
            self._add(db, before.selectExpr("*", "1L AS sign"), after)

    def stream(self, db: Database) -> DataFrame:
        """Read all changes as a stream. The first batch includes every existing change."""
        return db.spark.readStream.schema(self._schema(db)).parquet(
            f"{self.folder}/[0-9]*"
        )

    def since(self, db: Database, version: int) -> DataFrame | None:
        """Return the changes after `version`, or None if there are none."""
        names = Location(db.spark, self.folder).names(
            "[0-9]*", self._last(db)[0] - version
        )
        paths = [f"{self.folder}/{name}" for name in names]
        return db.spark.read.schema(self._schema(db)).parquet(*paths) if paths else None

    def _add(self, db: Database, before: DataFrame | None, after: DataFrame) -> None:
        changes = after.selectExpr("*", "1L AS sign")
        if before is not None:
            combined = changes.unionByName(before.withColumn("sign", -F.col("sign")))
            changes = (
                combined.groupBy(after.columns)
                .agg(F.sum("sign").alias("sign"))
                .filter("sign != 0")
            )
        version = self._last(db)[0] + 1
        marker = db.spark.range(0, 1, 1, 1).toDF("sign")
        rows = union_all([changes, marker], fill=True).selectExpr(
            "*", f"{version}L AS version"
        )
        publish(rows, self.folder, f"{version:010d}-{self._state_of(db)}")

    def _last(self, db: Database) -> tuple[int, str]:
        (name,) = Location(db.spark, self.folder).names("[0-9]*", last=1) or ["0-"]
        version, fingerprint = name.split("-")
        return int(version), fingerprint

    def _state_of(self, db: Database) -> str:
        paths = [[part.rows for part in db.tables[name].parts] for name in self.tables]
        return sha256(repr(paths).encode()).hexdigest()[:16]

    def _schema(self, db: Database) -> str:
        empty_db = Database(db.spark)
        for name in self.tables:
            empty_db = empty_db.declare(name, db.tables[name].schema)
        return f"{format_schema(self.view(empty_db))}, sign bigint, version bigint"
