"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or folder, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path with its scheme, independent of the working directory."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self, pattern: str, last: int | None = None) -> list[str]:
        """Return the sorted names in this folder that match a glob, optionally only the `last` N."""
        matches = self._fs.globStatus(self._new_path(self._path, pattern)) or []
        start_index = 0 if last is None else max(len(matches) - last, 0)
        return [
            matches[i].getPath().getName() for i in range(start_index, len(matches))
        ]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically, so that readers never see a partial write."""
        temp_path = self._new_path(self._path.getParent(), f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(self._path) or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self.absolute())

    def publish_as(self, target: Location) -> None:
        """Rename this completed temporary output to `target`, which must not exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(target.absolute())

    def remove(self) -> None:
        """Delete this folder recursively. Use only on scratch folders created by this application."""
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Like `remove`, but deferred until the application exits."""
        self._fs.deleteOnExit(self._path)


def publish(
    rows: DataFrame, folder: str, name: str, compression: str | None = None
) -> None:
    """Write a new Parquet folder `<folder>/<name>`, which becomes visible only once complete."""
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    rows.write.parquet(temp_path, compression=compression)
    Location(rows.sparkSession, temp_path).publish_as(
        Location(rows.sparkSession, f"{folder}/{name}")
    )
