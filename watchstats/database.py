"""An immutable collection of named tables and their uncommitted changes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchstats.plans.joins import null_safe_equal, union_all
from watchstats.schema import TABLES, to_ddl


@dataclass(frozen=True)
class Part:
    """A batch of table rows: a Parquet path or an uncommitted DataFrame.

    If `key` is set, the part is an upsert that replaces earlier rows with the same key.
    """

    rows: str | DataFrame
    key: tuple[str, ...] = ()

    @property
    def written(self) -> bool:
        return isinstance(self.rows, str)


@dataclass(frozen=True)
class Table:
    """A table's schema and data parts, oldest first."""

    schema: str
    parts: tuple[Part, ...] = ()

    @property
    def dtypes(self) -> list[tuple[str, str]]:
        return [tuple(column.split(" ", 1)) for column in self.schema.split(", ")]

    @property
    def columns(self) -> list[str]:
        return [name for name, _ in self.dtypes]

    @property
    def overlay(self) -> tuple[Part, ...]:
        """The parts from the first upsert onward, which must be merged by key on read."""
        start = next(
            (i for i, part in enumerate(self.parts) if part.key), len(self.parts)
        )
        return self.parts[start:]


@dataclass(frozen=True)
class Commit:
    """A committed version of a store."""

    folder: str
    version: int


@dataclass(frozen=True, eq=False)
class Database:
    """An immutable collection of tables, accessed by name: `db["movie"]` is a DataFrame.

    Every change returns a new instance without writing files; `watchstats.commit` writes all
    pending changes together. `marks` holds counters committed with the tables, such as the last
    id assigned or the last batch loaded. `origin` is the store and commit it was read from.
    """

    spark: SparkSession
    tables: Mapping[str, Table] = field(default_factory=dict)
    marks: Mapping[str, int] = field(default_factory=dict)
    origin: Commit | None = None
    _frames: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    @classmethod
    def of(cls, spark: SparkSession, **dfs: DataFrame) -> Database:
        """Create a database with all nine tables, leaving those not provided empty."""
        empty_db = cls(
            spark, {name: Table(to_ddl(fields)) for name, fields in TABLES.items()}
        )
        return empty_db.put(**dfs)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise KeyError(f"no table {name!r}; found {sorted(self.tables)}")
        if name not in self._frames:
            self._frames[name] = self._merge(self.tables[name])
        return self._frames[name]

    def keyed(self, name: str, join_key: str, *columns: str) -> DataFrame:
        """Select `columns` from a table, along with its `id` aliased as `join_key`."""
        return self[name].selectExpr(f"id AS {join_key}", *columns)

    def rows_in(self, name: str, part_slice: slice) -> DataFrame:
        """Read a slice of a table's parts, such as those appended after the first few."""
        table = self.tables[name]
        return self._merge(Table(table.schema, table.parts[part_slice]))

    def pieces(self, name: str) -> list[DataFrame]:
        """Split a table into its first part and later appends, unless it has upserts.

        Spark shuffles the first part only once when a query joins several versions of the table.
        """
        table = self.tables.get(name)
        if table is None or table.overlay or len(table.parts) < 2:
            return [self[name]]
        return [self.rows_in(name, slice(1)), self.rows_in(name, slice(1, None))]

    def drop(self, *names: str) -> Database:
        """Drop the given tables if they exist."""
        return replace(
            self, tables={n: t for n, t in self.tables.items() if n not in names}
        )

    def declare(self, name: str, schema: str) -> Database:
        """Create an empty table from a DDL schema (`name type, ...`) if it does not exist."""
        return replace(self, tables={name: Table(schema), **self.tables})

    def put(self, **dfs: DataFrame) -> Database:
        """Create or overwrite tables."""
        tables = {
            name: Table(format_schema(df), (Part(df),)) for name, df in dfs.items()
        }
        return replace(self, tables={**self.tables, **tables})

    def append(self, name: str, df: DataFrame) -> Database:
        """Append rows by column name without deduplicating, creating the table if needed."""
        return self._add(name, Part(df))

    def upsert(self, name: str, df: DataFrame, key_columns: Sequence[str]) -> Database:
        """Upsert rows using null-safe key matching. `df` must have one row per key."""
        return self._add(name, Part(df, tuple(key_columns)))

    def rewrite(self, *names: str) -> Database:
        """Compact each of the given tables into a single part on the next commit."""
        return self.put(**{name: self[name] for name in names})

    def mark(self, name: str, value: int) -> Database:
        """Set a counter."""
        return replace(self, marks={**self.marks, name: value})

    def combine(self, branches: Iterable[Database]) -> Database:
        """Merge changes from branches of this database. Each must modify different tables."""
        tables = dict(self.tables)
        marks = dict(self.marks)
        for branch in branches:
            tables.update(
                (n, t) for n, t in branch.tables.items() if t is not self.tables.get(n)
            )
            marks.update(branch.marks.items() - self.marks.items())
        return replace(self, tables=tables, marks=marks)

    def rebased(self, full_db: Database, *names: str) -> Database:
        """Rebase changes to table subsets, each set with `put`, onto the tables in `full_db`."""
        tables = dict(self.tables)
        for name in names:
            table = full_db.tables[name]
            tables[name] = Table(
                table.schema, (*table.parts, *self.tables[name].parts[1:])
            )
        return replace(self, tables=tables)

    def _add(self, name: str, part: Part) -> Database:
        if name not in self.tables:
            return self.put(**{name: part.rows})
        table = self.tables[name]
        missing_columns = [
            column for column in table.dtypes if column not in part.rows.dtypes
        ]
        if missing_columns:
            raise ValueError(f"rows for {name} lack the columns {missing_columns}")
        updated_table = Table(table.schema, (*table.parts, part))
        return replace(self, tables={**self.tables, name: updated_table})

    def _scan(self, table: Table, parts: Sequence[Part]) -> DataFrame:
        if not parts:
            null_exprs = [
                f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in table.dtypes
            ]
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        # The first path may be an export's partitioned folder, which Spark must scan separately.
        paths = [part.rows for part in parts if part.written]
        path_groups = [group for group in (paths[:1], paths[1:]) if group]
        dfs = [
            self.spark.read.schema(table.schema).parquet(*group)
            for group in path_groups
        ]
        dfs += [part.rows for part in parts if not part.written]
        return union_all(df.selectExpr(*table.columns) for df in dfs)

    def _numbered(self, table: Table, parts: Sequence[Part]) -> DataFrame:
        """Read parts with their index in `_part`. Leading committed parts share a single scan."""
        paths = [part.rows for part in takewhile(lambda part: part.written, parts)]
        unbatched = list(enumerate(parts))[len(paths) if len(paths) > 1 else 0 :]
        dfs = [
            self._scan(table, [part]).withColumn("_part", F.lit(i))
            for i, part in unbatched
        ]
        if len(paths) > 1:
            folder_names = F.split(
                F.lit("/".join(path.rpartition("/")[2] for path in paths)), "/"
            )
            index_df = self.spark.range(0, 1, 1, 1).select(F.posexplode(folder_names))
            df = self.spark.read.schema(table.schema).parquet(*paths)
            df = df.selectExpr(
                "*", "split_part(_metadata.file_path, '/', -2) AS _folder"
            )
            dfs.append(
                df.join(index_df.toDF("_part", "_folder"), "_folder").drop("_folder")
            )
        return union_all(dfs)

    def _merge(self, table: Table) -> DataFrame:
        overlay = table.overlay
        base_df = self._scan(table, table.parts[: len(table.parts) - len(overlay)])
        if not overlay:
            return base_df
        key = overlay[0].key
        changes_df = self._numbered(table, overlay)
        latest_df = changes_df.drop("_part")
        if len(overlay) > 1:
            # Aggregate each column separately so that Spark can prune unselected columns.
            agg_exprs = [
                F.max_by(c, "_part").alias(c)
                for c in changes_df.columns
                if c not in key
            ]
            latest_df = changes_df.groupBy(*key).agg(*agg_exprs).drop("_part")
        unchanged_df = base_df.alias("old").join(
            changes_df.select(*key).alias("new"),
            null_safe_equal("old", "new", key),
            "left_anti",
        )
        return unchanged_df.unionByName(latest_df)


def format_schema(df: DataFrame) -> str:
    """Format a DataFrame's schema as a DDL string: `name type, name type, ...`."""
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
