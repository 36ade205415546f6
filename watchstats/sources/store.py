"""A store of Parquet tables with atomic multi-table commits.

A load updates facts, totals, the log and the rejects, and Parquet has no multi-table transactions.
So every write goes to a new folder `<store>/<table>/<random name>`, and a small manifest,
`<store>/_commits/<number>.json`, then lists the folders that make up each table. A job that
fails before writing the manifest has no visible effect. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import replace
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

from watchstats.database import Commit, Database, Part, Table
from watchstats.plans.concurrency import map_together
from watchstats.schema import EXPORTED_TABLES, TABLES, to_ddl, get_exported_fields
from watchstats.sources.files import Location
from watchstats.sources.layout import write_rows
from watchstats.sources.tables import table_path, verify_files

# Maps each subscribed session to its store's root path and its post-commit callback.
_subscribers: WeakKeyDictionary[SparkSession, tuple[str, Callable[[Database], None]]]
_subscribers = WeakKeyDictionary()


def open_database(spark: SparkSession, folder: str, verify: bool = False) -> Database:
    """Open a folder as a store at its latest commit, or as an export of `<table>.parquet` files.

    With `verify`, every file of an export is first validated against the declared schemas.
    """
    return read_store(spark, folder) or _read_export(spark, folder, verify)


def open_store(spark: SparkSession, folder: str) -> Database:
    """Open a store at its latest commit. Unlike `open_database`, this rejects an export."""
    if db := read_store(spark, folder):
        return db
    raise FileNotFoundError(f"{folder} holds no store")


def read_store(
    spark: SparkSession, folder: str, version: int | None = None
) -> Database | None:
    """Read a store at `version` (default: latest). Return None if it has no commits yet."""
    version = version or _get_latest_version(spark, folder)
    if not version:
        return None
    root = Location(spark, folder).absolute()
    manifest = json.loads(_commit_file(spark, root, version).read_text())
    tables = {
        name: Table(
            table["schema"],
            tuple(
                Part(_resolve(root, p["path"]), tuple(p["key"])) for p in table["parts"]
            ),
        )
        for name, table in manifest["tables"].items()
    }
    return Database(spark, tables, manifest["marks"], Commit(root, version))


def write_changes(
    db: Database, folder: str, table_names: Iterable[str] | None = None
) -> Database:
    """Write pending rows of the given tables (default: all). Readers see them only on commit."""
    root = Location(db.spark, folder).absolute()

    def write_part(part_ref: tuple[str, int]) -> Part:
        name, index = part_ref
        part = db.tables[name].parts[index]
        path = f"{root}/{name}/{uuid.uuid4().hex}"
        write_rows(part.rows, path, name)
        return Part(path, part.key)

    parts = {name: list(table.parts) for name, table in db.tables.items()}
    pending = [
        (name, index)
        for name in (parts if table_names is None else table_names)
        for index, part in enumerate(parts[name])
        if not part.written
    ]
    for (name, index), part in zip(
        pending, map_together(db.spark, write_part, pending)
    ):
        parts[name][index] = part
    tables = {
        name: Table(table.schema, tuple(parts[name]))
        for name, table in db.tables.items()
    }
    return replace(db, tables=tables)


def commit(db: Database, folder: str) -> Database:
    """Commit `db` to the store in `folder`, and return it backed by the written files.

    Files from an export are referenced, not copied; use `Database.rewrite` for a self-contained
    store. Files from another store are copied, since they may later be deleted there. A store
    supports one writer at a time: if it has a newer commit than the one `db` was read from, this
    raises `FileExistsError` and commits nothing.
    """
    root = Location(db.spark, folder).absolute()
    is_same_store = db.origin and db.origin.folder == root
    version = 1 + (
        db.origin.version if is_same_store else _get_latest_version(db.spark, root)
    )
    if db.origin and not is_same_store:
        db = replace(
            db, tables={name: _copy_from_origin(db, name) for name in db.tables}
        )
    db = write_changes(db, root)
    tables = {
        name: {
            "schema": table.schema,
            "parts": [
                {"path": part.rows.removeprefix(f"{root}/"), "key": part.key}
                for part in table.parts
            ],
        }
        for name, table in db.tables.items()
    }
    manifest = json.dumps({"tables": tables, "marks": db.marks}, indent=1)
    _commit_file(db.spark, root, version).create_text(manifest)
    db = replace(db, origin=Commit(root, version))
    for session, (subscribed_root, on_commit) in list(_subscribers.items()):
        if subscribed_root == root and session.sparkContext is db.spark.sparkContext:
            on_commit(replace(db, spark=session))
    return db


def subscribe_to_store(
    spark: SparkSession, folder: str, on_commit: Callable[[Database], None]
) -> None:
    """Call `on_commit` whenever this application commits to the store.

    A session can subscribe to only one store at a time.
    """
    _subscribers[spark] = Location(spark, folder).absolute(), on_commit


def unsubscribe_from_store(spark: SparkSession) -> None:
    _subscribers.pop(spark, None)


def list_unreferenced_folders(spark: SparkSession, folder: str) -> list[str]:
    """List the data folders that the store's latest commit does not reference.

    They contain superseded tables and uncommitted writes from interrupted jobs. They are safe to
    delete once no job is writing to the store and no reader needs an earlier commit.
    """
    db = open_store(spark, folder)
    root = db.origin.folder
    referenced_paths = {
        part.rows for table in db.tables.values() for part in table.parts
    }
    existing_paths = [
        f"{root}/{table}/{name}"
        for table in db.tables
        for name in Location(spark, f"{root}/{table}").names("*")
    ]
    return [path for path in existing_paths if path not in referenced_paths]


def _copy_from_origin(db: Database, name: str) -> Table:
    table = db.tables[name]
    origin_prefix = f"{db.origin.folder}/{name}/"
    end_indices = [
        i
        for i, p in enumerate(table.parts, 1)
        if p.written and p.rows.startswith(origin_prefix)
    ]
    if not end_indices:
        return table
    return Table(
        table.schema,
        (
            Part(db.rows_in(name, slice(end_indices[-1]))),
            *table.parts[end_indices[-1] :],
        ),
    )


def _read_export(spark: SparkSession, folder: str, verify: bool) -> Database:
    location = Location(spark, folder)
    root = location.absolute()
    file_names = location.names(f"{{{','.join(EXPORTED_TABLES)}}}.parquet")
    if not file_names:
        raise FileNotFoundError(f"{folder} holds neither a store nor exported tables")
    paths = {
        name: table_path(root, name)
        for name in EXPORTED_TABLES
        if f"{name}.parquet" in file_names
    }
    if verify:
        map_together(spark, lambda name: verify_files(spark, paths[name], name), paths)
    tables = {
        name: Table(to_ddl(get_exported_fields(name)), (Part(paths[name]),))
        for name in paths
    }
    return Database(spark, {**tables, "user_log": Table(to_ddl(TABLES["user_log"]))})


def _resolve(root: str, path: str) -> str:
    """Resolve a manifest path. Paths inside a store are relative so that it can be moved."""
    return path if ":/" in path else f"{root}/{path}"


def _commit_file(spark: SparkSession, root: str, version: int) -> Location:
    return Location(spark, f"{root}/_commits/{version:010d}.json")


def _get_latest_version(spark: SparkSession, folder: str) -> int:
    latest = Location(spark, f"{folder}/_commits").names("*.json", last=1)
    return int(latest[0].removesuffix(".json")) if latest else 0
