import json
import shutil
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.datasets import build_arrow_table
from tests.support import (
    create_df,
    normalize_rows,
    get_physical_plan,
    collect_sorted_rows,
)
from watchstats import Database, commit, open_database
from watchstats.jobs import loads
from watchstats.sources import store, tables
from watchstats.sources.call_files import read_call_files, write_call_files
from watchstats.sources.tables import SchemaMismatchError
from watchstats.streaming import sinks


def pairs(spark, values_sql):
    return spark.sql(
        f"SELECT string(key) AS key, value FROM VALUES {values_sql} AS t(key, value)"
    )


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ({"id": [1]}, "name is missing"),
        ({"id": ["1"], "name": ["A"]}, "id is string, not bigint"),
    ],
)
def test_read_table_rejects_schema_mismatch(spark, tmp_path, columns, complaint):
    pq.write_table(pa.table(columns), tmp_path / "part.parquet")
    with pytest.raises(SchemaMismatchError, match=complaint):
        tables.read_table(spark, str(tmp_path), "producer")


def test_read_table_resolves_by_name_and_allows_missing_optional_column(
    spark, tmp_path
):
    pq.write_table(
        pa.table({"name": ["A"], "note": ["x"], "id": [1]}), tmp_path / "part.parquet"
    )
    assert collect_sorted_rows(tables.read_table(spark, str(tmp_path), "producer")) == [
        (1, "A", None)
    ]


def test_verify_files_identifies_file_missing_required_column(spark, tmp_path):
    pq.write_table(build_arrow_table("producer", [(1, "A")]), tmp_path / "a.parquet")
    pq.write_table(build_arrow_table("producer", [(2, None)]), tmp_path / "b.parquet")
    tables.verify_files(spark, str(tmp_path), "producer")
    pq.write_table(pa.table({"id": [3]}), tmp_path / "c.parquet")
    with pytest.raises(SchemaMismatchError, match=r"c\.parquet"):
        tables.verify_files(spark, str(tmp_path), "producer")


def test_append_resolves_by_name_and_preserves_duplicates_and_existing_files(
    spark, tmp_path
):
    credits = create_df(spark, "movie_actor", [(1, 2), (1, 2)])
    path = str(tmp_path)
    tables.append_rows(credits, path, "movie_actor")
    old_files = set(tmp_path.glob("*.parquet"))
    tables.append_rows(credits.select("actor_id", "movie_id"), path, "movie_actor")
    assert (
        collect_sorted_rows(tables.read_table(spark, path, "movie_actor"))
        == [(1, 2)] * 4
    )
    assert old_files < set(tmp_path.glob("*.parquet"))
    with pytest.raises(SchemaMismatchError):
        tables.append_rows(credits.drop("actor_id"), path, "movie_actor")


@pytest.mark.concurrent
@pytest.mark.parametrize("feed", ["watch_calls", "catalog_calls"])
def test_calls_round_trip_through_json(spark, odd, tmp_path, feed):
    calls = tables.read_calls(spark, odd, feed)
    write_call_files(calls, str(tmp_path), feed)
    parsed, quarantine = read_call_files(spark, str(tmp_path), feed)
    assert parsed.dtypes == calls.dtypes and collect_sorted_rows(
        parsed
    ) == collect_sorted_rows(calls)
    assert quarantine.isEmpty()


def test_malformed_lines_are_quarantined_verbatim(spark, tmp_path):
    def make_line(**overrides):
        return json.dumps(
            {"seq": 1, "called_at": "2024-02-01T00:00:00Z", "user_id": 7} | overrides
        )

    # These malformed records are synthetic.
    malformed_lines = [
        make_line()[:-1],
        make_line() + " trailing text",
        f"{make_line()}, {make_line()}",
        f"[{make_line()}]",
        make_line().replace('"', "'"),
        make_line(seq=None),
        make_line(called_at=1706745600),
        make_line(called_at="yesterday"),
        make_line(user_id="7"),
        make_line(user_id=7.5),
        make_line(seen_mins="none"),
        make_line(seen_mins=[2**31]),
        make_line(watch_dates=[20240201]),
        "",
    ]
    valid_lines = [
        make_line(watch_dates=["no date", None]),
        make_line(seq=2, watch_dates=[], client="tv"),
    ]
    (tmp_path / "calls.jsonl").write_text("\n".join(malformed_lines + valid_lines))
    calls = loads.read_call_files(
        spark, str(tmp_path / "calls.jsonl"), str(tmp_path / "out")
    )
    assert collect_sorted_rows(calls, "seq", "watch_dates") == [
        (1, ["no date", None]),
        (2, []),
    ]
    quarantine = open_database(spark, str(tmp_path / "out"))["quarantine"]
    assert [text for (text,) in collect_sorted_rows(quarantine, "line")] == sorted(
        malformed_lines
    )


def test_written_changes_are_not_visible_until_commit(spark, tmp_path):
    folder = str(tmp_path)
    db = commit(Database(spark).put(a=pairs(spark, "('x', 1)")), folder)
    db = store.write_changes(db.append("a", pairs(spark, "('x', 1)")), folder)
    assert open_database(spark, folder)["a"].count() == 1
    commit(db, folder)
    assert open_database(spark, folder)["a"].count() == 2
    assert store.read_store(spark, folder, version=1)["a"].count() == 1


def test_upserts_replace_by_key_and_are_compacted_at_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "MAX_UPSERTS", 3)
    db = Database(spark).put(a=pairs(spark, "('x', 1), ('y', 1), (NULL, 1)"))
    db = db.upsert("a", pairs(spark, "('x', 2), (NULL, 2)"), ["key"])
    db = db.append("a", pairs(spark, "('z', 3)")).upsert(
        "a", pairs(spark, "('x', 4)"), ["key"]
    )
    commit(db, str(tmp_path))
    db = open_database(spark, str(tmp_path))
    assert collect_sorted_rows(db["a"]) == [(None, 2), ("x", 4), ("y", 1), ("z", 3)]
    assert sinks.compact_upserts(db, "a").tables == db.tables
    db = db.upsert("a", pairs(spark, "('z', 5)"), ["key"])
    db = commit(sinks.compact_upserts(db, "a"), str(tmp_path))
    assert collect_sorted_rows(db["a"]) == [(None, 2), ("x", 4), ("y", 1), ("z", 5)]
    assert len(db.tables["a"].parts) == 1


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    df = spark.range(50_000).selectExpr("id", "xxhash64(id) AS value")
    db = commit(Database(spark).put(a=df), str(tmp_path))
    (base_part,) = db.tables["a"].parts
    for batch in range(20):
        update_df = spark.sql(f"SELECT {batch % 7}L AS id, {batch}L AS value")
        db = commit(db.upsert("a", update_df, ["id"]), str(tmp_path))
    assert (
        db.tables["a"].parts[0] == base_part
        and get_physical_plan(db["a"]).count("FileScan") <= 3
    )
    assert collect_sorted_rows(db["a"].filter("id < 7")) == sorted(
        (n % 7, n) for n in range(13, 20)
    )
    assert db["a"].count() == 50_000


def test_stale_writer_cannot_overwrite_newer_commit(spark, tmp_path):
    db = commit(Database(spark).put(a=pairs(spark, "('x', 1)")), str(tmp_path))
    commit(db.append("a", pairs(spark, "('y', 2)")), str(tmp_path))
    with pytest.raises(FileExistsError):
        commit(db.append("a", pairs(spark, "('z', 3)")), str(tmp_path))
    assert collect_sorted_rows(open_database(spark, str(tmp_path))["a"]) == [
        ("x", 1),
        ("y", 2),
    ]
    (orphan_folder,) = store.list_unreferenced_folders(spark, str(tmp_path))
    assert collect_sorted_rows(spark.read.parquet(orphan_folder)) == [("z", 3)]


def test_copied_store_reads_its_own_files(spark, tmp_path):
    commit(Database(spark).put(a=pairs(spark, "('x', 1)")), str(tmp_path / "old"))
    shutil.copytree(tmp_path / "old", tmp_path / "new")
    table = open_database(spark, str(tmp_path / "new"))["a"]
    assert collect_sorted_rows(table) == [("x", 1)] and all(
        "/new/" in file for file in table.inputFiles()
    )


def test_store_supports_appends_on_top_of_date_partitioned_export(spark, tmp_path):
    watches = [(1, 2, 30, None), (1, 2, 30, date(2024, 1, 5))]
    df = create_df(spark, "user_movie", watches)
    df.write.partitionBy("watch_date").parquet(f"{tmp_path}/export/user_movie.parquet")
    db = open_database(spark, f"{tmp_path}/export", verify=True)
    db = commit(db.append("user_movie", df), f"{tmp_path}/store")
    assert collect_sorted_rows(db["user_movie"]) == normalize_rows(watches * 2)


def test_invalid_usage_raises_descriptive_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_database(spark, str(tmp_path))
    with pytest.raises(KeyError, match="no table 'film'"):
        Database.of(spark)["film"]
    with pytest.raises(ValueError, match="actor_id"):
        Database.of(spark).append(
            "movie_actor", spark.sql("SELECT 1L movie_id, '2' actor_id")
        )
