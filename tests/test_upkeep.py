"""Store lifecycle tests: creation, batch loads, reconciliation, export and compaction."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.datasets import make_movie, sequence_calls, user
from tests.support import (
    create_database,
    create_df,
    normalize_rows,
    read_records,
    collect_sorted_rows,
)
from watchstats import commit, open_database
from watchstats.jobs import loads, upkeep
from watchstats.operators.audit import stale_totals
from watchstats.operators.loads import add_ratings
from watchstats.operators.totals import store_totals
from watchstats.schema import MOVIE_AGGREGATE_COLUMNS


@pytest.fixture(scope="module")
def store(spark, small, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("store"))
    loads.create_store(spark, small, store_dir)
    loads.load_batch(spark, store_dir, calls=small, batch="first")
    return store_dir


def test_load_batch_is_idempotent(spark, small, store):
    origin_before = open_database(spark, store).origin
    rejects_df = loads.load_batch(spark, store, calls=small, batch="first")
    assert open_database(spark, store).origin == origin_before
    assert ("user_calls", "unique") in collect_sorted_rows(
        rejects_df, "table_name", "rule"
    )


def test_totals_and_log_match_fact_tables_after_batch_load(spark, store):
    db = open_database(spark, store)
    assert db["user_log"].count() == db["user_movie"].count() + db["movie_rate"].count()
    assert upkeep.reconcile_totals(spark, store).collect() == []


def test_detects_stale_total(spark, store):
    db = open_database(spark, store)
    movie_id, attendee = db["movie"].select("id", "attendee").first()
    drifted_df = db["movie"].withColumn(
        "attendee", F.expr(f"attendee + int(id = {movie_id})")
    )
    stale_df = stale_totals(db.put(movie=drifted_df))
    assert collect_sorted_rows(stale_df, "id", "stored_attendee", "attendee") == [
        (movie_id, attendee + 1, attendee)
    ]


def test_repair_totals_includes_directly_appended_facts(spark, tmp_path):
    store_dir = str(tmp_path)
    db = create_database(
        spark,
        users=[user(1)],
        movie=[make_movie(1), make_movie(2)],
        movie_rate=[(1, 1, 4)],
    )
    db = store_totals(db, *MOVIE_AGGREGATE_COLUMNS)
    commit(
        db.append("movie_rate", create_df(spark, "movie_rate", [(1, 1, 9)])), store_dir
    )
    assert collect_sorted_rows(upkeep.repair_totals(spark, store_dir)) == [
        (1, 0, 4.0, 0, 6.5)
    ]

    new_calls = sequence_calls([{"user_id": 1, "movie_ids": [1], "rates": [8]}])
    repaired_db = open_database(spark, store_dir)
    assert collect_sorted_rows(repaired_db["movie"], "id", "rate") == [
        (1, 6.5),
        (2, 0.0),
    ]
    load = add_ratings(repaired_db, create_df(spark, "rating_calls", new_calls))
    assert collect_sorted_rows(load.db["movie"], "id", "rate") == [(1, 7.0), (2, 0.0)]


def test_export_writes_plain_parquet_and_does_not_overwrite(spark, store, tmp_path):
    row_counts = dict(upkeep.export_store(spark, store, str(tmp_path)).collect())
    db = open_database(spark, store)
    assert row_counts == {name: len(read_records(tmp_path, name)) for name in db.tables}
    assert normalize_rows(
        row.values() for row in read_records(tmp_path, "movie")
    ) == collect_sorted_rows(db["movie"])
    with pytest.raises(AnalysisException, match="already exists"):
        upkeep.export_store(spark, store, str(tmp_path))


def test_compaction_preserves_rows_and_frees_old_directories(spark, store):
    db_before = open_database(spark, store)
    freed_dirs = {path for (path,) in upkeep.compact_store(spark, store).collect()}
    db_after = open_database(spark, store)
    for name in ("users", "movie", "user_movie", "user_log"):
        assert len(db_after.tables[name].parts) == 1
        assert collect_sorted_rows(db_after[name]) == collect_sorted_rows(
            db_before[name]
        )
        assert {part.rows for part in db_before.tables[name].parts} <= freed_dirs
        assert db_after.tables[name].parts[0].rows not in freed_dirs
