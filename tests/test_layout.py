"""Tests that single-key reports skip most row groups when filtering on either key of a link table."""

import pyarrow.parquet as pq
import pytest

from tests.support import collect_sorted_rows, count_scanned_rows
from watchstats import Database, commit, open_database
from watchstats.jobs.upkeep import export_store
from watchstats.operators import reports
from watchstats.operators.integrity import apply_defaults
from watchstats.operators.table_functions import register_reports
from watchstats.sources import layout
from watchstats.sources.tables import append_rows

ROWS, GROUP_ROWS = 100_000, 1_000


def facts(spark):
    """Generate link rows in random order, about five per key, with a third skewed to movie 0."""
    return spark.range(ROWS).selectExpr(
        "pmod(xxhash64(id), 20000) AS user_id",
        "pmod(xxhash64(id), 20000) AS actor_id",
        "if(id % 3 = 0, 0, pmod(xxhash64(-id), 15000)) AS movie_id",
        "30 AS seen_min",
        "date(NULL) AS watch_date",
        "int(id % 11) AS rate",
    )


@pytest.fixture(scope="module")
def databases(spark, tmp_path_factory):
    """Return an unsorted database and a copy committed to a store with small row groups."""
    people_df = spark.range(20_000).selectExpr(
        "id", "'A' AS first_name", "'B' AS last_name"
    )
    movies_df = people_df.selectExpr(
        "id", "string(id) AS name", "0L AS director_id", "0L AS producer_id"
    )
    table_dfs = dict.fromkeys(["users", "actor", "director"], people_df)
    table_dfs |= dict.fromkeys(["movie", "producer"], movies_df)
    table_dfs |= dict.fromkeys(layout.LAYOUTS, facts(spark))
    db = Database.of(spark)
    for table, df in table_dfs.items():
        db = db.put(**{table: apply_defaults(df, table).select(db[table].columns)})
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(layout, "ROW_GROUP_ROWS", GROUP_ROWS)
        return db, commit(db, str(tmp_path_factory.mktemp("store")))


@pytest.mark.parametrize(
    ("report", "tables"),
    [
        (reports.movie_viewers, ["user_movie"]),
        (reports.watch_history, ["user_movie"]),
        (reports.rated_history, ["user_movie", "movie_rate"]),
        (reports.favorite_genre, ["user_movie"]),
        (reports.actor_filmography, ["movie_actor"]),
    ],
)
def test_point_lookup_skips_most_row_groups(spark, databases, report, tables):
    unsorted_db, stored_db = databases
    register_reports(stored_db)
    for result_df in (
        report(stored_db, 7_777),
        spark.sql(f"SELECT * FROM {report.__name__}(7777)"),
    ):
        assert (
            collect_sorted_rows(result_df)
            == collect_sorted_rows(report(unsorted_db, 7_777))
            != []
        )
        assert all(
            0 < count_scanned_rows(result_df, table) <= 0.12 * ROWS for table in tables
        )


def test_large_append_is_range_partitioned_and_splits_hot_key(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "ONE_FILE_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = facts(session)
    df = df.withColumn("user_id", df.user_id * (df.movie_id > 0).cast("int"))
    append_rows(df, str(tmp_path), "user_movie")
    files = [pq.read_table(path) for path in sorted(tmp_path.glob("*.parquet"))]
    keys = [
        (row["user_id"], row["movie_id"]) for file in files for row in file.to_pylist()
    ]
    assert keys == collect_sorted_rows(df, "user_id", "movie_id")
    assert max(map(len, files)) < ROWS / 4


def test_exported_table_lookup_skips_row_groups_on_either_key(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "ROW_GROUP_ROWS", GROUP_ROWS)
    ratings_df = facts(spark).select("user_id", "movie_id", "rate")
    store = str(tmp_path / "store")
    export_dir = str(tmp_path / "export")
    commit(Database(spark).put(movie_rate=ratings_df), store)
    export_store(spark, store, export_dir)
    for predicate in ("user_id = 77", "movie_id = 77"):
        result_df = open_database(spark, export_dir)["movie_rate"].filter(predicate)
        assert collect_sorted_rows(result_df) == collect_sorted_rows(
            ratings_df.filter(predicate)
        )
        assert 0 < count_scanned_rows(result_df, "movie_rate") <= 0.12 * ROWS
