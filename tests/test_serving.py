"""Test reports served as SQL table functions over a store that is receiving loads."""

import pytest

from tests.datasets import make_movie, sequence_calls, user, write_export
from tests.support import assert_matches_sql, collect_sorted_rows, count_scanned_rows
from watchstats import commit, open_database
from watchstats.jobs import loads, serving, serving_sql
from watchstats.operators.table_functions import (
    REPORT_KEYS,
    register_reports,
    serve_reports,
)

TOTALS_REPORT_ARGUMENTS = {
    "director_filmography": "1",
    "actor_filmography": "1",
    "producer_catalog": "1",
    "genre_catalog": "'drama'",
}


@pytest.fixture(scope="module")
def store(spark, odd, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("store"))
    loads.create_store(spark, odd, folder)
    return folder


@pytest.mark.concurrent
@pytest.mark.parametrize("dataset", ["small", "odd", "empty"])
def test_results_before_and_after_load_match_reference_sql(spark, datasets, dataset):
    result = serving.compare_served_reports(spark, datasets[dataset])
    assert_matches_sql(
        result, datasets[dataset], serving_sql.REPORT_TOTALS_BEFORE_AND_AFTER_LOAD
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("source", ["store", "export"])
def test_filmographies_and_catalogs_do_not_scan_watches_or_ratings(
    spark, odd, store, source
):
    if source == "store":
        serve_reports(spark, store)
    else:
        register_reports(open_database(spark, odd))
    for report, key in TOTALS_REPORT_ARGUMENTS.items():
        result = spark.sql(f"SELECT * FROM {report}({key})")
        assert result.collect()
        assert (
            count_scanned_rows(result, "user_movie")
            == count_scanned_rows(result, "movie_rate")
            == 0
        )


def test_unknown_or_null_key_returns_no_rows(spark, store):
    queries = (
        f"SELECT 1 FROM {name}({key})"
        for name in REPORT_KEYS
        for key in ("NULL", "'404'")
    )
    assert serving.serve_reports(
        spark.newSession(), store, " UNION ALL ".join(queries)
    ).isEmpty()


def test_reports_refresh_after_load_and_earlier_query_keeps_its_snapshot(
    spark, tmp_path
):
    ratings = sequence_calls([{"user_id": 1, "movie_ids": [1], "rates": [9]}])
    tables = {
        "users": [user(1)],
        "movie": [make_movie(1, genre="war")],
        "movie_rate": [(1, 1, 6)],
    }
    export = write_export(tmp_path / "in", **tables, rating_calls=ratings)
    folder = str(tmp_path)
    commit(open_database(spark, export), folder)
    with pytest.raises(ValueError, match="totals"):
        serve_reports(spark, folder)
    loads.create_store(spark, export, folder)

    session = spark.newSession()
    query = "SELECT rate FROM genre_catalog('war')"
    initial_snapshot = serve_reports(session, folder)
    before_load_df = session.sql(query)
    loads.load_batch(spark, folder, export, "Monday")
    assert collect_sorted_rows(before_load_df) == [(6.0,)] and collect_sorted_rows(
        session.sql(query)
    ) == [(7.5,)]

    register_reports(initial_snapshot)
    commit(open_database(spark, folder), folder)
    assert collect_sorted_rows(session.sql(query)) == [(6.0,)]
