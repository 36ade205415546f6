"""Tests for each load's validation rules and resulting tables. All accounts are synthetic."""

from datetime import date
from functools import reduce

import pytest

from tests.datasets import (
    make_movie,
    sequence_calls,
    generate_edge_case_tables,
    make_person,
    user,
    write_export,
)
from tests.support import create_database, create_df, collect_sorted_rows
from watchstats import commit, open_database
from watchstats.jobs import loads as jobs
from watchstats.operators import loads
from watchstats.operators.totals import store_totals
from watchstats.schema import FEEDS, TABLES, get_column_names
from watchstats.sources.tables import read_feeds


@pytest.fixture(scope="module")
def db(spark, tmp_path_factory):
    initial_db = create_database(
        spark,
        users=[user(1), user(5_000_000_000)],
        director=[make_person(1)],
        actor=[make_person(1), make_person(2)],
        producer=[(1, "Studio", None)],
        movie=[make_movie(1), make_movie(2), make_movie(3)],
        user_movie=[(1, 1, 30, None)],
        movie_rate=[(1, 1, 6)] * 3 + [(1, 3, 9)],
    )
    return commit(
        store_totals(initial_db, "attendee", "rate"),
        str(tmp_path_factory.mktemp("store")),
    )


def test_rejected_signup_consumes_id_without_reserving_email(spark, db):
    signups = [
        {"email": "new@example.com", "age": 0},
        {"email": "new@example.com"},
        {"email": "NEW@example.com", "first_name": "é" * 100},
        {"email": "new@example.com"},
        {"email": "user1@example.com"},
        {"email": None, "first_name": "é" * 51},
    ]
    calls_df = create_df(
        spark, "user_calls", sequence_calls(signups, kind="add_user", **make_person(0))
    )
    result = loads.add_users(db, calls_df)
    expected_rules = ["domain", None, None, "unique", "unique", "length"]
    assert collect_sorted_rows(result.judged, "id", "rule") == list(
        enumerate(expected_rules, 5_000_000_001)
    )
    assert result.db["users"].count() == 4 and result.db["rejected_users"].count() == 4

    next_calls_df = create_df(
        spark, "user_calls", sequence_calls([user(9)], kind="add_user")
    )
    assert collect_sorted_rows(
        loads.add_users(result.db, next_calls_df).accepted, "id"
    ) == [(5_000_000_007,)]


def test_add_cast_is_atomic_per_call(spark, db):
    casts = [{"actor_ids": ids} for ids in ([1, 1, 2], [1, 9, None], [], None)]
    calls_df = create_df(
        spark, "catalog_calls", sequence_calls(casts, kind="add_cast", movie_id=2)
    )
    result = loads.add_cast(db, calls_df)
    assert collect_sorted_rows(result.db["movie_actor"]) == [(2, 1), (2, 1), (2, 2)]
    assert collect_sorted_rows(
        result.db["rejected_movie_actor"], "seq", "pos", "rule"
    ) == [
        (20, 1, "reference"),
        (20, 2, "reference"),
        (20, 3, "reference"),
        (40, 0, "not_null"),
    ]


def test_watches_before_first_violation_are_accepted_logged_and_counted(spark, db):
    watches = [
        {
            "movie_ids": [1, 1, 2, 1],
            "seen_mins": [5, 500],
            "watch_dates": ["2020-01-01"],
        },
        {
            "movie_ids": [2],
            "seen_mins": [5],
            "watch_dates": ["2020-01-01", "2020-13-01"],
        },
    ]
    result = loads.add_watches(
        db, create_df(spark, "watch_calls", sequence_calls(watches, user_id=1))
    )
    assert collect_sorted_rows(result.accepted, "seen_min", "watch_date") == [
        (5, date(2020, 1, 1)),
        (500, None),
    ]
    assert collect_sorted_rows(result.rejected, "rule") == [
        ("bad_date",),
        ("not_null",),
        ("skipped",),
    ]
    assert (
        collect_sorted_rows(result.db["user_log"])
        == [(1, 1, "watch", date(2024, 2, 1))] * 2
    )
    assert collect_sorted_rows(result.db["movie"], "id", "attendee") == [
        (1, 3),
        (2, 0),
        (3, 0),
    ]


def test_add_ratings_recomputes_only_affected_movies_from_exact_scores(spark, db):
    calls_df = spark.sql(
        "SELECT 1L AS seq, 1L AS user_id, array(1L, 2L, 2L) AS movie_ids, array(7, 11, 8) AS rates"
    )
    result = loads.add_ratings(db, calls_df, as_of=date(2030, 1, 1))
    assert collect_sorted_rows(result.db["movie"], "id", "rate") == [
        (1, 6.3),
        (2, 0.0),
        (3, 9.0),
    ]
    assert collect_sorted_rows(result.db["user_log"]) == [
        (1, 1, "rate", date(2030, 1, 1))
    ]


def test_retry_counts_late_arriving_movie_ratings_once_and_stops_at_invalid_row(
    spark, db, tmp_path
):
    ratings = [{"user_id": 1, "movie_ids": [2, 4, 2, 2, 2], "rates": [4, 9, 7, 11, 10]}]
    initial_db = loads.add_ratings(
        db, create_df(spark, "rating_calls", sequence_calls(ratings))
    ).db
    movie_calls_df = create_df(
        spark, "catalog_calls", sequence_calls([make_movie(4)], kind="add_movie")
    )
    commit(loads.add_movies(initial_db, movie_calls_df).db, str(tmp_path))
    for _ in range(2):
        remaining_rejects_df = jobs.retry_rejects(spark, str(tmp_path))
        assert collect_sorted_rows(remaining_rejects_df, "rule", "rows") == [
            ("domain", 1),
            ("skipped", 1),
        ]
    retried_db = open_database(spark, str(tmp_path))
    assert collect_sorted_rows(retried_db["movie"], "id", "rate") == [
        (1, 6.0),
        (2, 5.5),
        (3, 9.0),
        (4, 9.0),
    ]
    assert collect_sorted_rows(retried_db["user_log"], "movie_id") == [(2,), (2,), (4,)]


def test_incremental_loads_match_full_load_with_recomputed_totals(spark, odd, tmp_path):
    export_db = open_database(spark, odd)
    feeds = read_feeds(spark, odd, "watch_calls", "rating_calls")
    full_load_db = store_totals(
        loads.load_dataset(export_db, feeds), "attendee", "rate"
    )
    incremental_db = commit(store_totals(export_db, "attendee", "rate"), str(tmp_path))
    for predicate in ("seq >= 90000", "seq < 90000"):
        batch = {name: feed_df.filter(predicate) for name, feed_df in feeds.items()}
        incremental_db = commit(
            loads.load_dataset(incremental_db, batch), str(tmp_path)
        )
    for table in (
        "movie",
        "user_movie",
        "movie_rate",
        "user_log",
        "rejected_movie_rate",
    ):
        assert collect_sorted_rows(incremental_db[table]) == collect_sorted_rows(
            full_load_db[table]
        )


def test_loading_children_before_parents_matches_ordered_load_after_retry(
    spark, tmp_path
):
    tables = generate_edge_case_tables()
    for movie_id in range(30, 130):
        call = {
            "seq": 10**6 + movie_id,
            "movie_ids": [movie_id, 0],
            "seen_mins": [5, 5],
            "rates": [3, 8],
        }
        for feed in ("watch_calls", "rating_calls"):
            tables[feed] += sequence_calls([call], user_id=1)
    export_dir = write_export(tmp_path, **tables)
    export_db = open_database(spark, export_dir)
    feeds = read_feeds(spark, export_dir, *FEEDS)
    catalog_df = feeds["catalog_calls"]
    children_first = [
        {name: feeds[name] for name in ("watch_calls", "rating_calls")}
        | {"catalog_calls": catalog_df.filter("kind IN ('add_cast', 'add_movie')")},
        {"user_calls": feeds["user_calls"]}
        | {"catalog_calls": catalog_df.filter("kind NOT IN ('add_cast', 'add_movie')")},
    ]
    out_of_order_db = reduce(loads.load_dataset, children_first, export_db)
    retried_db = loads.retry_rejects(out_of_order_db)
    ordered_db = loads.load_dataset(export_db, feeds)
    for table in ("movie", "movie_actor", "user_movie", "movie_rate"):
        assert out_of_order_db[table].count() < retried_db[table].count()
    for table in ordered_db.tables:
        assert collect_sorted_rows(retried_db[table]) == collect_sorted_rows(
            ordered_db[table]
        )


@pytest.mark.concurrent
@pytest.mark.parametrize("job", [jobs.create_store, jobs.load_dataset])
def test_rerun_overwrites_store_and_materializes_all_tables(spark, odd, tmp_path, job):
    def run_job():
        job(spark, odd, str(tmp_path))
        return open_database(spark, str(tmp_path))

    first_db, second_db = run_job(), run_job()
    for table in TABLES:
        assert second_db[table].columns == get_column_names(table)
        assert collect_sorted_rows(second_db[table]) == collect_sorted_rows(
            first_db[table]
        )
        assert all(
            f"{tmp_path}/{table}/" in file for file in second_db[table].inputFiles()
        )
