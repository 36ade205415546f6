"""Tests for repair and erasure on tables small enough to verify by hand. All accounts are synthetic."""

from datetime import date

from tests.datasets import make_movie, sequence_calls, make_person, user, write_export
from tests.support import collect_sorted_rows
from watchstats import open_database
from watchstats.jobs import cleanup, loads
from watchstats.schema import TABLES


def test_repair_cascades_to_dependent_rows_and_is_idempotent(spark, tmp_path):
    shared_email = "shared@example.com"
    export_dir = write_export(
        tmp_path / "export",
        users=[
            user(1, email=shared_email, age=0),
            user(2, email=shared_email),
            user(3, email=shared_email),
        ],
        director=[make_person(1), make_person(2, bio="x" * 501, age=0)],
        producer=[(1, "Studio")],
        movie=[
            make_movie(1),
            make_movie(2, director_id=2),
            make_movie(3, director_id=2, producer_id=9),
        ],
        user_movie=[(2, 1, 30), (2, 1, 30), (2, 2, 30), (3, 1, 30), (9, 1, 0)],
        movie_rate=[(2, 1, 7), (3, 1, 0)],
    )
    first_store = str(tmp_path / "first")
    second_store = str(tmp_path / "second")
    outcomes = collect_sorted_rows(cleanup.repair_store(spark, export_dir, first_store))
    db = open_database(spark, first_store)
    assert ("movie", "kept", 1, 2, 7.0) in outcomes and db["user_log"].count() == 3
    assert collect_sorted_rows(db["quarantined_users"], "id", "outcome") == [
        (1, "domain"),
        (3, "unique"),
    ]
    assert collect_sorted_rows(db["quarantined_director"], "id", "outcome") == [
        (2, "length")
    ]
    assert collect_sorted_rows(db["quarantined_movie"], "id", "outcome") == [
        (2, "cascade"),
        (3, "reference"),
    ]
    assert ("user_movie", "cascade", 2, None, None) in outcomes
    rerun_outcomes = collect_sorted_rows(
        cleanup.repair_store(spark, first_store, second_store)
    )
    assert rerun_outcomes == [row for row in outcomes if row[1] == "kept"]


def test_erasure_deletes_user_rows_and_prevents_id_reuse(spark, tmp_path):
    before_cutoff = date(2023, 1, 31)
    cutoff = date(2023, 2, 1)
    subscription_flags = {1: True, 2: None, 3: False, 4: False, 5: False, 6: False}
    export_dir = write_export(
        tmp_path / "export",
        users=[
            user(user_id, is_subscribed=flag)
            for user_id, flag in subscription_flags.items()
        ],
        movie=[make_movie(1), make_movie(2)],
        user_movie=[
            (3, 1, 9, cutoff),
            (4, 99, 9, None),
            (5, 1, 9, before_cutoff),
            (77, 1, 9, before_cutoff),
        ],
        movie_rate=[(1, 1, 8), (5, 1, 1), (6, 2, 5)],
        rating_calls=sequence_calls([{"user_id": 5, "movie_ids": [1], "rates": [11]}]),
    )
    store, erased_store, rerun_store = (
        str(tmp_path / name) for name in ("store", "erased", "again")
    )
    loads.create_store(spark, export_dir, store)
    loads.load_batch(spark, store, export_dir, "first")
    totals = collect_sorted_rows(
        cleanup.erase_dormant_users(spark, store, erased_store, cutoff)
    )
    assert totals == [(1, 3, 4.5, 2, 8.0, 3), (2, 0, 5.0, 0, 0.0, 0)]

    cleanup.erase_dormant_users(spark, erased_store, rerun_store, cutoff)
    db = open_database(spark, erased_store)
    rerun_db = open_database(spark, rerun_store)
    assert collect_sorted_rows(db["users"], "id") == [(1,), (2,), (3,), (4,)]
    assert db["rejected_movie_rate"].isEmpty() and db.marks["last_id.users"] == 6
    assert all(
        collect_sorted_rows(db[table]) == collect_sorted_rows(rerun_db[table])
        for table in TABLES
    )
