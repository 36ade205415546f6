"""Calls waiting on a missing parent row can be listed and expired without data loss."""

from datetime import UTC, date, datetime, timedelta

from tests.datasets import make_movie, user
from tests.support import create_database, create_df, collect_sorted_rows
from watchstats import Database, commit, open_database
from watchstats.jobs import upkeep
from watchstats.operators.loads import retry_rejects
from watchstats.operators.waiting_calls import HELD_ACCOUNTS, apply_or_hold

CUTOFF = date(2024, 2, 8)
MIDNIGHT = datetime(2024, 2, 8, tzinfo=UTC)
JUST_BEFORE_CUTOFF = MIDNIGHT - timedelta(seconds=1)


def test_expired_calls_are_rejected_and_can_be_retried(spark, tmp_path):
    calls = [
        (1, JUST_BEFORE_CUTOFF, 1, [1, 9, 1], [5, 6, 7]),
        (2, MIDNIGHT, 2, [9], [8]),
        (3, MIDNIGHT, 7, [1], [9]),
    ]
    store = str(tmp_path)
    db = create_database(spark, users=[user(1), user(2)], movie=[make_movie(1)])
    db = apply_or_hold(db, {"rating_calls": create_df(spark, "rating_calls", calls)})
    commit(db.put(**{HELD_ACCOUNTS: db["users"]}), store)
    assert collect_sorted_rows(upkeep.waiting_calls(spark, store)) == [
        ("movie_rate", "movie_id", 9, 2, JUST_BEFORE_CUTOFF),
        ("movie_rate", "user_id", 7, 1, MIDNIGHT),
    ]

    assert collect_sorted_rows(upkeep.expire_waiting_calls(spark, store, CUTOFF)) == [
        ("movie_rate", "reference", 1, 1, 1),
        ("movie_rate", "skipped", 1, 1, 1),
    ]
    assert upkeep.expire_waiting_calls(spark, store, CUTOFF).isEmpty()
    db = open_database(spark, store)
    assert collect_sorted_rows(db["waiting_movie_rate"], "seq") == [(2,), (3,)]
    assert collect_sorted_rows(db[HELD_ACCOUNTS], "id") == [(2,)]

    retried_db = retry_rejects(
        db.append("movie", create_df(spark, "movie", [make_movie(9)]))
    )
    assert collect_sorted_rows(retried_db["movie_rate"]) == [
        (1, 1, 5),
        (1, 1, 7),
        (1, 9, 6),
    ]


def test_store_without_streaming_writes_has_no_waiting_calls(spark, tmp_path):
    commit(Database.of(spark), str(tmp_path))
    assert upkeep.waiting_calls(spark, str(tmp_path)).isEmpty()
    assert upkeep.expire_waiting_calls(spark, str(tmp_path), CUTOFF).isEmpty()
