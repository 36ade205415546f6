"""Tests for replayed, partial and late-arriving JSON deliveries. All accounts are synthetic."""

import json
from datetime import date

import pytest

from tests.datasets import make_movie, sequence_calls, user, write_export
from tests.support import collect_sorted_rows
from watchstats import open_database
from watchstats.jobs import loads
from watchstats.operators.cleanup import erase_users
from watchstats.sources.deliveries import DeliveryChangedError
from watchstats.sources.files import Location

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)


def write_calls(path, calls, *extra_lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    lines = [
        *(json.dumps(call, default=str) for call in sequence_calls(calls)),
        *extra_lines,
    ]
    path.write_text("\n".join(lines))


def make_patch_call(user_id, **values):
    return {"kind": "patch_user", "user_id": user_id, **values}


def make_rating_call(score, user_id=1):
    return {"user_id": user_id, "movie_ids": [1], "rates": [score]}


def edits_apply_in_order_and_an_old_delivery_undoes_none(spark, folder, store):
    first_dir = folder / "first"
    second_dir = folder / "second"
    rename_and_revert = [
        make_patch_call(2, first_name="Other"),
        make_patch_call(2, first_name="First 2"),
    ]
    email_reassignment = [
        make_patch_call(1, email="moved", age=30),
        user(1, kind="add_user"),
        make_patch_call(9, age=1),
    ]
    write_calls(
        first_dir / "user_calls.jsonl", [*rename_and_revert, *email_reassignment]
    )
    write_calls(first_dir / "rating_calls.jsonl", [make_rating_call(8, user_id=3)] * 2)
    write_calls(
        second_dir / "user_calls.jsonl",
        [make_patch_call(1, age=31), make_patch_call(2, age=5, email="moved")],
    )

    loads.apply_delivery(spark, store, str(first_dir), MONDAY)
    assert collect_sorted_rows(
        loads.account_changes(spark, store, MONDAY), "email", "status", "logged"
    ) == [
        ("moved", "updated", 0),
        ("user1@example.com", "added", 2),
        ("user2@example.com", "unchanged", 0),
    ]
    loads.apply_delivery(spark, store, str(second_dir), TUESDAY)
    rejects_df = loads.apply_delivery(spark, store, str(first_dir), TUESDAY)
    assert collect_sorted_rows(rejects_df, "rule", "calls") == [
        ("unique", 1),
        ("unknown_user", 1),
    ]
    db = open_database(spark, store)
    assert collect_sorted_rows(db["users"], "id", "age") == [
        (1, 31),
        (2, None),
        (3, None),
    ]
    assert collect_sorted_rows(db["movie"], "rate") == [(8.0,)]


def a_late_file_is_loaded_once_and_a_changed_one_refused(spark, folder, store):
    landing_dir = folder / "landing zone"
    feed_dir = landing_dir / "rating_calls.jsonl"
    write_calls(feed_dir / "a.json", [make_rating_call(1)])
    loads.load_delivery(spark, store, str(landing_dir))
    write_calls(feed_dir / "b.json", [make_rating_call(2)])
    write_calls(feed_dir / "a again.json", [make_rating_call(1)])
    for _ in range(2):
        loads.load_delivery(spark, store, f"{landing_dir}/")
    write_calls(feed_dir / "b.json", [make_rating_call(2), make_rating_call(3)])
    with pytest.raises(DeliveryChangedError, match="b.json"):
        loads.load_delivery(spark, store, str(landing_dir))
    db = open_database(spark, store)
    assert collect_sorted_rows(db["movie_rate"], "rate") == [(1,), (2,)]
    assert collect_sorted_rows(db["delivered_files"], "file") == [
        (f"{feed_dir.name}/{n}.json",) for n in "ab"
    ]


def an_erased_user_leaves_no_line_in_quarantine(spark, folder, store):
    # These JSON lines are intentionally truncated.
    erased_user_lines = ['{"user_id": 1, "a', '{"email":"user1@example.com']
    other_lines = ['{"user_id": 12', "{"]
    write_calls(
        folder / "broken" / "user_calls.jsonl", [], *erased_user_lines, *other_lines
    )
    loads.load_delivery(spark, store, str(folder / "broken"))
    db = erase_users(open_database(spark, store), spark.sql("SELECT 1L AS user_id"))
    assert collect_sorted_rows(db["quarantine"], "line") == sorted(zip(other_lines))


def create_test_store(spark, folder):
    export_dir = write_export(
        folder / "export", users=[user(1), user(2)], movie=[make_movie(1)]
    )
    loads.create_store(spark, export_dir, str(folder / "store"))
    return str(folder / "store")


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "story",
    [
        edits_apply_in_order_and_an_old_delivery_undoes_none,
        a_late_file_is_loaded_once_and_a_changed_one_refused,
        an_erased_user_leaves_no_line_in_quarantine,
    ],
)
def test_deliveries(spark, tmp_path, story):
    story(spark, tmp_path, create_test_store(spark, tmp_path))


def test_failed_delivery_applies_no_changes_until_retried(spark, tmp_path, monkeypatch):
    def simulate_crash(*_):
        raise OSError("made-up crash")

    store = create_test_store(spark, tmp_path)
    delivery_dir = tmp_path / "delivery"
    write_calls(
        delivery_dir / "user_calls.jsonl", [make_patch_call(1, last_name="New", age=30)]
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(Location, "create_text", simulate_crash)
        loads.apply_delivery(spark, store, str(delivery_dir))
    assert (
        collect_sorted_rows(open_database(spark, store)["users"], "age")
        == [(None,)] * 2
    )
    loads.apply_delivery(spark, store, str(delivery_dir))
    users_df = open_database(spark, store)["users"]
    assert collect_sorted_rows(users_df, "last_name", "age") == [
        ("Last 2", None),
        ("New", 30),
    ]
