"""Check account changes against a sequential reference replay. All accounts are synthetic."""

import random
from collections import Counter, defaultdict

import pytest

from tests.datasets import sequence_calls, make_person, user
from tests.support import (
    create_database,
    create_df,
    normalize_rows,
    read_records,
    collect_sorted_rows,
)
from watchstats import open_database
from watchstats.jobs import loads as jobs
from watchstats.operators import email_claims, user_changes

TEXT_COLUMNS = ("first_name", "last_name", "email")
ACCOUNT_COLUMNS = ("id", "first_name", "last_name", "age", "email")
CALL_KINDS = ("add_user", "patch_user", "rename_user")


def replay_sequentially(users, calls, kinds=CALL_KINDS):
    """Apply calls in order and return the final users and each call's `(seq, user_id, rule)`."""
    users = {row["id"]: dict(row) for row in users}
    last_id = max(users, default=0)
    outcomes = []
    email_owner_history = defaultdict(set)
    for user_id, row in users.items():
        email_owner_history[row["email"]].add(user_id)
    for call in sorted(
        (c for c in calls if c["kind"] in kinds), key=lambda c: c["seq"]
    ):
        target_id, values = call.get("user_id"), {
            name: call.get(name) for name in ACCOUNT_COLUMNS[1:]
        }
        if call["kind"] == "add_user":
            target_id = last_id = last_id + 1
        elif call["kind"] == "patch_user":
            values = {
                name: value for name, value in values.items() if value is not None
            }
        else:
            values = {"first_name": values["first_name"]}
        text_values, email = [
            values[name] for name in TEXT_COLUMNS if name in values
        ], values.get("email")
        if call["kind"] != "add_user" and target_id not in users:
            rule = "unknown_user"
        elif any(len(text or "") > 100 for text in text_values):
            rule = "length"
        elif None in text_values:
            rule = "not_null"
        elif values.get("age") is not None and values["age"] < 1:
            rule = "domain"
        elif any(
            users[user_id]["email"] == email
            for user_id in email_owner_history[email] - {target_id}
        ):
            rule = "unique"
        else:
            rule = None
            users.setdefault(target_id, {"id": target_id}).update(values)
            email_owner_history[users[target_id]["email"]].add(target_id)
        outcomes.append((call["seq"], target_id, rule))
    return (
        normalize_rows(
            [row.get(name) for name in ACCOUNT_COLUMNS] for row in users.values()
        ),
        outcomes,
    )


def assert_matches_sequential_replay(spark, users, calls, **options):
    load = user_changes.replay_user_calls(
        create_database(spark, users=users),
        create_df(spark, "user_calls", calls),
        **options,
    )
    expected_users, outcomes = replay_sequentially(users, calls)
    assert collect_sorted_rows(load.judged, "seq", "user_id", "rule") == outcomes
    assert collect_sorted_rows(load.db["users"], *ACCOUNT_COLUMNS) == expected_users
    return Counter(rule for _, _, rule in outcomes)


def make_email_change_call(user_id, email):
    return {"kind": "patch_user", "user_id": user_id, "email": email}


def get_user_email(user_id):
    return user(user_id)["email"]


@pytest.mark.concurrent
@pytest.mark.parametrize("dataset", ["odd", "medium"])
def test_patch_job(spark, datasets, tmp_path, dataset):
    source_dir = datasets[dataset]
    initial_users = read_records(source_dir, "users")
    users, outcomes = replay_sequentially(
        initial_users, read_records(source_dir, "user_calls"), ["patch_user"]
    )
    outcome_counts = Counter((user_id, rule is None) for _, user_id, rule in outcomes)
    expected = [
        (*row, outcome_counts[row[0], True], outcome_counts[row[0], False])
        for row in users
    ]
    assert (
        collect_sorted_rows(jobs.patch_users(spark, source_dir, str(tmp_path)))
        == expected
    )

    output_db = open_database(spark, str(tmp_path))
    rejected = collect_sorted_rows(
        output_db[user_changes.REJECTED_USER_CALLS], "seq", "user_id", "rule"
    )
    assert rejected == [outcome for outcome in outcomes if outcome[2]]
    unchanged_columns = ("id", "is_subscribed", "subscription_date", "gender")
    assert collect_sorted_rows(
        output_db["users"], *unchanged_columns
    ) == normalize_rows([u[c] for c in unchanged_columns] for u in initial_users)


@pytest.mark.concurrent
@pytest.mark.parametrize("dataset", ["odd", "medium", "empty"])
def test_replay_job(spark, datasets, dataset):
    source_dir = datasets[dataset]
    users, outcomes = replay_sequentially(
        read_records(source_dir, "users"), read_records(source_dir, "user_calls")
    )
    applied_counts = Counter(user_id for _, user_id, rule in outcomes if rule is None)
    assert collect_sorted_rows(jobs.replay_user_calls(spark, source_dir)) == [
        (*u, applied_counts[u[0]]) for u in users
    ]


@pytest.mark.concurrent
@pytest.mark.parametrize("dataset", ["odd", "small", "empty"])
def test_account_history_matches_point_in_time_state_after_each_call(
    spark, datasets, dataset
):
    users = read_records(datasets[dataset], "users")
    calls = read_records(datasets[dataset], "user_calls")
    history = jobs.account_history(spark, datasets[dataset]).collect()
    for as_of_seq in (call["seq"] for call in calls):
        snapshot = [
            [row[name] for name in ACCOUNT_COLUMNS]
            for row in history
            if (row.from_seq is None or row.from_seq <= as_of_seq)
            and (row.to_seq is None or as_of_seq < row.to_seq)
        ]
        assert (
            normalize_rows(snapshot)
            == replay_sequentially(users, [c for c in calls if c["seq"] <= as_of_seq])[
                0
            ]
        )
    version_counts = Counter(
        user_id
        for _, user_id, rule in replay_sequentially(users, calls)[1]
        if rule is None
    )
    version_counts.update(row["id"] for row in users)
    expected = [
        (user_id, n + 1)
        for user_id, count in sorted(version_counts.items())
        for n in range(count)
    ]
    assert sorted((row.id, row.version) for row in history) == expected


def test_email_chains_succeed_and_cycles_fail_without_one_pass_per_change(spark):
    chain = [
        make_email_change_call(1, "fresh@example.com"),
        *(make_email_change_call(n, get_user_email(n - 1)) for n in range(2, 301)),
    ]
    cycle = [
        make_email_change_call(301, get_user_email(600)),
        *(make_email_change_call(n, get_user_email(n - 1)) for n in range(302, 601)),
    ]
    rule_counts = assert_matches_sequential_replay(
        spark, [user(n) for n in range(1, 601)], sequence_calls(chain + cycle)
    )
    assert rule_counts == {None: 300, "unique": 300}


def test_hot_key_email_conflicts_are_resolved_without_replay(spark, monkeypatch):
    monkeypatch.delattr(email_claims, "_replay")
    signups = [make_person(0, kind="add_user", email="nobody@example.com")] * 200
    email_changes = [make_email_change_call(n, get_user_email(1)) for n in range(2, 50)]
    users = [user(n) for n in range(1, 50)]
    rule_counts = assert_matches_sequential_replay(
        spark, users, sequence_calls(signups + email_changes)
    )
    assert rule_counts == {None: 1, "unique": 247}


@pytest.fixture
def lane_sizes(monkeypatch):
    """Record the row count of the largest `lane` partition in each replay during the test."""
    sizes, original_replay = [], email_claims._replay

    def replay_spy(events_df):
        sizes.append(
            max(row["count"] for row in events_df.groupBy("lane").count().collect())
        )
        return original_replay(events_df)

    monkeypatch.setattr(email_claims, "_replay", replay_spy)
    return sizes


def test_user_involved_in_every_email_transfer_does_not_skew_partitions(
    spark, lane_sizes
):
    rng, task_rows, calls = random.Random(8), 400, []
    for n in range(2, 400):
        conflicting_calls = [
            make_email_change_call(n, f"new{n}@example.com"),
            make_email_change_call(1, get_user_email(n)),
            make_email_change_call(n, get_user_email(n)),
        ]
        calls += [
            *rng.sample(conflicting_calls, 3),
            make_email_change_call(1, f"fresh{n}@example.com"),
            make_email_change_call(n, get_user_email(n)),
        ]
    users = [user(n) for n in range(1, 400)]
    rule_counts = assert_matches_sequential_replay(
        spark, users, sequence_calls(calls), task_rows=task_rows
    )
    assert (
        rule_counts["unique"] > 100
        and len(lane_sizes) == 1
        and lane_sizes[0] <= task_rows
    )


@pytest.mark.parametrize("step", [1, -1], ids=["rows in order", "rows reversed"])
def test_account_with_split_history_can_claim_its_current_email(spark, step):
    claims_df = spark.sql(
        """VALUES (bigint(NULL), 1L, 'own@example.com', false, 'held', false),
                  (NULL, 2L, 'taken@example.com', false, 'held', true),
                  (10L, 1L, 'taken@example.com', false, 'open', true),
                  (20L, 1L, 'own@example.com', false, 'free', false),
                  (30L, 1L, 'taken@example.com', false, 'open', true)
           AS t(seq, user_id, email, signup, verdict, contested)"""
    )
    events = email_claims._split_account_histories(claims_df).toArrow()
    replayed = email_claims._replay_partition(events[::step]).to_pylist()
    assert [row["seq"] for row in replayed if row["verdict"] == "refused"] == [10, 30]


def test_connected_component_too_large_for_one_task_is_replayed_in_slices(
    spark, lane_sizes
):
    rng, task_rows = random.Random(3), 75

    def make_random_call():
        email = get_user_email(rng.randrange(1, 15))
        signup = make_person(0, kind="add_user", email=email)
        return (
            signup
            if rng.random() < 0.1
            else make_email_change_call(rng.randrange(1, 14), email)
        )

    users = [*(user(n) for n in range(1, 7)), user(7, email=get_user_email(1))]
    assert_matches_sequential_replay(
        spark,
        users,
        sequence_calls(make_random_call() for _ in range(100)),
        task_rows=task_rows,
    )
    assert len(lane_sizes) > 1 and max(lane_sizes) <= task_rows


def test_each_slice_of_long_chain_stages_only_email_owners_carried_forward(
    spark, monkeypatch
):
    staged_counts = []
    original_add = email_claims.StagedSteps.add

    def add_spy(steps, df):
        staged_counts.append(df.count())
        original_add(steps, df)

    monkeypatch.setattr(email_claims.StagedSteps, "add", add_spy)
    chain = [
        make_email_change_call(1, "fresh@example.com"),
        *(make_email_change_call(n, get_user_email(n - 1)) for n in range(2, 401)),
    ]
    assert_matches_sequential_replay(
        spark, [user(n) for n in range(1, 401)], sequence_calls(chain), task_rows=300
    )
    assert (
        len(staged_counts) > 3
        and staged_counts[0] <= 2 * len(chain) + 1
        and max(staged_counts[1:]) <= 2
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("task_rows", [100_000, 2_000], ids=["one lane", "many lanes"])
def test_many_small_random_email_conflicts_match_sequential_replay(spark, task_rows):
    rng = random.Random(11)
    num_groups = 2000
    users = []
    calls = []
    next_id = 3 * num_groups
    for group_id in range(num_groups):
        emails = [f"{group_id}.{n}@example.com" for n in range(rng.randint(2, 12))]
        user_ids = [3 * group_id + n for n in range(3)]
        users += [user(user_id, email=rng.choice(emails)) for user_id in user_ids]
        for _ in range(rng.randint(1, 14)):
            if rng.random() < 0.25:
                calls.append(make_person(0, kind="add_user", email=rng.choice(emails)))
                user_ids.append(next_id)
                next_id += 1
            else:
                calls.append(
                    make_email_change_call(
                        rng.choice([*user_ids, next_id]), rng.choice(emails)
                    )
                )
    rule_counts = assert_matches_sequential_replay(
        spark, users, sequence_calls(calls), task_rows=task_rows
    )
    assert (
        min(rule_counts[None], rule_counts["unique"], rule_counts["unknown_user"])
        > 1000
    )


def test_calls_of_one_kind_require_only_their_own_columns(spark):
    calls_df = spark.sql(
        "VALUES (1L, 1L, ''), (2L, 1L, NULL) AS t(seq, user_id, first_name)"
    )
    load = user_changes.rename_users(
        create_database(spark, users=[user(1), user(2)]), calls_df
    )
    assert collect_sorted_rows(load.db["users"], "id", "first_name") == [
        (1, ""),
        (2, "First 2"),
    ]
    assert collect_sorted_rows(load.rejected, "seq", "rule") == [(2, "not_null")]
