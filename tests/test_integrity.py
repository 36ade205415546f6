from datetime import date

import pytest

from tests.datasets import make_movie, user
from tests.support import create_database, create_df, collect_sorted_rows
from watchstats import Database, open_database
from watchstats.jobs import checks
from watchstats.operators import integrity
from watchstats.schema import TABLES

DAY = date(2024, 2, 1)


def test_apply_defaults_fills_missing_columns_and_preserves_explicit_nulls(spark):
    partial_df = spark.sql("SELECT 30 AS seen_min, 2L AS movie_id, 1L AS user_id")
    filled_df = integrity.apply_defaults(partial_df, "user_movie", DAY)
    assert collect_sorted_rows(filled_df) == [(1, 2, 30, DAY)]
    assert collect_sorted_rows(integrity.apply_defaults(filled_df, "user_movie")) == [
        (1, 2, 30, DAY)
    ]
    explicit_null_df = create_df(spark, "user_movie", [(1, 2, 30, None)])
    assert collect_sorted_rows(
        integrity.apply_defaults(explicit_null_df, "user_movie", DAY)
    ) == [(1, 2, 30, None)]


def test_new_user_defaults_to_unsubscribed(spark):
    filled_df = integrity.apply_defaults(spark.sql("SELECT 1L AS id"), "users")
    assert collect_sorted_rows(
        filled_df, "is_subscribed", "subscription_date", "age"
    ) == [(False, None, None)]


@pytest.mark.concurrent
@pytest.mark.parametrize("table", TABLES)
def test_checks_support_every_table_schema(spark, table):
    db = Database.of(spark)
    df = db[table]
    assert (
        integrity.apply_defaults(spark.range(0).drop("id"), table).dtypes == df.dtypes
    )
    for violations_df in (
        integrity.check_not_null(df, table),
        integrity.check_length(df, table),
        integrity.check_domain(df, table),
        integrity.check_references(df, db, table),
    ):
        assert {*df.columns, "column_name", "rule"} <= set(violations_df.columns)
        assert violations_df.collect() == []


def test_detects_user_log_constraint_violations(spark):
    log_rows = [
        (1, 1, "watch", DAY),
        (1, 1, "Watch", DAY),
        (1, 2, "x" * 21, DAY),
        (None, 1, None, DAY),
    ]
    db = create_database(
        spark, users=[user(1)], movie=[make_movie(1)], user_log=log_rows
    )
    log_df = db["user_log"]
    unknown_actions_df = integrity.check_domain(log_df, "user_log")
    assert collect_sorted_rows(unknown_actions_df, "bad_value") == [
        ("Watch",),
        ("x" * 21,),
    ]
    assert collect_sorted_rows(
        integrity.check_length(log_df, "user_log"), "text_length"
    ) == [(21,)]
    null_violations_df = integrity.check_not_null(log_df, "user_log")
    assert collect_sorted_rows(null_violations_df, "column_name") == [
        ("actions",),
        ("user_id",),
    ]
    orphans_df = integrity.check_references(log_df, db, "user_log")
    assert collect_sorted_rows(orphans_df, "column_name", "missing_id") == [
        ("movie_id", 2)
    ]


def test_check_unique_reports_conflicts_with_stored_rows_and_earlier_calls(spark):
    batch_df = spark.sql(
        "SELECT * FROM VALUES (3L, 5L), (1L, 5L), (2L, 7L), (4L, 8L) AS t(seq, id)"
    )
    duplicates_df = integrity.check_unique(
        batch_df, "id", create_df(spark, "users", [user(7)])
    )
    assert collect_sorted_rows(duplicates_df, "seq", "stored_id", "winner_seq") == [
        (2, 7, None),
        (3, None, 1),
    ]


def test_check_unique_reports_all_but_one_row_per_stored_id(spark):
    stored_df = create_df(spark, "users", [user(1), user(1), user(1), user(2)])
    assert collect_sorted_rows(
        integrity.check_unique(stored_df, "id", order=None), "id"
    ) == [(1,), (1,)]


def test_audit_writes_one_row_per_violation(spark, odd, tmp_path):
    audit_results = checks.audit_stored_tables(spark, odd, str(tmp_path)).collect()
    violations = open_database(spark, str(tmp_path))["violations"].collect()
    assert len(violations) == sum(result.violations for result in audit_results)
    assert {violation.rule for violation in violations} == {
        "reference",
        "domain",
        "unique",
    }
