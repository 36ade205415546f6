from datetime import date

from tests.datasets import make_movie, sequence_calls, user, write_export
from tests.support import assert_matches_sql, read_records, collect_sorted_rows
from watchstats import open_database
from watchstats.jobs import loads_sql, streams_sql
from watchstats.jobs.loads import count_movie_activity
from watchstats.jobs.weekly_loads import load_weekly, weekly_steps


def test_interrupted_load_resumes_only_the_incomplete_week(spark, odd, tmp_path):
    store = str(tmp_path)
    second_week = date(2024, 2, 5)

    for progress in weekly_steps(spark, odd, store, odd):
        if progress.week == second_week:
            break
    interrupted_db = open_database(spark, store)
    (first_week,) = interrupted_db["weekly_loads"].collect()
    assert len(list((tmp_path / "user_movie").iterdir())) == 2
    assert (
        interrupted_db["user_movie"].count()
        == len(read_records(odd, "user_movie")) + first_week.watch_logs
    )

    assert {progress.week for progress in weekly_steps(spark, odd, store, odd)} == {
        second_week
    }
    completed_db = open_database(spark, store)
    totals_df = count_movie_activity(completed_db).select(
        "id", "attendee", "rate", "logged"
    )
    assert_matches_sql(totals_df, odd, streams_sql.INGESTED_TOTALS)

    assert_matches_sql(
        load_weekly(spark, odd, store), odd, loads_sql.WEEKLY_CONTROL_TOTALS
    )
    assert open_database(spark, store).origin == completed_db.origin


def test_late_arriving_calls_for_completed_week_are_loaded_exactly_once(
    spark, tmp_path
):
    store = str(tmp_path / "store")
    dimension_tables = {"users": [user(1)], "movie": [make_movie(1)]}
    watch_calls = sequence_calls(
        [{"user_id": 1, "movie_ids": [1], "seen_mins": [30]}] * 3
    )
    load_weekly(
        spark,
        write_export(
            tmp_path / "early", **dimension_tables, watch_calls=watch_calls[1:2]
        ),
        store,
    )
    full_export_dir = write_export(
        tmp_path / "complete", **dimension_tables, watch_calls=watch_calls
    )
    for _ in range(2):
        assert collect_sorted_rows(load_weekly(spark, full_export_dir, store)) == [
            (date(2024, 1, 29), 3, 0, 3, 0, 3)
        ]
    assert open_database(spark, store)["user_movie"].count() == 3
