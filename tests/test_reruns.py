"""Test job reruns and runs against a store with previously loaded data."""

import json
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest

from tests.datasets import (
    build_arrow_table,
    make_movie,
    sequence_calls,
    user,
    write_export,
)
from tests.support import assert_matches_sql, collect_sorted_rows
from watchstats import open_database
from watchstats.jobs import loads, loads_sql, reports, reports_sql, streams, streams_sql
from watchstats.sources.files import Location

NEW_LOG_ONLY = {
    loads.log_watches: loads_sql.WATCH_LOG,
    loads.log_ratings: loads_sql.RATING_LOG,
    loads.load_dataset: loads_sql.LOADED_MOVIES,
    loads.update_ratings: loads_sql.RATE_CHANGES,
    streams.stream_ingest_activity: streams_sql.INGESTED_TOTALS,
}


@pytest.fixture(scope="module")
def store(spark, odd, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("store"))
    loads.backfill_store(spark, odd, folder)
    return folder


@pytest.mark.concurrent
@pytest.mark.parametrize("job", NEW_LOG_ONLY)
def test_store_result_matches_export_and_references_no_store_files(
    spark, odd, store, tmp_path, job
):
    assert_matches_sql(
        job(spark, store, str(tmp_path), calls=odd), odd, NEW_LOG_ONLY[job]
    )
    tables = open_database(spark, str(tmp_path)).tables.values()
    assert not [part for table in tables for part in table.parts if store in part.rows]


@pytest.mark.parametrize(
    "job", [loads.update_attendance, loads.add_watches, loads.load_dataset]
)
def test_non_idempotent_job_rejects_writing_to_its_source(spark, odd, store, job):
    with pytest.raises(ValueError, match="load_batch"):
        job(spark, store, f"file://{store}/", odd)


def test_batch_may_contain_subset_of_feeds(spark, odd, tmp_path):
    ratings = sequence_calls([{"user_id": 1, "movie_ids": [1], "rates": [11]}])
    with pytest.raises(FileNotFoundError):
        loads.preview_rejects(spark, odd, str(tmp_path))
    pq.write_table(
        build_arrow_table("rating_calls", ratings), tmp_path / "rating_calls.parquet"
    )
    rejects = loads.preview_rejects(spark, odd, str(tmp_path))
    assert collect_sorted_rows(rejects) == [("movie_rate", "domain", 1, 1, 10)]


def test_load_delivery_is_idempotent_and_logs_arrival_date(spark, tmp_path):
    def write_delivery(name, **feeds):
        (tmp_path / name).mkdir()
        for feed, calls in feeds.items():
            # The last line is intentionally truncated.
            lines = [
                *(json.dumps(call, default=str) for call in sequence_calls(calls)),
                '{"seq": 9',
            ]
            (tmp_path / name / f"{feed}.jsonl").write_text("\n".join(lines))
        return str(tmp_path / name)

    def make_watch(user_id):
        return {"user_id": user_id, "movie_ids": [1], "seen_mins": [30]}

    folder = str(tmp_path / "store")
    monday = date(2024, 3, 4)
    start_date = datetime.now(UTC).date()
    loads.create_store(
        spark, write_export(tmp_path / "export", movie=[make_movie(1)]), folder
    )
    signups = [user(n, kind="add_user") for n in (1, 1, 3)]
    first = write_delivery(
        "first", user_calls=signups[:2], watch_calls=[make_watch(1), make_watch(3)]
    )
    second = write_delivery(
        "second", user_calls=signups[2:], watch_calls=[make_watch(3)]
    )
    for delivery, day in [
        (first, monday),
        (write_delivery("bare"), None),
        (second, None),
        (first, None),
    ]:
        loads.load_delivery(spark, folder, delivery, day)

    db = open_database(spark, folder)
    dated, undated = collect_sorted_rows(db["user_log"], "user_id", "log_date")
    assert dated == (1, monday) and undated in {
        (3, start_date),
        (3, datetime.now(UTC).date()),
    }
    assert collect_sorted_rows(db["movie"], "attendee") == [(2,)]
    assert collect_sorted_rows(db["rejected_user_movie"], "user_id", "rule") == [
        (3, "reference")
    ]
    assert collect_sorted_rows(db["quarantine"], "line") == [('{"seq": 9',)] * 4


def test_published_reports_are_plain_parquet_after_crash_and_rerun(
    spark, odd, small, tmp_path, monkeypatch
):
    publish_as = Location.publish_as

    def fail_on_catalog_reports(source, target):
        if target.absolute().endswith("catalog"):
            raise OSError("made-up crash")
        publish_as(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(Location, "publish_as", fail_on_catalog_reports)
        reports.publish_reports(spark, odd, str(tmp_path))
    row_counts = reports.publish_reports(spark, odd, str(tmp_path))
    with pytest.raises(FileExistsError, match="another edition"):
        reports.publish_reports(spark, small, str(tmp_path))
    assert_matches_sql(row_counts, odd, reports_sql.REPORT_SIZES)
    assert all(
        len(pq.read_table(tmp_path / name)) == count
        for name, count in row_counts.collect()
    )
