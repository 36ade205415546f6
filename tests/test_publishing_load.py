"""Test that publishing the reports joins names onto the watch records only once."""

import pyarrow.parquet as pq

from tests.support import assert_matches_sql, get_physical_plan
from watchstats.jobs import reports, reports_sql


def test_watch_history_is_published_without_repeating_joins(
    spark, odd, tmp_path, monkeypatch
):
    plans, publish = {}, reports.publish

    def spy_publish(df, folder, name, **options):
        plans[name] = get_physical_plan(df)
        publish(df, folder, name, **options)

    monkeypatch.setattr(reports, "publish", spy_publish)
    reports.publish_reports(spark, odd, str(tmp_path))
    assert "Join" in plans["movie_viewers"] and "Join" not in plans["watch_history"]
    folder = tmp_path / "watch_history"
    assert_matches_sql(spark.read.parquet(str(folder)), odd, reports_sql.WATCH_HISTORY)
    largest_file = max(folder.glob("*.parquet"), key=lambda path: path.stat().st_size)
    assert pq.read_metadata(largest_file).row_group(0).column(0).compression == "ZSTD"
