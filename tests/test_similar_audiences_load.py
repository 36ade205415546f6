"""Test that task count scales with the number of watches while task size stays bounded."""

from tests.test_audience_overlap import (
    assert_finds_similar_audiences,
    write_basket_export,
)
from watchstats.operators import similar_audiences
from watchstats.plans import joins


def test_audience_partitions_are_sized_by_row_count(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    staged_dfs = []
    stage = similar_audiences.stage
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b")

    def spy_stage(df):
        staged_dfs.append(stage(df))
        return staged_dfs[-1]

    monkeypatch.setattr(joins, "TASK_ROWS", 200, raising=False)
    monkeypatch.setattr(similar_audiences, "stage", spy_stage)
    export = write_basket_export(
        tmp_path, [[id, id + 1] for id in range(0, 200, 2)] * 12
    )
    assert assert_finds_similar_audiences(session, export) == 100
    rows_per_task = staged_dfs[0].groupBy("_metadata.file_path").count().collect()
    assert max(row_count for _, row_count in rows_per_task) < 3 * joins.TASK_ROWS
    assert session.conf.get("spark.sql.files.minPartitionNum", None) is None
