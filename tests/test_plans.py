"""Test that query plans distribute work across tasks and push filters down to file scans."""

import random
import re
from contextlib import contextmanager
from itertools import accumulate
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pytest

from tests.datasets import make_movie, sequence_calls, user, write_export
from tests.support import get_physical_plan, collect_sorted_rows
from watchstats import open_database
from watchstats.jobs import reports as report_jobs
from watchstats.models import recommendations
from watchstats.operators import loads, reports
from watchstats.plans.joins import lookup_join, spread, tiled_pairs
from watchstats.plans.ordering import number_rows, running_totals, top_n_per_group
from watchstats.plans.staging import stage, stage_counted, staging_loop, staging_scope
from watchstats.schema import INSERT_CALLS
from watchstats.sources.tables import read_calls

# Make Spark treat a few thousand rows as it would treat terabytes.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@pytest.fixture
def huge(spark):
    with settings(spark, LARGE_TABLE_CONF):
        yield spark


def test_lookup_join_enables_skew_optimization_unlike_plain_join(huge):
    df = huge.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 500) k", "xxhash64(id) v"
    )
    key_counts = huge.range(1000).selectExpr("id % 500 AS k").groupBy("k").count()
    plain_df, optimized_df = (
        joined_df.groupBy("k").max("v", "count")
        for joined_df in (df.join(key_counts, "k"), lookup_join(df, key_counts, "k"))
    )
    assert collect_sorted_rows(optimized_df) == collect_sorted_rows(plain_df)
    assert "skew=true" in get_physical_plan(
        optimized_df
    ) and "skew=true" not in get_physical_plan(plain_df)


@pytest.fixture(scope="module")
def lopsided(tmp_path_factory):
    """Export skewed data: one movie, user, actor, director and producer has a third of the rows."""
    rng, size = random.Random(4), 20_000

    def sample_key():
        return 0 if rng.random() < 1 / 3 else rng.randrange(size)

    people = [user(id, first_name=rng.randbytes(8).hex()) for id in range(size)]
    return write_export(
        tmp_path_factory.mktemp("lopsided"),
        users=people,
        actor=people,
        director=people,
        producer=[(id, f"Studio {id}") for id in range(size)],
        movie=[
            make_movie(
                id,
                name=rng.randbytes(8).hex(),
                director_id=sample_key(),
                producer_id=sample_key(),
            )
            for id in range(size)
        ],
        movie_actor=[(sample_key(), sample_key()) for _ in range(3 * size)],
        user_movie=[(sample_key(), sample_key(), 1) for _ in range(3 * size)],
        movie_rate=[
            (sample_key(), sample_key(), rng.randrange(11)) for _ in range(3 * size)
        ],
        watch_calls=sequence_calls(
            {
                "user_id": sample_key(),
                "movie_ids": [sample_key(), sample_key()],
                "seen_mins": [1, 1],
            }
            for _ in range(size)
        ),
    )


def judged_watches(spark, folder):
    calls = read_calls(spark, folder, "watch_calls")
    return loads.validate_calls(open_database(spark, folder), "user_movie", calls)


@pytest.mark.parametrize(
    ("job", "hot_joins"),
    [
        (report_jobs.movie_viewers, 2),
        (report_jobs.actor_filmography, 4),
        (report_jobs.register_reports, 2),
        (report_jobs.favorite_genre, 1),
        (judged_watches, 2),
    ],
)
def test_hot_key_joins_use_skew_optimization(huge, lopsided, job, hot_joins):
    with settings(huge, {"spark.sql.files.maxPartitionBytes": "32k"}):
        result = job(huge, lopsided)
        result.collect()
    assert get_physical_plan(result).count("skew=true") >= hot_joins


def test_recommendations_handle_movie_and_user_skew(huge, lopsided):
    with (
        patch.object(
            recommendations, "stage_counted", wraps=stage_counted
        ) as spy_stage_counted,
        patch.object(recommendations, "spread", wraps=spread) as spy_spread,
    ):
        recommendations.fit_recommender(
            open_database(huge, lopsided), page=64
        ).recommend()
    history = spy_stage_counted.call_args.args[0]
    later_pages = spread(*spy_spread.call_args.args)
    history.collect()
    assert "skew=true" in get_physical_plan(history)
    partition_ids = later_pages.filter("user_id = 0").selectExpr("spark_partition_id()")
    assert len(set(partition_ids.collect())) == 8


def test_row_numbers_are_consecutive_across_range_partitions_of_uneven_keys(huge):
    df = (
        huge.range(-500, 1500, 1, 4)
        .selectExpr("id * id * id * id * id AS seq")
        .repartition(5)
    )
    numbered_df, last_id = number_rows(df, "seq", "id", after=2**40)
    assert [id for _, id in collect_sorted_rows(numbered_df)] == list(
        range(2**40 + 1, 2**40 + 2001)
    )
    assert last_id == 2**40 + 2000 and len(numbered_df.inputFiles()) == 8


def test_running_sums_handle_hot_key_spanning_partitions(huge):
    df = huge.range(3000).selectExpr(
        "if(id % 2 = 0, 7, id % 20) AS k", "id", "id % 11 AS v"
    )
    rows = collect_sorted_rows(
        running_totals(df, "k", ["id"], {"total": "v"}), "k", "id", "v", "total"
    )
    for key in {row[0] for row in rows}:
        values, totals = zip(*(row[2:] for row in rows if row[0] == key))
        assert list(totals) == list(accumulate(values))


def test_running_max_propagates_across_all_null_partitions(huge):
    df = huge.range(3000).selectExpr(
        "7 AS k", "id", "if(id IN (5, 2900), id, NULL) AS v"
    )
    rows = collect_sorted_rows(
        running_totals(df, "k", ["id"], {}, {"top": "v"}), "id", "top"
    )
    assert [running_max for _, running_max in rows] == [None] * 5 + [5] * 2895 + [
        2900
    ] * 100


def test_tiled_pairs_emits_each_pair_in_bucket_once(spark):
    df = spark.range(43).selectExpr("least(id div 40 + id div 42, 2) AS bucket", "id")
    expected = [(a, b) for a in range(40) for b in range(a + 1, 40)] + [(40, 41)]
    assert (
        collect_sorted_rows(tiled_pairs(df, "bucket", "id", tile=7), "a.id", "b.id")
        == expected
    )


def test_top_n_applies_partial_limit_before_shuffle(huge):
    top_df = top_n_per_group(
        huge.range(100).selectExpr("id % 2 AS k", "id"), "k", "id DESC", 3
    )
    assert "3, Partial" in get_physical_plan(top_df)


@pytest.mark.parametrize("report", reports.REPORTS)
def test_reports_avoid_forced_broadcasts_python_udfs_and_cross_joins(
    huge, small, report
):
    plan = get_physical_plan(report(open_database(huge, small)))
    assert not [
        op for op in ("Broadcast", "Cartesian", "Python", "Arrow") if op in plan
    ]


@pytest.mark.parametrize("table", INSERT_CALLS)
def test_validation_has_no_single_partition_stage(huge, small, table):
    calls = read_calls(huge, small, INSERT_CALLS[table].feed)
    plan = get_physical_plan(
        loads.validate_calls(open_database(huge, small), table, calls)
    )
    assert not [
        op
        for op in ("Broadcast", "Cartesian", "Python", "SinglePartition")
        if op in plan
    ]


def test_report_pushes_down_key_filter_and_prunes_unused_columns(spark, small):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(reports.watch_history(open_database(spark, small), 42))
    assert "EqualTo(user_id,42)" in plan and "EqualTo(id,42)" in plan
    assert "summary" not in plan and "seen_min" not in plan


@pytest.mark.parametrize(
    ("report", "key", "fact_tables"),
    [
        (reports.rated_history, 1, 1),
        (reports.director_filmography, 1, 2),
        (reports.actor_filmography, 1, 1),
        (reports.producer_catalog, 1, 1),
        (reports.genre_catalog, "drama", 1),
    ],
)
def test_single_key_report_semi_joins_fact_tables_before_aggregating(
    spark, small, report, key, fact_tables
):
    plan = get_physical_plan(report(open_database(spark, small), key))
    filtered_aggregates = re.findall(
        r"partial_count.*\n.*BroadcastHashJoin.*LeftSemi", plan
    )
    assert len(filtered_aggregates) == plan.count("partial_count") == fact_tables


def get_first_input_file(df):
    return Path(urlparse(df.inputFiles()[0]).path)


def test_staged_files_stay_in_checkpoint_dir_until_scope_exits(spark):
    with staging_scope():
        file = get_first_input_file(stage(spark.range(3)))
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_staging_loop_keeps_only_input_and_latest_table(spark):
    with staging_scope():
        df = stage(spark.range(2))
        files = [get_first_input_file(df)]
        with staging_loop() as keep_only_latest:
            for _ in range(3):
                df = stage(df.selectExpr("id + 1 AS id"))
                files.append(get_first_input_file(df))
                keep_only_latest()
        assert [file.exists() for file in files] == [True, False, False, True]
        assert collect_sorted_rows(df) == [(3,), (4,)]
    assert not any(file.exists() for file in files)
