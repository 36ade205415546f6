"""Test graph jobs on worst-case topologies, with per-task row limits low enough to be exceeded."""

import random

import pytest

from tests.datasets import make_movie, make_person, write_export
from tests.support import assert_matches_sql, collect_sorted_rows
from watchstats import open_database
from watchstats.jobs import analytics_sql
from watchstats.operators import network
from watchstats.plans import paths


def write_cast_export(folder, casts):
    credits = [
        (movie_id, actor) for movie_id, cast in enumerate(casts) for actor in cast
    ]
    return write_export(
        folder,
        actor=[make_person(id) for id in {-1, *(actor for _, actor in credits)}],
        movie=[make_movie(movie_id) for movie_id in range(len(casts))],
        movie_actor=credits,
        movie_rate=[(1, movie_id, movie_id % 11) for movie_id in range(1, len(casts))],
    )


@pytest.fixture(scope="module")
def comet(tmp_path_factory):
    """Export a graph with a dense core, three attached 60-edge chains and isolated small casts."""
    ids = random.Random(1).sample(range(10_000), 300)
    core, casts = ids[:60], []
    for start in (60, 120, 180):
        chain = [core[0], *ids[start : start + 60]]
        casts += zip(chain, chain[1:])
    isolated_casts = [ids[start : start + 3] for start in range(240, 300, 3)]
    return write_cast_export(
        tmp_path_factory.mktemp("comet"), [core, *casts, *isolated_casts]
    )


def test_connected_components_with_multiple_contraction_rounds(spark, comet):
    components = network.costar_components(open_database(spark, comet), task_rows=20)
    assert_matches_sql(components, comet, analytics_sql.COSTAR_COMPONENTS)


def test_separation_contracts_chains_to_fit_task_limit(spark, comet):
    degrees = network.actor_separation(open_database(spark, comet), task_rows=390)
    assert_matches_sql(degrees, comet, analytics_sql.ACTOR_SEPARATION)


def test_separation_uses_joins_while_component_exceeds_task_limit(spark, tmp_path):
    folder = write_cast_export(
        tmp_path, [[0], [0], [0, 1], [1, 2], [2, *range(10, 40)], [39, 50]]
    )
    degrees = network.actor_separation(open_database(spark, folder), task_rows=20)
    assert_matches_sql(degrees, folder, analytics_sql.ACTOR_SEPARATION)


def test_separation_handles_core_that_cannot_be_contracted(spark, tmp_path):
    chain = [[0], [0], [0], [0], [0], [0, 1], [1, 2], [2, 3], [3, 10]]
    folder = write_cast_export(tmp_path, [*chain, *[range(10, 16)] * 4, [15, 20]])
    degrees = network.actor_separation(open_database(spark, folder), task_rows=20)
    assert_matches_sql(degrees, folder, analytics_sql.ACTOR_SEPARATION)


def test_staging_is_bounded_for_chain_far_above_task_limit(spark, monkeypatch):
    row_counts = []
    stage_counted = paths.stage_counted

    def spy_stage_counted(df):
        staged_df, row_count = stage_counted(df)
        row_counts.append(row_count)
        return staged_df, row_count

    monkeypatch.setattr(paths, "stage_counted", spy_stage_counted)
    edges = spark.range(5000).selectExpr(
        "string(id) AS a", "string(id + 1) AS b", "2L AS length"
    )
    distances = paths.shortest_distances_from("0", edges, task_rows=1000)
    assert collect_sorted_rows(distances) == sorted(
        (str(node), 2 * node) for node in range(5001)
    )
    assert sum(row_counts) < 3.5 * row_counts[0] and len(row_counts) < 10


def test_frequent_costars_counts_large_cast_without_generating_its_pairs(
    spark, tmp_path, monkeypatch
):
    rng, pair_counts = random.Random(2), []
    casts = [range(1000), *(rng.sample(range(990, 1020), 4) for _ in range(40))]
    folder = write_cast_export(tmp_path, casts)
    tiled_pairs = network.tiled_pairs

    def spy_tiled_pairs(*args):
        pair_counts.append(tiled_pairs(*args).count())
        return tiled_pairs(*args)

    monkeypatch.setattr(network, "tiled_pairs", spy_tiled_pairs)
    costars = network.frequent_costars(open_database(spark, folder))
    assert_matches_sql(costars, folder, analytics_sql.FREQUENT_COSTARS)
    assert 0 < sum(pair_counts) <= 40 * 6
