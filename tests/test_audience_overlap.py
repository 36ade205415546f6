import random

import pytest

from tests.datasets import make_movie, user, write_export
from tests.support import assert_matches_sql, run_sql
from watchstats import open_database
from watchstats.jobs import analytics, analytics_sql
from watchstats.operators import similar_audiences
from watchstats.operators.co_watching import co_watched_movies


def write_basket_export(folder, baskets):
    watches = [
        (viewer, id, 1) for viewer, basket in enumerate(baskets) for id in basket
    ]
    return write_export(
        folder,
        users=[user(viewer) for viewer in range(len(baskets))],
        movie=[make_movie(id) for id in {id for _, id, _ in watches}],
        user_movie=watches,
    )


@pytest.fixture(scope="module")
def lopsided(tmp_path_factory):
    """Write a skewed export: one movie nearly everyone watched and a few very heavy users."""
    rng = random.Random(5)
    light_users = [
        [150, *rng.sample(range(300), rng.randint(1, 6))] for _ in range(200)
    ]
    heavy_users = [range(400), range(100, 450), rng.sample(range(500), 200)]
    return write_basket_export(
        tmp_path_factory.mktemp("lopsided"), light_users + heavy_users
    )


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "tuning",
    [
        pytest.param({}, id="one tile"),
        pytest.param({"hub_size": 100}, id="three hubs"),
        pytest.param(
            {"hub_size": 2, "shard_entries": 500, "tile_shape": (64, 99)},
            id="many hubs",
        ),
        pytest.param(
            {"shard_entries": 300, "tile_shape": (32, 128)}, id="no hubs, split baskets"
        ),
    ],
)
def test_co_watching_is_exact_regardless_of_partitioning(spark, lopsided, tuning):
    result_df = co_watched_movies(open_database(spark, lopsided), **tuning)
    assert_matches_sql(result_df, lopsided, analytics_sql.CO_WATCHED_MOVIES)


def test_co_watching_is_exact_for_large_catalog_with_sparse_and_dense_tiles(
    spark, tmp_path
):
    rng = random.Random(6)
    baskets = [rng.sample(range(6000), size) for size in [2, 3, 4] * 1500 + [300, 300]]
    export = write_basket_export(
        tmp_path, baskets + [[7, *basket] for basket in baskets[:1200]]
    )
    result_df = co_watched_movies(open_database(spark, export), tile_shape=(100, 400))
    assert_matches_sql(result_df, export, analytics_sql.CO_WATCHED_MOVIES)


def assert_finds_similar_audiences(spark, folder):
    actual = [
        tuple(row)
        for row in analytics.approx_similar_audiences(spark, folder).collect()
    ]
    _, exact = run_sql(folder, analytics_sql.EXACT_SIMILAR_AUDIENCES)
    assert len(set(actual)) == len(actual) and set(actual) <= set(exact)
    assert len(actual) >= 0.9 * len(exact)
    return len(exact)


@pytest.mark.concurrent
@pytest.mark.parametrize("dataset", ["odd", "medium", "empty"])
def test_similar_audiences_have_no_false_positives_and_high_recall(
    spark, datasets, dataset
):
    assert_finds_similar_audiences(spark, datasets[dataset])


def test_heavy_users_do_not_degrade_recall_or_inflate_candidate_pairs(
    spark, tmp_path, monkeypatch
):
    # Each similar pair shares 4 of its 8 viewers (3 crawlers and 1 pair viewer): exactly the threshold.
    crawlers = [range(600)] * 3
    pair_viewers = [[id, id + 1] for id in range(0, 600, 2)]
    single_movie_viewers = [[id] for id in range(600)] * 2
    candidate_counts = []
    original_tiled_pairs = similar_audiences.tiled_pairs

    def tiled_pairs_spy(*args):
        candidate_counts.append(original_tiled_pairs(*args).count())
        return original_tiled_pairs(*args)

    monkeypatch.setattr(similar_audiences, "tiled_pairs", tiled_pairs_spy)
    folder = write_basket_export(
        tmp_path, crawlers + pair_viewers + single_movie_viewers
    )
    assert assert_finds_similar_audiences(spark, folder) == 300
    assert 0 < sum(candidate_counts) < 3000
