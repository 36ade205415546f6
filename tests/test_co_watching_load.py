"""Tests that baskets are shuffled as whole, packed rows regardless of catalog size."""

from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.support import assert_matches_sql
from tests.test_audience_overlap import write_basket_export
from tests.workload import measured
from watchstats.functions.packing import pack_runs, unpack_runs
from watchstats.jobs import analytics, analytics_sql
from watchstats.operators import co_watching
from watchstats.plans.staging import stage


def test_large_catalog_does_not_inflate_shuffled_row_count(spark, tmp_path):
    num_movies, rng = 70_000, np.random.default_rng(7)
    baskets = [rng.choice(2000, 20, replace=False).tolist() for _ in range(5000)]
    export_dir = write_basket_export(
        tmp_path, baskets + [[movie_id] for movie_id in range(2000, num_movies)]
    )
    with measured(spark) as metrics:
        co_watched_df = stage(analytics.co_watched_movies(spark, export_dir))
    assert_matches_sql(co_watched_df, export_dir, analytics_sql.CO_WATCHED_MOVIES)
    assert metrics.shuffled_rows < 5 * (20 * len(baskets) + num_movies)


def test_packed_runs_round_trip_including_slices():
    numbers = np.array([0, 127, 255, 2**35 - 1, 16_384, 3, 4])
    packed = pack_runs(np.array([0, 4, 5, 7]), numbers)
    assert [len(run) for run in packed.to_pylist()] == [9, 3, 2]
    assert [part.tolist() for part in unpack_runs(packed)] == [
        numbers.tolist(),
        [4, 1, 2],
    ]
    assert [part.tolist() for part in unpack_runs(packed[1:])] == [
        [16_384, 3, 4],
        [1, 2],
    ]


@pytest.mark.parametrize("tile_cells", [50, 5000], ids=["sorted", "multiplied"])
def test_tile_counts_are_exact_across_small_batches(monkeypatch, tile_cells):
    monkeypatch.setattr(co_watching, "_TILE_CELLS", tile_cells)
    monkeypatch.setattr(co_watching, "_ENTRIES_AT_ONCE", 100)
    rng = np.random.default_rng(8)
    grid = co_watching._TileGrid(150, 3, 2)
    baskets = [
        np.sort(rng.choice(150, size, replace=False)) for size in [1, 3, 9, 70] * 40
    ]
    batch = pa.record_batch(
        {"lot": np.arange(-80, 80), "entries": [b << 32 for b in baskets]}
    )
    tile_inputs = [
        rows | columns
        for split_batch in co_watching._split_baskets([batch], grid, {7: 3})
        for basket in split_batch.to_pylist()
        for rows, columns in product(*basket.values())
    ]
    sorted_inputs = pa.Table.from_pylist(tile_inputs).sort_by(
        [(key, "ascending") for key in co_watching._TILE_KEY]
    )
    pair_counts = Counter()
    for counts in co_watching._count_tiles(
        sorted_inputs.to_batches(64), grid.movies, grid
    ):
        for movie, other_movie, shared_viewers in zip(*counts.to_pydict().values()):
            pair_counts[movie, other_movie] += shared_viewers
    assert pair_counts == Counter(
        pair for basket in baskets for pair in product(basket, repeat=2)
    )
