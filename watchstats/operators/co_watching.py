"""Find each movie's most co-watched movies using exact shared-viewer counts.

A self-join on the user would shuffle one row per pair of movies that each user watched. Instead,
the co-occurrence matrix is partitioned into tiles of a few rows by millions of columns. Each user's
basket of movies is shuffled once to every tile it contributes to, packed into about two bytes per
movie. A task streams through those baskets and returns only the top entries. Sparse tiles are
counted by sorting their pairs, so empty cells cost nothing. Only small, well-filled tiles become
dense matrices, where large baskets are added by matrix multiplication to keep heavy users cheap.

Two kinds of skew are handled separately, still with exact results:

* The viewers of a hot movie are salted across shards, and Spark sums the partial counts.
* A *hub* is a user whose basket is so large that even multiplying it would cost more than the whole
  input. Hubs are excluded from the product and counted by intersecting per-movie hub lists.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstats.database import Database
from watchstats.functions.packing import pack_runs, unpack_runs
from watchstats.plans.joins import hint_hash_join, lookup_join, spread
from watchstats.plans.ordering import number_rows, top_n_per_group
from watchstats.plans.staging import stage, stage_counted, stage_with_metrics

# Target number of basket entries that one shard aggregates for a single movie.
SHARD_ENTRIES = 16_000_000
# Maximum tile size in movies, as (rows, columns).
TILE_SHAPE = (1024, 1 << 24)

# Tile height is chosen to fill at most about this many cells. Larger tiles always stay sparse.
_TILE_CELLS = 1 << 22
# Approximate number of basket entries, or entry pairs, that a task expands at a time.
_ENTRIES_AT_ONCE = 1 << 19
# Number of packed entries that take the same space as one row.
_ENTRIES_PER_ROW = 32
# Baskets filling more than this fraction of a tile use matrix multiplication, not pair expansion.
_DENSE_SHARE = 1 / 512
# Pairs-per-cell threshold above which a tile switches to a dense matrix.
_FULL_SHARE = 1 / 16
_KEEP_ALL = 2**31 - 1
_TILE_KEY = ["row_block", "shard", "column_block"]
_TILE_CHUNKS_SCHEMA = """
    row_pieces array<struct<row_block: int, shard: int, rows: array<bigint>>>,
    column_pieces array<struct<column_block: int, columns: binary>>"""


class _TileLimits(NamedTuple):
    movies: int
    tile_shape: tuple[int, int]
    shard_entries: int


class _TileGrid(NamedTuple):
    """Tile layout. On each axis, movie index `m` is in block `m % blocks`, offset `m // blocks`."""

    movies: int
    row_blocks: int
    column_blocks: int


def co_watched_movies(
    db: Database,
    n: int = 5,
    hub_size: int | None = None,
    shard_entries: int = SHARD_ENTRIES,
    tile_shape: tuple[int, int] = TILE_SHAPE,
) -> DataFrame:
    """Return each movie's top `n` co-watched movies by shared viewers, breaking ties by lower id.

    `hub_size`, `shard_entries` and `tile_shape` tune performance and never change the result.
    """
    # Replace movie ids with order-preserving indices, which are mapped back at the end.
    movie_indices, last_index = number_rows(
        db.keyed("movie", "movie_id").distinct(), "movie_id", "number", -1
    )
    limits = _TileLimits(last_index + 1, tile_shape, shard_entries)
    watches = lookup_join(db["user_movie"], hint_hash_join(movie_indices), "movie_id")
    baskets = _build_baskets(
        watches.selectExpr("user_id", "int(number) AS movie_id", "0 AS slack")
    )
    baskets, size_metrics = stage_with_metrics(
        baskets.join(db.keyed("users", "user_id"), "user_id", "left_semi"),
        total="coalesce(sum(size), 0)",
        largest="coalesce(max(size), 0)",
    )
    hub_size = hub_size or 20 * math.isqrt(size_metrics["total"])
    if size_metrics["largest"] > hub_size:
        pair_counts = _count_shared_viewers_with_hubs(
            _explode_baskets(baskets), hub_size, n, limits
        )
    else:
        pair_counts = _count_shared_viewers(baskets, n + 1, limits)
    top_pairs = _best(pair_counts.filter("movie_id != other_movie_id"), n)
    for column in ("movie_id", "other_movie_id"):
        id_lookup = movie_indices.selectExpr(
            f"int(number) AS {column}", "movie_id AS id"
        )
        top_pairs = (
            lookup_join(top_pairs, id_lookup, column)
            .withColumn(column, F.col("id"))
            .drop("id")
        )
    return top_pairs.select("movie_id", "place", "other_movie_id", "shared_viewers")


def _best(pair_counts: DataFrame, n: int) -> DataFrame:
    return top_n_per_group(
        pair_counts, "movie_id", "shared_viewers DESC, other_movie_id", n
    )


def _build_baskets(viewers: DataFrame) -> DataFrame:
    """Return each user's basket `size` and sorted `entries` (high 32 bits: movie, low: slack)."""
    entry = F.expr("shiftleft(bigint(movie_id), 32) + slack")
    entries = F.sort_array(F.collect_set(entry)).alias("entries")
    return (
        viewers.groupBy("user_id")
        .agg(entries)
        .withColumn("size", F.array_size("entries"))
    )


def _explode_baskets(baskets: DataFrame) -> DataFrame:
    entries = baskets.selectExpr("user_id", "size", "explode(entries) AS entry")
    return entries.selectExpr(
        "user_id", "int(shiftright(entry, 32)) AS movie_id", "size"
    )


def _count_shared_viewers(baskets: DataFrame, n: int, limits: _TileLimits) -> DataFrame:
    """Return exact shared-viewer counts for each movie's top `n` pairs, including the self-pair.

    Also keeps pairs that could reach the top `n` with `slack` more shared viewers.
    """
    workloads = (
        _explode_baskets(baskets).groupBy("movie_id").agg(F.expr("sum(size) AS pairs"))
    )
    workloads, total_pairs = stage_counted(workloads, "sum(pairs)")
    # Safe to collect: each hot movie exceeds one task's work, so there are fewer of them than tasks.
    hot_movie_shards = dict(
        workloads.selectExpr(
            "movie_id", f"ceil(pairs / {limits.shard_entries}) AS shards"
        )
        .filter("shards > 1")
        .collect()
    )
    row_blocks, column_blocks = (
        max(limits.movies - 1, 0) // s + 1 for s in limits.tile_shape
    )
    filled_cells = min(total_pairs, limits.movies**2) // column_blocks
    grid = _TileGrid(
        limits.movies, max(row_blocks, 2 * filled_cells // _TILE_CELLS), column_blocks
    )
    chunks = (
        spread(baskets, "user_id", into=total_pairs // _ENTRIES_PER_ROW)
        .selectExpr("hash(user_id) AS lot", "entries")
        .mapInArrow(
            lambda batches: _split_baskets(batches, grid, hot_movie_shards),
            _TILE_CHUNKS_SCHEMA,
        )
        .selectExpr("row_pieces", "inline(column_pieces)")
        .selectExpr("inline(row_pieces)", "column_block", "columns")
    )
    chunks = spread(chunks, *_TILE_KEY, into=total_pairs // _ENTRIES_PER_ROW)
    partial_counts = chunks.sortWithinPartitions(_TILE_KEY).mapInArrow(
        lambda batches: _count_tiles(batches, n, grid),
        "movie_id int, other_movie_id int, shared_viewers bigint",
    )
    return _sum_pair_counts(partial_counts)


def _sum_pair_counts(counts: DataFrame) -> DataFrame:
    total = F.expr("sum(shared_viewers) AS shared_viewers")
    return counts.groupBy("movie_id", "other_movie_id").agg(total)


def _count_shared_viewers_with_hubs(
    viewers: DataFrame, hub_size: int, n: int, limits: _TileLimits
) -> DataFrame:
    """Count shared viewers for every top-`n` candidate pair, without expanding full hub baskets.

    A pair that shares only hubs is ranked by its hubs and id alone. Among movies with the same hub
    set, only the lowest ids can therefore be such candidates, and all have the same top candidates.
    There are fewer hubs than the square root of the input row count, which bounds each hub list.
    """
    hub_watches = viewers.filter(f"size > {hub_size}").drop("size")
    hubs = hub_watches.groupBy("movie_id").agg(
        F.expr("sort_array(collect_list(user_id)) AS hubs")
    )
    hubs = stage(hubs.selectExpr("*", "xxhash64(hubs) AS kind"))
    non_hub_watches = lookup_join(
        viewers.filter(f"size <= {hub_size}"),
        _compute_hub_slack(hubs),
        "movie_id",
        "left",
    )
    representatives = stage(top_n_per_group(hubs, "kind, hubs", "movie_id", n + 1))
    representative_watches = hub_watches.join(
        representatives, "movie_id", "left_semi"
    ).selectExpr("*", "0 AS slack")
    top_per_hub_set = (
        _best(
            _count_shared_viewers(
                stage(_build_baskets(representative_watches)), n + 1, limits
            ),
            n + 1,
        )
        .join(representatives.filter("place = 1"), "movie_id")
        .select("kind", "hubs", "other_movie_id")
    )
    hub_candidates = lookup_join(hubs, top_per_hub_set, ["kind", "hubs"]).selectExpr(
        "movie_id", "other_movie_id", "0L AS shared_viewers"
    )
    non_hub_counts = _count_shared_viewers(
        stage(_build_baskets(non_hub_watches.fillna(0))), n + 1, limits
    )
    pairs = _sum_pair_counts(non_hub_counts.unionByName(hub_candidates))
    hub_lists = hubs.drop("kind")
    pairs = lookup_join(pairs, hub_lists, "movie_id", "left")
    pairs = lookup_join(
        pairs, hub_lists.toDF("other_movie_id", "others"), "other_movie_id", "left"
    )
    return pairs.selectExpr(
        "movie_id",
        "other_movie_id",
        "shared_viewers + coalesce(array_size(array_intersect(hubs, others)), 0) AS shared_viewers",
    )


def _compute_hub_slack(hubs: DataFrame) -> DataFrame:
    return hubs.selectExpr("movie_id", "size(hubs) AS slack")


def _split_baskets(
    batches: Iterable[pa.RecordBatch], grid: _TileGrid, hot_movie_shards: dict[int, int]
) -> Iterator[pa.RecordBatch]:
    """Split each basket into row and column chunks. Row entries store slack in the high 32 bits."""
    hot_movies, shard_counts = np.array(
        [*sorted(hot_movie_shards.items()), (grid.movies, 1)]
    ).T
    for batch in batches:
        for baskets in _split_batch(batch, batch["entries"].value_lengths().to_numpy()):
            basket_indices = baskets["entries"].value_parent_indices().to_numpy()
            movies, slacks = np.divmod(baskets["entries"].flatten().to_numpy(), 1 << 32)
            positions = np.searchsorted(hot_movies, movies)
            num_shards = np.where(
                hot_movies[positions] == movies, shard_counts[positions], 1
            )
            offsets, blocks = np.divmod(movies, grid.row_blocks)
            rows = np.where(num_shards > 1, _KEEP_ALL, slacks) << 32 | offsets
            keys = {
                "row_block": blocks,
                "shard": baskets["lot"].to_numpy()[basket_indices] % num_shards,
            }
            row_chunks = _group_values_by_key(
                basket_indices, keys, "rows", rows, pa.ListArray.from_arrays
            )
            offsets, blocks = np.divmod(movies, grid.column_blocks)
            column_chunks = _group_values_by_key(
                basket_indices, {"column_block": blocks}, "columns", offsets, pack_runs
            )
            yield pa.record_batch(
                {"row_pieces": row_chunks, "column_pieces": column_chunks}
            )


def _group_values_by_key(
    basket_indices: np.ndarray,
    keys: dict[str, np.ndarray],
    name: str,
    values: np.ndarray,
    pack: Callable,
) -> pa.Array:
    """Return one list per basket with its `values` grouped by `keys`, preserving value order."""
    order = np.lexsort([*keys.values(), basket_indices])
    labels = np.stack([basket_indices, *keys.values()])[:, order].astype(np.int32)
    bounds = _run_boundaries(labels)
    labels = labels[:, bounds[:-1]]
    groups = pa.StructArray.from_arrays(
        [*labels[1:], pack(bounds, values[order])], [*keys, name]
    )
    return pa.ListArray.from_arrays(_run_boundaries(labels[:1]), groups)


def _run_boundaries(labels: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal columns, followed by the final end offset."""
    return np.flatnonzero(np.diff(labels, prepend=-1, append=-1).any(0)).astype(
        np.int32
    )


def _split_batch(
    batch: pa.RecordBatch, sizes: np.ndarray, *keys: str
) -> Iterator[pa.RecordBatch]:
    """Split a batch at each key change and every `_ENTRIES_AT_ONCE` of cumulative row `sizes`."""
    size_buckets = np.cumsum(sizes, dtype=np.int64) // _ENTRIES_AT_ONCE
    bounds = _run_boundaries(
        np.stack([size_buckets, *(batch[key].to_numpy() for key in keys)])
    )
    return (batch[start:end] for start, end in pairwise(bounds.tolist()))


def _count_tiles(
    batches: Iterable[pa.RecordBatch], n: int, grid: _TileGrid
) -> Iterator:
    """Aggregate baskets one tile at a time and yield each tile's top-`n` candidates."""
    shape = [
        math.ceil(grid.movies / blocks)
        for blocks in (grid.row_blocks, grid.column_blocks)
    ]
    runs = (
        run
        for b in batches
        for run in _split_batch(
            b, _estimate_basket_costs(b, math.prod(shape)), *_TILE_KEY
        )
    )
    tiles = groupby(runs, lambda run: [run[key][0].as_py() for key in _TILE_KEY])
    for (row_block, _, column_block), tile_batches in tiles:
        accumulator = _TileAccumulator(*shape)
        for baskets in tile_batches:
            accumulator.add(baskets)
        rows, columns, counts = accumulator.best_cells(n)
        yield pa.record_batch(
            {
                "movie_id": (rows * grid.row_blocks + row_block).astype(np.int32),
                "other_movie_id": (columns * grid.column_blocks + column_block).astype(
                    np.int32
                ),
                "shared_viewers": counts,
            }
        )


def _estimate_basket_costs(baskets: pa.RecordBatch, area: int) -> np.ndarray:
    """Return an upper bound on each basket's expanded size. Dense baskets generate no pairs."""
    widths = pc.binary_length(baskets["columns"]).to_numpy().astype(np.int64)
    pairs = widths * baskets["rows"].value_lengths().to_numpy()
    if area > _TILE_CELLS:
        return pairs
    return np.maximum(widths, np.minimum(pairs, int(_DENSE_SHARE * area)))


class _TileAccumulator:
    """Co-occurrence counts for one tile, stored as sparse cells or as a dense matrix."""

    def __init__(self, height: int, width: int):
        self.height, self.width = height, width
        self.slack = np.zeros(height, np.int64)
        self.cells = self.shared = np.empty(0, np.int64)
        self.uncounted, self.matrix = [], None

    def add(self, baskets: pa.RecordBatch) -> None:
        """Increment each cell once per basket that contains both its row and its column."""
        slacks, rows = np.divmod(baskets["rows"].flatten().to_numpy(), 1 << 32)
        heights = baskets["rows"].value_lengths().to_numpy()
        columns, widths = unpack_runs(baskets["columns"])
        self.slack[rows] = slacks
        area = self.height * self.width
        is_dense = (heights * widths > _DENSE_SHARE * area) & (area <= _TILE_CELLS)
        # Build the Cartesian product of each sparse basket's rows and columns.
        run_lengths = np.where(is_dense, 0, widths).repeat(heights)
        shifts = (np.cumsum(widths) - widths).repeat(heights) - (
            np.cumsum(run_lengths) - run_lengths
        )
        pair_columns = columns[
            np.arange(run_lengths.sum()) + shifts.repeat(run_lengths)
        ]
        self.uncounted.append((rows * self.width).repeat(run_lengths) + pair_columns)
        num_buffered = sum(map(len, self.uncounted))
        if area > _TILE_CELLS:
            if num_buffered > _TILE_CELLS:
                self._count()
            return
        if self.matrix is None:
            if not is_dense.any() and num_buffered <= _FULL_SHARE * area:
                return
            self.matrix = np.zeros((self.height, self.width), np.int64)
        while self.uncounted:
            np.add.at(self.matrix.reshape(-1), self.uncounted.pop(), 1)

        def build_indicator_matrix(
            mask: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, axis_size: int
        ):
            indicators = np.zeros((mask.sum(), axis_size), np.float32)
            indicators[
                np.arange(len(indicators)).repeat(lengths[mask]),
                offsets[mask.repeat(lengths)],
            ] = 1
            return indicators

        batch_ids = np.cumsum(is_dense) * self.width // _TILE_CELLS
        for mask in (
            is_dense & (batch_ids == batch_id)
            for batch_id in np.unique(batch_ids[is_dense])
        ):
            left = build_indicator_matrix(mask, rows, heights, self.height).T
            self.matrix += (
                left @ build_indicator_matrix(mask, columns, widths, self.width)
            ).astype(np.int64)

    def _count(self) -> None:
        cells, counts = np.unique(np.concatenate(self.uncounted), return_counts=True)
        if len(self.cells):
            cells, inverse = np.unique(
                np.append(self.cells, cells), return_inverse=True
            )
            counts = np.bincount(inverse, np.append(self.shared, counts)).astype(
                np.int64
            )
        self.cells, self.shared, self.uncounted = cells, counts, []

    def best_cells(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (rows, columns, counts) for each row's top `n` cells and any within its slack."""
        if self.uncounted:
            self._count()
        cells, counts = self.cells, self.shared
        if self.matrix is not None:
            counts = self.matrix.take(cells := np.flatnonzero(self.matrix))
        rows = cells // self.width
        order = np.argsort(rows * (counts.max() + 1) - counts, kind="stable")
        counts, slack = counts[order], self.slack[rows]
        starts = np.flatnonzero(np.diff(rows, prepend=-1, append=-1))
        cutoff = (np.minimum(starts[:-1] + n, starts[1:]) - 1).repeat(np.diff(starts))
        keep = (np.arange(len(rows)) <= cutoff) | (
            (slack > 0) & (counts + slack >= counts[cutoff])
        )
        return rows[keep], cells[order[keep]] % self.width, counts[keep]
