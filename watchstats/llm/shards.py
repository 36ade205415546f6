"""Maximum inner product search over a sharded index that is built once and never reshuffled.

Queries are broadcast to the index in batches of bounded size. Each query first searches its
primary (highest-priority) shard. Its k-th result there becomes the threshold for all other shards,
and any shard whose summary shows it cannot beat that threshold is pruned. Each task emits at most
k rows per query.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchstats.llm.tasks import Batches, limit_arrow_batch_size
from watchstats.plans.joins import union_all
from watchstats.plans.ordering import top_n_per_group
from watchstats.plans.staging import LARGE_ROW_WRITE_OPTIONS, StagedSteps, stage

# Approximate element limit per shard or query batch, so higher dimensions mean fewer rows.
MAX_MATRIX_ELEMENTS = 1 << 22
BATCH_ROWS = 1 << 16

# Each shard processes a query batch in chunks: approximate element count and row limit per chunk.
_TURN_NUMBERS, _TURN_ROWS = 1 << 17, 2048
_LONG = np.iinfo(np.int64)
_RANK_ORDER = "score DESC, vec_id"
_SHARD_SCHEMA = "first_id long, summary binary, body binary"

Arrays = Sequence[np.ndarray]


@dataclass(frozen=True)
class QueryBatch:
    """Query vectors and the `labels` passed through to their results, including `query_id`."""

    vectors: np.ndarray
    labels: dict[str, np.ndarray]

    def __getitem__(self, rows: np.ndarray) -> QueryBatch:
        return QueryBatch(
            self.vectors[rows], {name: v[rows] for name, v in self.labels.items()}
        )

    def fitted(self, dim: int) -> np.ndarray:
        """Truncate or zero-pad the vectors to a shard's dimension, preserving inner products."""
        if dim <= self.vectors.shape[1]:
            return self.vectors[:, :dim]
        return np.pad(self.vectors, [(0, 0), (0, dim - self.vectors.shape[1])])


@dataclass(frozen=True)
class TopKResults:
    """Running top-k results per query, ordered by score descending, then id ascending.

    Slots not marked `found` hold the admission threshold.
    """

    scores: np.ndarray
    ids: np.ndarray
    found: np.ndarray

    @classmethod
    def above(cls, scores: np.ndarray, ids: np.ndarray, k: int) -> TopKResults:
        """Create empty results that reject candidates ranked below the given score and id."""
        scores = scores[:, None].repeat(k, 1)
        ids = ids[:, None].repeat(k, 1)
        return cls(scores, ids, np.zeros(ids.shape, bool))

    def admit(
        self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidates that qualify for the top k of the queries in `rows`."""
        kth_scores = self.scores[rows, -1]
        return (scores > kth_scores) | (
            (scores == kth_scores) & (ids <= self.ids[rows, -1])
        )

    def offer(
        self,
        rows: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        is_valid: np.ndarray,
    ) -> None:
        """Merge one row of candidates per query into the top k, masked by `is_valid`."""
        accepted = is_valid & self.admit(rows[:, None], scores, ids)
        changed = accepted.any(1)
        rows, accepted = rows[changed], accepted[changed]
        current = self.scores, self.ids, self.found
        candidates = (
            np.where(accepted, scores[changed], _min_score_for_dtype(scores.dtype)),
            np.where(accepted, np.broadcast_to(ids, scores.shape)[changed], _LONG.max),
            accepted,
        )
        scores, ids, found = merged = [
            np.hstack([old[rows], new]) for old, new in zip(current, candidates)
        ]
        top_indices = np.lexsort((found, ~ids, scores))[:, ::-1][:, : self.ids.shape[1]]
        for old, values in zip(current, merged):
            old[rows] = np.take_along_axis(values, top_indices, 1)


class IndexStrategy(NamedTuple):
    """The per-shard operations of an index type.

    `build` creates a small summary and a body from ids and vectors. `appraise` uses the summary to
    compute the shard's priority and score upper bound for each query. `search` merges the body's
    best matches into the top-k results and returns the number of candidates scored.
    """

    build: Callable[[np.ndarray, np.ndarray], tuple[Arrays, Arrays]]
    appraise: Callable[[Arrays, QueryBatch], tuple[np.ndarray, np.ndarray]]
    search: Callable[[Arrays, QueryBatch, TopKResults], int]


class SearchMetrics:
    """Accumulators for the `shards` searched and `candidates` scored across all queries."""

    def __init__(self, spark: SparkSession):
        self.shards, self.candidates = (
            spark.sparkContext.accumulator(0) for _ in range(2)
        )


class ShardedIndex:
    """A materialised table with one row per shard. `work` holds cumulative search metrics."""

    def __init__(self, shards: DataFrame, strategy: IndexStrategy):
        limit_arrow_batch_size(shards)
        self.shards = shards
        self.method = strategy
        self.work = SearchMetrics(shards.sparkSession)

    @classmethod
    def of(
        cls, sorted_df: DataFrame, strategy: IndexStrategy, shard_rows: int
    ) -> ShardedIndex:
        """Build shards from rows of `part`, `vec_id` and `vector`.

        The input must be sorted by `part` within each partition.
        """

        def build_shards(batches: Batches) -> Batches:
            for rows in _iter_shards(batches, shard_rows):
                ids = rows["vec_id"].to_numpy()
                summary, body = map(
                    _serialise_arrays, strategy.build(ids, pad_vectors(rows["vector"]))
                )
                shard = {"first_id": ids.min(), "summary": summary, "body": body}
                yield pa.RecordBatch.from_pylist([shard])

        limit_arrow_batch_size(sorted_df)
        shards = sorted_df.mapInArrow(build_shards, _SHARD_SCHEMA)
        shards_with_ids = shards.withColumn("shard", F.monotonically_increasing_id())
        return cls(stage(shards_with_ids, options=LARGE_ROW_WRITE_OPTIONS), strategy)

    @classmethod
    def load(
        cls, spark: SparkSession, paths: Sequence[str], strategy: IndexStrategy
    ) -> ShardedIndex:
        """Load the shards saved at `paths` as one index. All must be built with `strategy`."""
        shards = spark.read.schema(f"{_SHARD_SCHEMA}, shard long").parquet(*paths)
        return cls(
            shards.withColumn("shard", F.xxhash64("_metadata.file_path", "shard")),
            strategy,
        )

    def save(self, path: str) -> None:
        """Write the shards to a new directory so they persist after the application exits."""
        self.shards.write.options(**LARGE_ROW_WRITE_OPTIONS).parquet(path)

    def search(
        self, queries: DataFrame, k: int, batch_rows: int = BATCH_ROWS
    ) -> DataFrame:
        """Return each query's labels with the `rank`, `vec_id` and `score` of its top `k` matches.

        `queries` needs a `vector` column. The other columns are labels and must form a unique key.
        """
        if k < 1:
            raise ValueError("k must be positive")
        queries, label_cols = stage(queries), queries.drop("vector").columns
        num_queries, capacity = get_row_count_and_capacity(queries)
        num_batches = max(math.ceil(num_queries / min(batch_rows, capacity)), 1)
        bucketed_queries = queries.withColumn(
            "step", F.pmod(F.xxhash64(*label_cols), F.lit(num_batches))
        )
        query_batches = StagedSteps(bucketed_queries) if num_batches > 1 else [queries]
        candidates = union_all(
            self._search_batch(query_batches[i], k) for i in range(num_batches)
        )
        top_k = top_n_per_group(candidates, ", ".join(label_cols), _RANK_ORDER, k)
        return top_k.selectExpr(*label_cols, "place AS rank", "vec_id", "score")

    def _search_batch(self, queries: DataFrame, k: int) -> DataFrame:
        table = queries.toArrow()
        label_schema = queries.drop("vector").schema
        batch = QueryBatch(
            pad_vectors(table["vector"]),
            {n: table[n].to_numpy() for n in label_schema.names},
        )
        broadcast_queries = queries.sparkSession.sparkContext.broadcast(batch)
        score_type = queries.schema["vector"].dataType.elementType.simpleString()
        schema = f"{label_schema.toDDL()}, row long, vec_id long, score {score_type}"
        primary_shards = self._homes(broadcast_queries)
        thresholds = _initial_thresholds(batch)
        primary_results = stage(
            self._visit(broadcast_queries, primary_shards, True, thresholds, k, schema)
        )
        kth_results = (
            top_n_per_group(primary_results, "row", _RANK_ORDER, k)
            .filter(f"place = {k}")
            .toArrow()
        )
        for values, name in zip(thresholds, ("score", "vec_id")):
            values[kth_results["row"].to_numpy()] = kth_results[name].to_numpy()
        secondary_results = stage(
            self._visit(broadcast_queries, primary_shards, False, thresholds, k, schema)
        )
        broadcast_queries.destroy()
        return primary_results.union(secondary_results)

    def _homes(self, broadcast_queries: Broadcast) -> np.ndarray:
        """Select each query's primary (highest-priority) shard using only the summaries."""
        estimate_scores = self.method.appraise
        num_queries = len(broadcast_queries.value.vectors)

        def select_best_in_partition(batches: Batches) -> Batches:
            best = {
                "promise": np.full(num_queries, -np.inf),
                "row": np.arange(num_queries),
            }
            best |= {
                name: np.full(num_queries, _LONG.max) for name in ("first_id", "shard")
            }
            for shard in _iter_rows(batches):
                priority = estimate_scores(
                    _deserialise_arrays(shard["summary"]), broadcast_queries.value
                )[0].astype(float)
                wins_tiebreak = (priority == best["promise"]) & (
                    shard["first_id"] < best["first_id"]
                )
                is_better = (priority > best["promise"]) | wins_tiebreak
                best["promise"][is_better] = priority[is_better]
                best["first_id"][is_better], best["shard"][is_better] = (
                    shard["first_id"],
                    shard["shard"],
                )
            yield pa.record_batch(best)

        schema = "promise double, row long, first_id long, shard long"
        best_shard_expr = F.expr(
            "max(struct(promise, ~first_id, shard)).shard AS shard"
        )
        primary_shards = (
            self.shards.drop("body")
            .mapInArrow(select_best_in_partition, schema)
            .groupBy("row")
            .agg(best_shard_expr)
        )
        return primary_shards.toArrow().sort_by("row")["shard"].to_numpy()

    def _visit(
        self,
        broadcast_queries: Broadcast,
        primary_shards: np.ndarray,
        search_primary: bool,
        thresholds: Arrays,
        k: int,
        schema: str,
    ) -> DataFrame:
        """Return the top candidates that beat each query's score and id `thresholds`.

        Searches the query's primary shard if `search_primary` is true, otherwise all other shards.
        """
        strategy, metrics = self.method, self.work

        def search_partition(batches: Batches) -> Batches:
            queries = broadcast_queries.value
            top_k = TopKResults.above(*thresholds, k)
            all_rows = np.arange(len(primary_shards))
            pruning_filter = TopKResults.above(*thresholds, 1)
            chunk_size = min(
                max(_TURN_NUMBERS // queries.vectors.shape[1], 1), _TURN_ROWS
            )
            for shard in _iter_rows(batches):
                _, upper_bounds = strategy.appraise(
                    _deserialise_arrays(shard["summary"]), queries
                )
                can_improve = pruning_filter.admit(
                    all_rows, upper_bounds, shard["first_id"]
                )
                active_rows = np.flatnonzero(
                    can_improve & ((primary_shards == shard["shard"]) == search_primary)
                )
                body = _deserialise_arrays(shard["body"]) if len(active_rows) else ()
                metrics.shards.add(len(active_rows))
                for start in range(0, len(active_rows), chunk_size):
                    rows = active_rows[start : start + chunk_size]
                    # Reset to the thresholds so results do not depend on the task's other shards.
                    shard_top_k = TopKResults.above(
                        *(values[rows] for values in thresholds), k
                    )
                    metrics.candidates.add(
                        strategy.search(body, queries[rows], shard_top_k)
                    )
                    top_k.offer(
                        rows, shard_top_k.scores, shard_top_k.ids, shard_top_k.found
                    )
            rows = np.nonzero(top_k.found)[0]
            labels = {name: values[rows] for name, values in queries.labels.items()}
            results = {
                "vec_id": top_k.ids[top_k.found],
                "score": top_k.scores[top_k.found],
            }
            yield pa.record_batch(labels | {"row": rows} | results)

        return self.shards.mapInArrow(search_partition, schema)


def get_row_count_and_capacity(rows: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum rows per shard or batch, given the longest `vector`."""
    count, max_dim = rows.selectExpr("count(1)", "max(size(vector))").first()
    return count, max(MAX_MATRIX_ELEMENTS // (max_dim or 1), 1)


def deduplicate_queries(rows: DataFrame) -> DataFrame:
    """Return `query_id` and `vector`, keeping the minimum vector for each `vec_id`."""
    return rows.groupBy(F.expr("vec_id AS query_id")).agg(
        F.min("vector").alias("vector")
    )


def pad_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack vectors as the rows of a matrix, zero-padding the shorter ones."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _iter_shards(batches: Batches, shard_rows: int) -> Iterator[pa.Table]:
    buffer = []
    remaining_capacity = 0
    current_part = None
    for batch in batches:
        parts, start = batch["part"].to_numpy(), 0
        while start < len(batch):
            if not remaining_capacity or parts[start] != current_part:
                if buffer:
                    yield pa.Table.from_batches(buffer)
                buffer = []
                remaining_capacity = shard_rows
                current_part = parts[start]
            end = min(
                np.searchsorted(parts, current_part, "right"),
                start + remaining_capacity,
            )
            buffer.append(batch[start:end])
            remaining_capacity = remaining_capacity - (end - start)
            start = end
    if buffer:
        yield pa.Table.from_batches(buffer)


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _initial_thresholds(queries: QueryBatch) -> Arrays:
    count = len(queries.vectors)
    dtype = queries.vectors.dtype
    return np.full(count, _min_score_for_dtype(dtype), dtype), np.full(count, _LONG.max)


def _min_score_for_dtype(dtype: np.dtype) -> float | int:
    return -np.inf if dtype.kind == "f" else _LONG.min


def _serialise_arrays(arrays: Arrays) -> bytes:
    np.savez(buffer := io.BytesIO(), *arrays)
    return buffer.getvalue()


def _deserialise_arrays(content: bytes) -> Arrays:
    return list(np.load(io.BytesIO(content)).values())
