"""Helpers for running NumPy over a corpus with bounded memory in every process."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchstats.llm.text import slice_by_bytes

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_NUM_VECTOR_CHUNKS = 512


def apply_text_udf(
    docs: DataFrame,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    once: bool = False,
) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF, one slice at a time.

    Spark re-evaluates the column for every Python UDF that reads it. Set `once` to prevent this by
    marking the UDF as nondeterministic.
    """

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        result = pa.concat_arrays([func(texts[rows]) for rows in slice_by_bytes(texts)])
        # Workers are reused across tasks and would otherwise retain Arrow's freed memory.
        pa.default_memory_pool().release_unused()
        return result

    limit_arrow_batch_size(docs)
    udf = F.arrow_udf(apply_to_slices, return_type)
    return (udf.asNondeterministic() if once else udf)(_valid_utf8_text())


def map_text_slices(
    docs: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run `mapInArrow` with each batch sliced by the byte size of its `text` column."""

    def apply_to_slices(batches: Batches) -> Batches:
        return func(
            batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
        )

    limit_arrow_batch_size(docs)
    return docs.withColumn("text", _valid_utf8_text()).mapInArrow(
        apply_to_slices, schema
    )


def sum_partition_vectors(
    docs: DataFrame, func: Callable[[Batches], np.ndarray], length: int
) -> np.ndarray:
    """Sum the vectors of size `length` that `func` computes from each partition's slices.

    Vectors are split into chunks and summed after a shuffle, so the driver collects one vector
    regardless of the number of partitions. Chunks are shuffled in single precision.
    """
    schema = "start int, numbers binary"
    chunk_size = -(-length // _NUM_VECTOR_CHUNKS)

    def compute_chunks(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is not None:
            vector = func(chain([first_batch], batches)).astype(np.float32, copy=False)
            starts = range(0, length, chunk_size)
            chunks = (vector[start : start + chunk_size].tobytes() for start in starts)
            yield _build_chunk_batch(
                starts, (pa.compress(chunk, "zstd", asbytes=True) for chunk in chunks)
            )

    def sum_chunks(batches: Batches) -> Batches:
        sums = {}
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            num_bytes = 4 * min(chunk_size, length - row["start"])
            chunk = np.frombuffer(
                pa.decompress(row["numbers"], num_bytes, "zstd"), np.float32
            )
            sums[row["start"]] = sums.get(row["start"], np.float64(0)) + chunk
        yield _build_chunk_batch(sums, (chunk.tobytes() for chunk in sums.values()))

    total = np.zeros(length)
    chunk_sums = (
        map_text_slices(docs, compute_chunks, schema)
        .repartition("start")
        .mapInArrow(sum_chunks, schema)
    )
    for start, chunk_bytes in chunk_sums.collect():
        total[start : start + chunk_size] = np.frombuffer(chunk_bytes, np.float64)
    return total


def limit_arrow_batch_size(df: DataFrame) -> None:
    """Lower the session's Arrow batch size unless already configured. The default suits short rows."""
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_matrix(lists: pa.ChunkedArray, *shape: int) -> np.ndarray:
    """Convert an Arrow list column to a NumPy array. Every row must match `shape`."""
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), *shape)


def _valid_utf8_text() -> Column:
    """Replace invalid UTF-8 in `text`, which Spark accepts but Arrow and Python reject."""
    return F.make_valid_utf8(F.col("text").cast("string"))


def _build_chunk_batch(starts, chunks) -> pa.RecordBatch:
    columns = pa.array(list(starts), pa.int32()), pa.array(list(chunks), pa.binary())
    return pa.record_batch(list(columns), ["start", "numbers"])
