"""Helpers for running NumPy kernels on a DataFrame in chunks whose size is independent of partition size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from cellmill.llm import ragged
from cellmill.workspace import limit_arrow_batch_size

CHUNK_BYTES = 2**20

_REDUCE_BLOCK_SIZE = 2**14

Columns = Mapping[str, Any]
Kernel = Callable[[pa.RecordBatch], Iterable[Columns]]


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a kernel that yields columns by name. Missing columns are filled with nulls."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def run_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in kernel(batches):
            output = pa.record_batch(columns)
            if n_rows := len(output):
                arrays = [
                    (
                        output[f.name].cast(f.type)
                        if f.name in columns
                        else pa.nulls(n_rows, f.type)
                    )
                    for f in arrow_schema
                ]
                yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(run_kernel, schema)


def map_text_chunks(
    df: DataFrame, kernel: Kernel, schema: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Run a kernel on chunks of rows with at most ``chunk_bytes`` of ``text``. An oversized row gets its own chunk."""

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for rows in iter_text_chunks(batch["text"], chunk_bytes):
                yield from kernel(batch[rows])

    return map_partitions(df, process_chunks, schema)


def map_shards(
    df: DataFrame, key: Column, kernel: Kernel, schema: str, shard_bytes: int
) -> DataFrame:
    """Run a kernel on shards of rows, keeping all rows with the same 64-bit ``key`` in one shard.

    A shard ends at the first group boundary after ``shard_bytes``, so the caller must limit the group size.
    """

    def process_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in _iter_shards(batches, shard_bytes):
            yield from kernel(shard)

    partitioned = (
        df.withColumn("group_key", key)
        .repartition("group_key")
        .sortWithinPartitions("group_key")
    )
    return map_partitions(partitioned, process_shards, schema)


def apply_to_text(
    docs: DataFrame,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Return a column that applies a kernel to the ``text`` of ``docs`` in chunks, using an Arrow UDF."""
    limit_arrow_batch_size(docs.sparkSession)

    def process_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[rows]) for rows in iter_text_chunks(texts, chunk_bytes)]
        )

    return F.arrow_udf(process_chunks, return_type)(docs["text"].cast("string"))


def aggregate_array(
    df: DataFrame,
    update: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: int | tuple[int, ...],
    dtype: type = np.float64,
    combine: np.ufunc = np.add,
) -> np.ndarray:
    """Accumulate each partition into a zero-initialised array with ``update``, then merge the arrays with ``combine``.

    The arrays are merged block by block in a shuffle, so the driver collects one array regardless of partition count.
    """

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        acc = np.zeros(shape, dtype)
        for batch in batches:
            update(acc, batch)
        blocks = {
            start: acc.ravel()[start : start + _REDUCE_BLOCK_SIZE]
            for start in range(0, acc.size, _REDUCE_BLOCK_SIZE)
        }
        yield _serialize_blocks(
            {start: block for start, block in blocks.items() if block.any()}
        )

    def merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, block in zip(
                batch["start"].to_pylist(), batch["block"].to_pylist()
            ):
                totals[start] = combine(
                    totals.get(start, 0), np.frombuffer(block, dtype)
                )
        yield _serialize_blocks(totals)

    schema = "start bigint, block binary"
    combined = map_partitions(
        map_partitions(df, aggregate_partition, schema).repartition("start"),
        merge_blocks,
        schema,
    )
    result = np.zeros(shape, dtype)
    for start, block in combined.collect():
        result.ravel()[start : start + _REDUCE_BLOCK_SIZE] = np.frombuffer(block, dtype)
    return result


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices that contain at most ``chunk_bytes`` of text, or a single oversized text."""
    bounds = ragged.lengths_to_bounds(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(ragged.parent_indices_at(bounds, bounds[start] + chunk_bytes)),
        )
        yield slice(start, stop)
        start = stop


def _serialize_blocks(blocks: Mapping[int, np.ndarray]) -> Columns:
    return {
        "start": list(blocks),
        "block": [block.tobytes() for block in blocks.values()],
    }


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes, last_key = [], 0, None
    for batch in batches:
        keys = batch["group_key"].to_numpy()
        for start, stop in pairwise(ragged.run_bounds(keys).tolist()):
            if buffered_bytes >= shard_bytes and keys[start] != last_key:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(batch[start:stop])
            buffered_bytes = buffered_bytes + buffer[-1].nbytes
            last_key = keys[start]
    if buffer:
        yield pa.concat_batches(buffer)
