"""NumPy helpers for the kernels that Spark runs on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the start offset of each list in ``lists.flatten()``, followed by the total length."""
    return np.concatenate(
        [[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())]
    )


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose ``sizes`` sum to at most ``limit``. An oversized row gets its own slice."""
    offsets = np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def factorize(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Encode values as 0-based integer codes, assigned in order of first appearance."""
    return pc.index_in(values, pc.unique(values)).to_numpy()


def min_ancestor_labels(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node id it is reachable from, including its own.

    If every edge is given in both directions, the labels identify the connected components.
    """
    labels = np.arange(n_nodes)
    while True:
        new_labels = labels.copy()
        np.minimum.at(new_labels, targets, labels[sources])
        new_labels = new_labels[new_labels]
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels


def cogroup_sorted_batches(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str], side_col: str
) -> Iterator[tuple[pa.RecordBatch, Iterator[pa.RecordBatch]]]:
    """Cogroup batches that are sorted by ``key_cols`` and ``side_col``, all of which must be non-null.

    For each key, yield the side 0 rows as one batch and the remaining rows as an iterator of single-side batches,
    so only side 0 has to fit in memory. Keys with no side 0 rows are skipped.
    """
    sub_batches = (
        sub_batch
        for batch in batches
        for sub_batch in split_batch_by_key(batch, [*key_cols, side_col])
    )
    for _, group in groupby(
        sub_batches, lambda sub_batch: [sub_batch[column][0] for column in key_cols]
    ):
        buffered, streamed = [], iter(())
        for sub_batch in group:
            if sub_batch[side_col][0].as_py():
                streamed = chain([sub_batch], group)
                break
            buffered.append(sub_batch)
        if buffered:
            yield pa.concat_batches(buffered), streamed


def split_batch_by_key(
    batch: pa.RecordBatch, columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Split a batch wherever any of the ``columns`` changes value between consecutive rows."""
    is_boundary = np.ones(len(batch) + 1, bool)
    is_boundary[1:-1] = np.any(
        [pc.not_equal(batch[name][1:], batch[name][:-1]) for name in columns], axis=0
    )
    return (
        batch[start:stop]
        for start, stop in pairwise(np.flatnonzero(is_boundary).tolist())
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    return np.frombuffer(data or b"", np.uint8), np.frombuffer(
        offsets, np.int64, len(values) + 1, 8 * values.offset
    )
