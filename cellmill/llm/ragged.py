"""NumPy helpers for ragged arrays: many short sequences stored contiguously in one flat array.

``bounds`` holds n + 1 offsets for n sequences: sequence i is ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to bounds."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def parent_indices_at(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the sequence containing each position."""
    return np.searchsorted(bounds, positions, "right") - 1


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated positions of the given ranges."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def cut(
    starts: np.ndarray, stops: np.ndarray, step: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges into chunks of at most ``step`` elements. Returns each chunk's range index, start and stop."""
    n_chunks = -((starts - stops) // step)
    range_indices = parent_indices(n_chunks)
    chunk_starts = starts[range_indices] + step * expand_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    return (
        range_indices,
        chunk_starts,
        np.minimum(chunk_starts + step, stops[range_indices]),
    )


def is_first(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs of consecutive equal rows."""
    return np.append(np.flatnonzero(is_first(*columns)), len(columns[0]))


def find_true_runs(
    mask: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and stops of maximal runs of true values, split at sequence boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[bounds] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any range. Ranges may overlap."""
    order = np.argsort(starts)
    max_stops = np.maximum.accumulate(stops[order])
    clipped_starts = np.maximum(starts[order], np.append(0, max_stops)[:-1])
    edges = np.concatenate(
        [[0], np.column_stack([clipped_starts, max_stops]).ravel(), [size]]
    )
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each sequence along the first axis. Empty sequences sum to zero."""
    is_nonempty = bounds[1:] > bounds[:-1]
    totals = np.add.reduceat(values, bounds[:-1][is_nonempty], dtype=dtype)
    result = np.zeros((len(is_nonempty), *values.shape[1:]), totals.dtype)
    result[is_nonempty] = totals
    return result


def distinct(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct values of each sequence, their bounds and their counts."""
    values = values.copy()
    for start, stop in pairwise(bounds.tolist()):
        values[start:stop].sort()
    is_run_start = np.append(is_first(values), True)
    is_run_start[bounds] = True
    run_offsets = np.flatnonzero(is_run_start)
    return (
        values[run_offsets[:-1]],
        np.searchsorted(run_offsets, bounds),
        np.diff(run_offsets),
    )


def positions_by_step(starts: np.ndarray, stops: np.ndarray) -> list[np.ndarray]:
    """Return one array per step i, holding the i-th position of every range that is long enough.

    This lets a recurrence over all ranges run as one vectorized operation per step.
    """
    order = np.argsort(starts - stops, kind="stable")
    starts, lengths = starts[order], (stops - starts)[order]
    n_active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    return [starts[:n] + step for step, n in enumerate(n_active)]


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Convert the sequences to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
