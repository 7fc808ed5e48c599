"""Suffix array and longest common prefix (LCP) array construction for a single shard."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cellmill.llm import ragged
from cellmill.llm.texts import sliding_uint64

_LANE_LENGTH = 128


def build_suffix_array(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Build the suffix array of unsigned ``symbols`` by prefix doubling (Larsson and Sadakane 2007).

    Suffixes that share their first h symbols form a group, ranked by its first row. Sorting a group by the
    ranks h positions ahead doubles h, and singleton groups are skipped in later rounds. If ``depth`` is set,
    the order of suffixes that share their first ``depth`` symbols is unspecified.
    """
    n = len(symbols)
    index_bits = n.bit_length()
    keys, prefix_length = _pack_leading_symbols(symbols, 63 - index_bits)
    suffix_array, rows = np.arange(n), np.arange(n)
    rank_by_position = np.zeros(n + 1, np.int32)
    while True:
        keys, positions = _sort_by_key(keys, suffix_array[rows], index_bits)
        is_group_start = ragged.is_first(keys)
        ranks = np.maximum.accumulate(rows * is_group_start) + 1
        suffix_array[rows], rank_by_position[positions] = positions, ranks
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        if not len(unsorted) or prefix_length >= (depth or n):
            return suffix_array
        rows = rows[unsorted]
        keys = ranks[unsorted] << index_bits | rank_by_position.take(
            positions[unsorted] + prefix_length, mode="clip"
        )
        prefix_length *= 2


def build_lcp_array(
    symbols: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's LCP with its predecessor in ``suffix_array``, capped at ``limit`` (Kasai et al. 2001).

    In text order, the LCP decreases by at most one per position, so comparison resumes from that lower bound.
    To vectorize the loop, the text is split into fixed-length lanes that are processed in lockstep.
    """
    n, itemsize = len(symbols), symbols.itemsize
    padded = np.append(symbols, np.zeros(limit + 1, symbols.dtype))
    blocks = sliding_uint64(padded.tobytes())[::itemsize]
    windows = sliding_window_view(padded, limit + 1)
    ranks = np.full(n + 2, -1, np.int32)
    predecessor = np.full(n, n, np.int32)
    ranks[suffix_array], predecessor[suffix_array[1:]] = np.arange(n), suffix_array[:-1]

    lengths = np.zeros(n, np.min_scalar_type(limit))
    lower_bound = np.zeros(-(-n // _LANE_LENGTH), np.int64)
    for step in range(min(_LANE_LENGTH, n)):
        current = np.arange(step, n, _LANE_LENGTH)
        previous = predecessor[step::_LANE_LENGTH].astype(np.int64)
        lower_bound = lower_bound[: len(current)]
        diff_bits = blocks[current + lower_bound] ^ blocks[previous + lower_bound]
        lcp = lower_bound + np.bitwise_count(~diff_bits & (diff_bits - 1)) // (
            8 * itemsize
        )
        unresolved = np.flatnonzero((diff_bits == 0) & (lcp < limit))
        is_mismatch = windows[current[unresolved]] != windows[previous[unresolved]]
        is_mismatch[:, limit] = True
        lcp[unresolved] = is_mismatch.argmax(axis=1)
        lengths[step::_LANE_LENGTH] = lcp = np.minimum(
            np.minimum(lcp, limit), n - np.maximum(current, previous)
        )
        # The bound holds only if the next two suffixes keep this order, which ties in a depth-limited sort can break.
        lower_bound = np.maximum(lcp - 1, 0) * (
            ranks[previous + 1] < ranks[current + 1]
        )
    return lengths[suffix_array]


def _pack_leading_symbols(symbols: np.ndarray, n_bits: int) -> tuple[np.ndarray, int]:
    """Pack each suffix's prefix into ``n_bits``; return the keys and symbols per key. End of input sorts first."""
    codes = symbols.astype(np.int64) + 1
    symbol_bits = int(codes.max(initial=1)).bit_length()
    n_symbols = max(1, n_bits // symbol_bits)
    keys = codes.copy()
    for offset in range(1, n_symbols):
        keys <<= symbol_bits
        keys[:-offset] |= codes[offset:]
    return keys, n_symbols


def _sort_by_key(
    keys: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by ``keys``. Pairs are packed into one integer if they fit, which is several times faster."""
    if int(keys.max(initial=0)).bit_length() + value_bits > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    packed = keys << value_bits | values
    packed.sort()
    return packed >> value_bits, packed & (2**value_bits - 1)
