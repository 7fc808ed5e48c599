"""A compressed full-text index (FM-index) over one shard, with vectorized batch search."""

from __future__ import annotations

import numpy as np

from cellmill.llm import ragged
from cellmill.llm.suffix_array import build_lcp_array, build_suffix_array

_END, _SEPARATOR, _FIRST_SYMBOL = 0, 1, 2
_LANE_LENGTH = 96


class WaveletTree:
    """Stores a sequence of small integers as one bit vector per level, most significant bit first.

    Each level is stored contiguously, with all left children before all right children (the wavelet matrix of
    Claude, Navarro and Ordóñez 2015), so descending a level takes one rank query and no pointers.
    """

    def __init__(self, values: np.ndarray) -> None:
        self._levels = []
        for shift in reversed(range(int(values.max(initial=1)).bit_length())):
            bits = (values >> shift & 1).astype(bool)
            words = np.packbits(
                np.append(bits, np.zeros(32 - len(bits) % 32, bool)), bitorder="little"
            ).view("<u4")
            # Each block packs 32 data bits in its low half and the number of preceding ones in its high half.
            rank_blocks = (
                ragged.lengths_to_bounds(np.bitwise_count(words))[:-1] << 32 | words
            )
            self._levels.append(
                (shift, rank_blocks, len(bits) - np.count_nonzero(bits))
            )
            values = np.concatenate([values.compress(~bits), values.compress(bits)])

    def descend(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map ``positions`` to the leaves of ``values``: the leaf's offset plus the value's rank at that position."""
        for shift, rank_blocks, n_zeros in self._levels:
            rank1 = _rank1(rank_blocks, positions)
            positions = np.where(
                values >> shift & 1, n_zeros + rank1, positions - rank1
            )
        return positions

    def smallest(self, ranges: np.ndarray) -> np.ndarray:
        """Return the minimum value in each half-open range ``[ranges[0], ranges[1])``."""
        min_values = np.zeros(ranges.shape[1], np.int64)
        for _, rank_blocks, n_zeros in self._levels:
            rank1 = _rank1(rank_blocks, ranges)
            rank0 = ranges - rank1
            all_ones = rank0[0] == rank0[1]
            min_values = 2 * min_values + all_ones
            ranges = np.where(all_ones, n_zeros + rank1, rank0)
        return min_values


class FMIndex:
    """The Burrows-Wheeler transform of a set of texts, stored in a wavelet tree (Ferragina and Manzini 2000).

    ``symbols`` and ``bounds`` hold the texts as zero-based integers. Each text has a date, encoded as a small integer.
    A second wavelet tree stores the date of every suffix, so a search can be restricted to earlier texts.
    Match lengths are capped at ``limit`` symbols.
    """

    def __init__(
        self, symbols: np.ndarray, bounds: np.ndarray, dates: np.ndarray, limit: int
    ) -> None:
        text = np.append(
            np.insert(symbols + _FIRST_SYMBOL, bounds[1:], _SEPARATOR), _END
        ).astype(np.uint32)
        suffix_array = build_suffix_array(text)
        self._limit, self._n_rows = limit, len(text)
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._dates = WaveletTree(
            np.append(np.repeat(dates, np.diff(bounds) + 1), 0).astype(np.uint32)[
                suffix_array
            ]
        )

        first_rows = ragged.lengths_to_bounds(np.bincount(text))[:-1]
        self._leaf_to_row = first_rows - self._preceding.descend(
            np.arange(len(first_rows)), np.zeros_like(first_rows)
        )
        self._shared = np.append(
            build_lcp_array(text, suffix_array, limit), np.uint8(0)
        )
        self._previous_lower = _previous_lower(self._shared)
        self._next_lower = self._n_rows - _previous_lower(self._shared[::-1])[::-1]

    def matching_statistics(
        self, symbols: np.ndarray, bounds: np.ndarray, dates: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each query position, among earlier-dated indexed texts.

        Backward search extends a match to the left. On a mismatch, the match is truncated on the right to its
        parent LCP interval (Ohlebusch, Gog and Kügel 2010). Query texts are split into lanes that are searched
        in lockstep, each starting ``limit`` - 1 symbols past its end.
        """
        text_indices, starts, ends = ragged.cut(bounds[:-1], bounds[1:], _LANE_LENGTH)
        positions, dates = (
            np.minimum(ends + self._limit - 1, bounds[text_indices + 1]) - 1,
            dates[text_indices],
        )
        lengths = np.zeros(len(text_indices), np.int64)
        ranges = np.stack([lengths, lengths + self._n_rows])
        statistics = np.zeros(len(symbols), np.int64)
        while len(positions):
            extended, is_found = self._prepend(
                symbols[positions] + _FIRST_SYMBOL, ranges, dates
            )
            can_advance = is_found | (lengths == 0)
            ranges, lengths = np.where(is_found, extended, ranges), lengths + is_found
            mismatched = np.flatnonzero(~can_advance)
            ranges[:, mismatched], lengths[mismatched] = self._widen(
                ranges[:, mismatched]
            )

            is_final = can_advance & (positions < ends)
            statistics[positions[is_final]] = lengths[is_final]
            positions = positions - can_advance
            active_lanes = np.flatnonzero(positions >= starts)
            positions, starts, ends, dates, lengths, ranges = (
                state.take(active_lanes, axis=-1)
                for state in (positions, starts, ends, dates, lengths, ranges)
            )
        return np.minimum(statistics, self._limit)

    def _prepend(
        self, symbols: np.ndarray, ranges: np.ndarray, dates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one backward search step. Return the new ranges and whether each match occurs in an earlier text."""
        in_alphabet = symbols < len(self._leaf_to_row)
        symbols = symbols * in_alphabet
        extended = self._preceding.descend(symbols, ranges) + self._leaf_to_row[symbols]
        return extended, in_alphabet & (extended[0] < extended[1]) & (
            self._dates.smallest(extended) < dates
        )

    def _widen(self, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix range and prefix length of each match's parent LCP interval."""
        edges = np.where(
            self._shared[ranges[0]] >= self._shared[ranges[1]], ranges[0], ranges[1]
        )
        return (
            np.stack([self._previous_lower[edges], self._next_lower[edges]]),
            self._shared[edges],
        )


def _rank1(rank_blocks: np.ndarray, positions: np.ndarray) -> np.ndarray:
    block = rank_blocks.take(positions >> 5)
    return (block >> 32) + np.bitwise_count(block & ((1 << (positions & 31)) - 1))


def _previous_lower(values: np.ndarray) -> np.ndarray:
    """Find the index of each previous smaller value by pointer jumping. ``values[0]`` must be 0; zeros map to it."""
    pointers = np.where(values > 0, np.arange(len(values), dtype=np.int32) - 1, 0)
    pending = np.flatnonzero(values)
    while len(pending := pending[values[pointers[pending]] >= values[pending]]):
        pointers[pending] = pointers[pointers[pending]]
    return pointers
