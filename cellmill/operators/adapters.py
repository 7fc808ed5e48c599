"""3' adapter detection that tolerates substitutions and indels, using bit-parallel edit distance (Myers 1999).

Adjacent entries in a column of the adapter-by-read edit distance matrix differ by at most one. A column therefore fits
in two bit vectors, and about a dozen word operations advance it by one base. This is vectorized over a batch of reads.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from cellmill.functions.arrays import flatten_bytes
from cellmill.protocol import Adapter

_NO_MATCH = np.iinfo(np.int32).min


def find_adapter(bases: Column, adapter: Adapter = Adapter()) -> Column:
    """Return the best match's 0-based ``start``, ``adapter_bases`` and ``n_errors``, all null if there is no match.

    A match aligns either the full adapter to any substring of the read, or an adapter prefix to a suffix of the
    read. Matches are ranked by highest score (adapter bases minus twice the errors), then leftmost start, then
    fewest errors. Bases other than A, C, G and T never match.
    """

    def match_batch(reads: pa.Array) -> pa.Array:
        return find_best_matches(reads, adapter)

    return F.arrow_udf(match_batch, "start int, adapter_bases int, n_errors int")(bases)


def find_best_matches(reads: pa.Array, adapter: Adapter) -> pa.StructArray:
    """Implement ``find_adapter`` for one batch. Reads are scanned in reverse to get a distance for every start."""
    if not pc.all(pc.string_is_ascii(reads)).as_py():
        reads = pc.replace_substring_regex(reads, "[^ACGT]", "N")
    data, offsets = flatten_bytes(reads)
    longest_first = np.argsort(-np.diff(offsets), kind="stable")
    ends = offsets[1:][longest_first]
    lengths = np.diff(offsets)[longest_first]
    pattern = adapter.bases.encode()
    best = _BestMatchTracker(len(reads))

    def scan_start_positions(
        n_bases: int, rows: np.ndarray, scan_lengths: np.ndarray, anchored: bool
    ) -> None:
        column = _EditDistanceColumn(
            pattern[:n_bases][::-1], len(rows), anchored=anchored
        )
        for n_scanned, distances in enumerate(
            column.scan(data, ends[rows] - 1, scan_lengths, step=-1)
        ):
            passing = np.flatnonzero(distances <= adapter.max_errors(n_bases))
            best.offer(
                rows[passing],
                n_bases,
                lengths[rows[passing]] - n_scanned,
                distances[passing],
            )

    scan_start_positions(len(pattern), np.arange(len(reads)), lengths, anchored=False)

    # One forward scan of each read's suffix scores all adapter prefixes. Only the top-scoring ones need a start position.
    suffix_lengths = np.minimum(
        lengths, len(pattern) + adapter.max_errors(len(pattern))
    )
    prefix_distances = _EditDistanceColumn(pattern, len(reads), anchored=False).after(
        data, ends - suffix_lengths, suffix_lengths
    )
    scores = {
        n_bases: np.where(
            n_errors <= adapter.max_errors(n_bases), n_bases - 2 * n_errors, _NO_MATCH
        )
        for n_bases, n_errors in enumerate(prefix_distances, start=1)
        if adapter.min_overlap <= n_bases < len(pattern)
    }
    max_score = np.max([best.score, *scores.values()], axis=0)
    for n_bases, score in scores.items():
        rows = np.flatnonzero((score == max_score) & (score != _NO_MATCH))
        scan_start_positions(
            n_bases,
            rows,
            np.minimum(lengths[rows], n_bases + adapter.max_errors(n_bases)),
            anchored=True,
        )
    return best.to_arrow().take(np.argsort(longest_first))


class _EditDistanceColumn:
    """Edit distances, per text, from each pattern prefix to a substring ending at the last scanned character.

    The substring may start anywhere, or only at the first scanned character if ``anchored``.
    """

    def __init__(self, pattern: bytes, n_texts: int, anchored: bool) -> None:
        self._n_rows = len(pattern)
        self._all_rows = 2 ** len(pattern) - 1
        self._anchored = int(anchored)
        # Use the smallest dtype with one bit per row; above 64 bits this falls back to Python integers.
        word_dtype = np.min_scalar_type(self._all_rows)
        self._rows_with = np.zeros(256, word_dtype)
        for row, character in enumerate(pattern):
            self._rows_with[character] |= 1 << row
        self._rising = np.full(n_texts, self._all_rows, word_dtype)
        self._falling = np.zeros(n_texts, word_dtype)
        self._last_row = np.full(n_texts, len(pattern), np.int32)

    def scan(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, step: int
    ) -> Iterator[np.ndarray]:
        """Yield the full pattern's distances after 0, 1, 2, ... characters, for the texts at least that long.

        ``lengths`` must be non-increasing, so that the active texts always come first.
        """
        yield self._last_row
        for n_scanned, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        ):
            self._advance(data[starts[:n_active] + step * n_scanned])
            yield self._last_row[:n_active]

    def after(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Scan the texts forwards and return the final distances, one row per pattern prefix of length 1, 2, ..."""
        for _ in self.scan(data, starts, lengths, step=1):
            pass
        rows = range(self._n_rows)
        increments, decrements = (
            np.array([bits >> row & 1 for row in rows], np.int32)
            for bits in (self._rising, self._falling)
        )
        return np.cumsum(increments - decrements, axis=0)

    def _advance(self, characters: np.ndarray) -> None:
        active = slice(len(characters))
        last_row_bit = 1 << self._n_rows - 1
        match_mask = self._rows_with[characters]
        vert_pos = self._rising[active]
        vert_neg = self._falling[active]
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        self._last_row[active] += (horiz_pos & last_row_bit) != 0
        self._last_row[active] -= (horiz_neg & last_row_bit) != 0
        horiz_pos_shifted = horiz_pos << 1 | self._anchored
        horiz_neg_shifted = horiz_neg << 1
        self._rising[active] = (
            horiz_neg_shifted | ~(diag_zero | horiz_pos_shifted)
        ) & self._all_rows
        self._falling[active] = horiz_pos_shifted & diag_zero & self._all_rows


class _BestMatchTracker:
    """Tracks the best match found so far for each read."""

    def __init__(self, n_reads: int) -> None:
        self.score = np.full(n_reads, _NO_MATCH, np.int32)
        self._start, self._n_errors = np.zeros((2, n_reads), np.int32)

    def offer(
        self, rows: np.ndarray, n_bases: int, start: np.ndarray, n_errors: np.ndarray
    ) -> None:
        score = n_bases - 2 * n_errors
        best_score = self.score[rows]
        best_start = self._start[rows]
        wins_tiebreak = (start < best_start) | (
            (start == best_start) & (n_errors < self._n_errors[rows])
        )
        is_better = (score > best_score) | ((score == best_score) & wins_tiebreak)
        for current, candidate in (
            (self.score, score),
            (self._start, start),
            (self._n_errors, n_errors),
        ):
            current[rows[is_better]] = candidate[is_better]

    def to_arrow(self) -> pa.StructArray:
        fields = {
            "start": self._start,
            "adapter_bases": self.score + 2 * self._n_errors,
            "n_errors": self._n_errors,
        }
        arrays = [
            pa.array(values, mask=self.score == _NO_MATCH) for values in fields.values()
        ]
        return pa.StructArray.from_arrays(arrays, list(fields))
