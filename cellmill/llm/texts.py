"""Vectorized word splitting and hashing over a text column stored as one contiguous UTF-8 buffer."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cellmill.llm import ragged

PIECE_BYTES = 2**20

_NGRAM_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Build a 256-entry lookup table in which bit i is set for each byte that matches the regex ``patterns[i]``."""
    return bytes(
        sum(
            1 << bit
            for bit, pattern in enumerate(patterns)
            if re.fullmatch(pattern, bytes([byte]))
        )
        for byte in range(256)
    )


NON_SPACE_BYTES = build_byte_class_table(rb"[^\x20\x09-\x0D]")


class WordSpans(NamedTuple):
    """Byte ranges of words. The words of text i are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray


class TextBuffer(NamedTuple):
    """Texts concatenated into one byte buffer. Text i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        """Create a buffer from an Arrow string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            bytes(memoryview(data or b"")[bounds[0] : bounds[-1]]), bounds - bounds[0]
        )

    @property
    def array(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def lower(self) -> TextBuffer:
        """Return a copy with ASCII letters lowercased."""
        return TextBuffer(self.data.lower(), self.bounds)

    def classes(self, table: bytes) -> np.ndarray:
        """Look up each byte in a table from ``build_byte_class_table``."""
        return np.frombuffer(self.data.translate(table), np.uint8)

    def words(self, word_bytes: bytes = NON_SPACE_BYTES) -> WordSpans:
        """Return the spans of the maximal runs of bytes flagged in the ``word_bytes`` table."""
        starts, stops = ragged.find_true_runs(
            self.classes(word_bytes).view(bool), self.bounds
        )
        return WordSpans(starts, stops, np.searchsorted(starts, self.bounds))

    def slices(self, starts: np.ndarray, stops: np.ndarray) -> pa.LargeBinaryArray:
        """Extract the given byte ranges as an Arrow array."""
        if np.any(starts[1:] < stops[:-1]):
            return pa.array(
                [self.data[a:b] for a, b in zip(starts.tolist(), stops.tolist())],
                pa.large_binary(),
            )
        with_gaps = TextBuffer(
            self.data, np.append(0, np.column_stack([starts, stops]))
        ).to_arrow()
        return with_gaps.take(np.arange(1, len(with_gaps), 2))

    def without(self, starts: np.ndarray, stops: np.ndarray) -> TextBuffer:
        """Return a copy with the given byte ranges removed. They must be sorted, disjoint and each within one text."""
        removed_before = ragged.lengths_to_bounds(stops - starts)[
            np.searchsorted(starts, self.bounds)
        ]
        return TextBuffer(
            self.array[~ragged.coverage_mask(starts, stops, len(self.data))].tobytes(),
            self.bounds - removed_before,
        )

    def hashes(self, words: WordSpans) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        blocks = sliding_uint64(self.data)
        lengths = words.stops - words.starts
        hashes = mix64(
            blocks[words.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        word_indices, block_starts, block_stops = ragged.cut(
            words.starts[long_words] + 8, words.stops[long_words], 8
        )
        block_offsets = (block_starts - words.starts[long_words][word_indices]).view(
            np.uint64
        )
        tail_hashes = mix64(
            mix64(blocks[block_starts] & _LOW_BYTE_MASKS[block_stops - block_starts])
            + block_offsets
        )
        hashes[long_words] += ragged.sums(tail_hashes, ragged.run_bounds(word_indices))
        return mix64(hashes)


def split_long_text(column: pa.Array, separator: bytes) -> Iterator[pa.Array]:
    """Split a column holding a single long text into single-row chunks. Yield any other column unchanged.

    Each chunk ends with the first match of ``separator``, a regex of ASCII characters, after ``PIECE_BYTES`` bytes.
    """
    data = memoryview(column[0].as_buffer() or b"") if len(column) == 1 else b""
    if len(data) <= PIECE_BYTES:
        yield column
        return
    start, pattern = 0, re.compile(separator)
    while start < len(data):
        match = pattern.search(data, start + PIECE_BYTES)
        stop = match.end() if match else len(data)
        yield pa.array([bytes(data[start:stop])], pa.large_binary()).view(
            pa.large_string()
        )
        start = stop


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padding the end of the data."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to uint64 values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def ngram_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of every window of ``width`` symbols by repeatedly doubling the window length."""
    symbols = symbols.astype(np.uint64, copy=False)
    hashes, length = symbols, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-length] * pow(_NGRAM_HASH_BASE, length, 2**64) + hashes[length:]
        )
        length *= 2
        if bit == "1":
            hashes = hashes[:-1] * _NGRAM_HASH_BASE + symbols[length:]
            length += 1
    return mix64(hashes)


def shingles(
    word_hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``width``-word shingles, in order, and their per-text bounds.

    A text with fewer than ``width`` words has a single shingle covering all of them. A text with no words has none.
    """
    n_words = np.diff(bounds)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    padded_bounds = ragged.lengths_to_bounds(np.maximum(n_words, width))
    padded = np.zeros(padded_bounds[-1], np.uint64)
    padded[ragged.expand_ranges(padded_bounds[:-1], n_words)] = word_hashes
    return ngram_hashes(padded, width)[
        ragged.expand_ranges(padded_bounds[:-1], n_shingles)
    ], ragged.lengths_to_bounds(n_shingles)
