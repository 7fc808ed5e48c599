"""K-d trees over the letter-count vectors of words.

Each vector is unary-encoded in 64 bits, where a bit is set if a given letter occurs at least a given number of times.
L1 distance then equals Hamming distance, a splitting plane is a single bit, and the corners of a bounding box are
the bitwise AND and OR of its points. Counts with no assigned bit are ignored. This can only underestimate
distances, so range searches have no false negatives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from cellmill.llm import ragged
from cellmill.llm.texts import TextBuffer

_N_BITS = 64
_BIT_MASKS = np.uint64(1) << np.arange(_N_BITS, dtype=np.uint64)


def to_code_points(words: pa.Array) -> np.ndarray:
    """Convert equal-length words to a matrix of code points with one row per word."""
    return np.frombuffer(
        TextBuffer.of(words).data.decode().encode("utf-32-le"), np.uint32
    ).reshape(len(words), -1)


class KDTree:
    """A k-d tree that splits nodes until each leaf has at most ``leaf_size`` words or a single distinct vector.

    By default, each node stores the minimum bounding box of its words. With ``covers_space`` it stores the full
    region bounded by its ancestors' splitting planes, so a tree built from a sample maps any word to exactly one
    leaf. ``leaves`` holds the leaf ID of each word in ``code_points``.
    """

    def __init__(
        self, code_points: np.ndarray, leaf_size: float = 1, covers_space: bool = False
    ) -> None:
        thresholds, word_counts = np.unique(
            _encode_letter_occurrences(code_points), return_counts=True
        )
        most_balanced = np.argsort(
            np.abs(2 * word_counts - len(code_points)), kind="stable"
        )[:_N_BITS]
        self._thresholds = np.sort(thresholds[most_balanced])
        self.leaves = np.zeros(len(code_points), np.int64)

        points = self.vectors(code_points)
        word_ids = np.arange(len(code_points))
        sizes = np.array([len(code_points)])
        region = np.array([[0], [2**_N_BITS - 1]], np.uint64)
        levels = []
        n_nodes = 0
        while len(sizes):
            level_points = points[word_ids]
            offsets = ragged.lengths_to_bounds(sizes)[:-1]
            nodes = ragged.parent_indices(sizes)
            bbox = np.array(
                [
                    np.bitwise_and.reduceat(level_points, offsets),
                    np.bitwise_or.reduceat(level_points, offsets),
                ]
            )
            is_split = (sizes > leaf_size) & (bbox[0] != bbox[1])
            self.leaves[word_ids] = n_nodes + nodes
            n_nodes += len(sizes)
            first_children = np.where(
                is_split, n_nodes + 2 * (np.cumsum(is_split) - 1), 0
            )
            levels.append((*(region if covers_space else bbox), first_children))

            word_ids = word_ids[is_split[nodes]]
            level_points = level_points[is_split[nodes]]
            sizes = sizes[is_split]
            split_bits = _choose_split_bits(level_points, sizes)
            nodes = ragged.parent_indices(sizes)
            children = 2 * nodes + (level_points & split_bits[nodes] != 0)
            word_ids = word_ids[np.argsort(children, kind="stable")]
            sizes = np.bincount(children)
            region = np.repeat(region[:, is_split], 2, axis=1)
            region[1, 0::2] &= ~split_bits
            region[0, 1::2] |= split_bits
        self._lows, self._highs, self._first_children = map(
            np.concatenate, zip(*levels)
        )

    def vectors(self, code_points: np.ndarray) -> np.ndarray:
        """Encode the letter counts of equal-length words as bit vectors, using this tree's bit assignment."""
        occurrences = _encode_letter_occurrences(code_points)
        bit_indices = np.minimum(
            np.searchsorted(self._thresholds, occurrences), len(self._thresholds) - 1
        )
        return np.bitwise_or.reduce(
            _BIT_MASKS[bit_indices] * (self._thresholds[bit_indices] == occurrences),
            axis=1,
        )

    def search(
        self, code_points: np.ndarray, max_extra: int, max_missing: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word indices and leaf IDs of all pairs within range, traversing the tree breadth-first.

        The two components of the L1 distance to a box are bounded separately: ``max_extra`` limits the letters a word
        has beyond the upper corner, and ``max_missing`` limits the letters of the lower corner that it lacks.
        """
        points, matches = self.vectors(code_points), []
        queries = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        while len(queries):
            query_points = points[queries]
            n_extra = np.bitwise_count(query_points & ~self._highs[nodes])
            n_missing = np.bitwise_count(self._lows[nodes] & ~query_points)
            in_range = (n_extra <= max_extra) & (n_missing <= max_missing)
            children = self._first_children[nodes]
            at_leaf = np.flatnonzero(in_range & (children == 0))
            at_internal = np.flatnonzero(in_range & (children > 0))
            matches.append((queries[at_leaf], nodes[at_leaf]))
            queries = np.tile(queries[at_internal], 2)
            children = children[at_internal]
            nodes = np.concatenate([children, children + 1])
        return tuple(map(np.concatenate, zip(*matches)))


def _encode_letter_occurrences(code_points: np.ndarray) -> np.ndarray:
    """Pack each letter's code point into the high 32 bits and its occurrence index in the word into the low bits."""
    sorted_codes = np.sort(code_points, axis=1).astype(np.int64)
    positions = np.arange(code_points.shape[1])
    run_starts = np.maximum.accumulate(
        positions * (sorted_codes != np.roll(sorted_codes, 1, axis=1)), axis=1
    )
    return sorted_codes << 32 | positions - run_starts


def _choose_split_bits(points: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return, for each node, the mask of the bit that splits its points most evenly."""
    bits = np.unpackbits(
        points.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, _N_BITS)
    n_set = ragged.sums(bits, ragged.lengths_to_bounds(sizes), np.int32)
    return _BIT_MASKS[np.abs(2 * n_set - sizes[:, None]).argmin(axis=1)]
