"""Bitmap filter for set similarity joins: an exact bound from bitmaps that are cheap to shuffle (Sandes et al. 2020).

Each element toggles one bit of its set's bitmap. Shared elements toggle the same bits in both sets, so the Hamming
distance between two bitmaps is a lower bound on the size of the symmetric difference. For a group of sets, ``ones`` is
the bitwise AND of their bitmaps and ``maybe`` is the bitwise OR, which gives a bound that holds for all their pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cellmill.llm import ragged

_MAX_WORDS = 64
_BITS_PER_DIFFERENCE = 8


@dataclass(frozen=True)
class SetBitmaps:
    """Bitmaps of ``n_words`` 64-bit words, used to prune pairs with a Jaccard similarity below ``min_percent``."""

    n_words: int
    min_percent: int

    @classmethod
    def for_size(cls, size: int, min_percent: int) -> SetBitmaps:
        """Choose a bitmap width, capped at 4,096 bits, large enough to prune dissimilar sets of ``size`` elements."""
        max_differences = 2 * size * (100 - min_percent) // (100 + min_percent)
        return cls(
            min(max_differences * _BITS_PER_DIFFERENCE // 64 + 1, _MAX_WORDS),
            min_percent,
        )

    def of(self, hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Build a bitmap for each set of distinct 64-bit hashes."""
        words = np.zeros((len(bounds) - 1, self.n_words), np.uint64)
        bit_indices = hashes % (64 * self.n_words)
        np.bitwise_xor.at(
            words,
            (ragged.parent_indices(np.diff(bounds)), bit_indices >> 6),
            1 << (bit_indices & 63),
        )
        return ragged.to_list_array(
            self.n_words * np.arange(len(bounds)), words.ravel().view(np.int64)
        )

    def of_group(self, bitmap_col: str) -> list[Column]:
        """Return the ``ones`` (AND) and ``maybe`` (OR) aggregates. Both are null for a group with no bitmaps."""

        def aggregate_words(agg_func: str) -> Column:
            words = ", ".join(
                f"{agg_func}({bitmap_col}[{word}])" for word in range(self.n_words)
            )
            return F.when(F.count(bitmap_col) > 0, F.expr(f"array({words})"))

        return [
            aggregate_words("bit_and").alias("ones"),
            aggregate_words("bit_or").alias("maybe"),
        ]

    def may_link(self, a: str, b: str) -> Column:
        """Test whether two (``size``, ``ones``, ``maybe``) structs can meet the threshold. Null bitmaps always pass."""
        min_differences = " + ".join(
            f"bit_count({a}.ones[{word}] & ~{b}.maybe[{word}] | {b}.ones[{word}] & ~{a}.maybe[{word}])"
            for word in range(self.n_words)
        )
        max_differences = f"({a}.size + {b}.size) * {100 - self.min_percent} div {100 + self.min_percent}"
        return F.expr(f"coalesce({min_differences} <= {max_differences}, true)")
