"""Token alignment fragments, which form a monoid under concatenation.

A *cut* is a byte offset that is a token boundary for both tokenizers, and the tokens between two cuts form a *group*.
The tokens that end in a byte range form a *fragment*: an open prefix up to the first cut, closed groups, and an open
suffix after the last cut. Concatenating two fragments merges the left suffix and the right prefix into one group.
The operation is associative, so adjacent fragments of a text can be combined in any grouping.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cellmill.llm import ragged
from cellmill.llm.kernels import Columns
from cellmill.llm.tokenizer_pair import TokenizerPair, Tokens

_SIDE_SCHEMA = "struct<prefix: array<int>, closed: array<int>, sizes: array<int>, suffix: array<int>>"
FRAGMENT_SCHEMA = (
    f"a {_SIDE_SCHEMA}, b {_SIDE_SCHEMA}, has_cut boolean, is_lossless boolean"
)

_EMPTY_IDS = np.zeros(0, np.int32)


class FragmentSide(NamedTuple):
    """One tokenizer's token ids in a fragment. ``sizes`` holds the number of ``closed`` ids in each group."""

    prefix: np.ndarray = _EMPTY_IDS
    closed: np.ndarray = _EMPTY_IDS
    sizes: np.ndarray = _EMPTY_IDS
    suffix: np.ndarray = _EMPTY_IDS


@dataclass(frozen=True)
class Fragment:
    """The aligned tokens of a byte range, all in the prefix if it has no cut. ``Fragment()`` is the ``+`` identity."""

    a: FragmentSide = FragmentSide()
    b: FragmentSide = FragmentSide()
    has_cut: bool = False
    is_lossless: bool = True

    def __add__(self, other: Fragment) -> Fragment:
        def concat_sides(left: FragmentSide, right: FragmentSide) -> FragmentSide:
            if not self.has_cut:
                return right._replace(
                    prefix=np.concatenate([left.prefix, right.prefix])
                )
            boundary_ids = np.concatenate([left.suffix, right.prefix])
            if not other.has_cut:
                return left._replace(suffix=boundary_ids)
            sizes = np.concatenate(
                [left.sizes, [len(boundary_ids)], right.sizes], dtype=np.int32
            )
            return FragmentSide(
                left.prefix,
                np.concatenate([left.closed, boundary_ids, right.closed]),
                sizes,
                right.suffix,
            )

        sides = concat_sides(self.a, other.a), concat_sides(self.b, other.b)
        return Fragment(
            *sides,
            self.has_cut or other.has_cut,
            self.is_lossless and other.is_lossless,
        )

    def ends(self) -> Fragment:
        """Return a copy without the closed groups, which do not affect how the fragment merges with its neighbors."""
        sides = (
            FragmentSide(prefix=side.prefix, suffix=side.suffix)
            for side in (self.a, self.b)
        )
        return Fragment(*sides, self.has_cut, self.is_lossless)

    @classmethod
    def from_rows(cls, rows: pa.Table | pa.RecordBatch) -> Iterator[Fragment]:
        """Deserialize fragments from rows with the columns of ``FRAGMENT_SCHEMA``."""
        for a, b, has_cut, is_lossless in zip(
            rows["a"], rows["b"], rows["has_cut"], rows["is_lossless"]
        ):
            sides = (
                FragmentSide(
                    *(side[field].values.to_numpy() for field in FragmentSide._fields)
                )
                for side in (a, b)
            )
            yield cls(*sides, has_cut.as_py(), is_lossless.as_py())

    def to_row(self) -> Columns:
        """Serialize the fragment to a single row. This is the inverse of ``from_rows``."""

        def to_struct(side: FragmentSide) -> pa.Array:
            fields = side._asdict().items()
            return ragged.to_struct_array(
                **{
                    name: ragged.to_list_array([0, len(values)], values)
                    for name, values in fields
                }
            )

        flags = {"has_cut": [self.has_cut], "is_lossless": [self.is_lossless]}
        return {"a": to_struct(self.a), "b": to_struct(self.b), **flags}


def build_fragments(
    pair: TokenizerPair,
    encoded: pa.RecordBatch,
    range_starts: np.ndarray,
    range_ends: np.ndarray,
) -> Columns:
    """Build a fragment for each encoded chunk in a batch. Offset 0, the start of a document, counts as a cut.

    A chunk that either tokenizer cannot round-trip exactly gets no tokens and has ``is_lossless`` set to false.
    """
    a, b, is_lossless = pair.place(encoded)
    row_offsets, range_ends = (
        ragged.lengths_to_bounds(range_ends),
        range_ends * is_lossless,
    )

    def filter_to_range(tokens: Tokens) -> Tokens:
        in_range = np.flatnonzero(
            (tokens.ends > range_starts[tokens.rows])
            & (tokens.ends <= range_ends[tokens.rows])
        )
        ids, rows, ends = (values[in_range] for values in tokens)
        return Tokens(ids, rows, row_offsets[rows] + ends)

    def find_cut_tokens(tokens: Tokens, other_tokens: Tokens) -> np.ndarray:
        is_end = np.zeros(row_offsets[-1] + 1, bool)
        is_end[other_tokens.ends] = True
        return np.flatnonzero(is_end[tokens.ends])

    a, b = filter_to_range(a), filter_to_range(b)
    a_sides, has_cut = _build_sides(a, find_cut_tokens(a, b), range_starts == 0)
    b_sides, _ = _build_sides(b, find_cut_tokens(b, a), range_starts == 0)
    return {"a": a_sides, "b": b_sides, "has_cut": has_cut, "is_lossless": is_lossless}


def _build_sides(
    tokens: Tokens, cut_tokens: np.ndarray, starts_with_cut: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Build each row's ``FragmentSide`` and ``has_cut`` flag from the indices of the tokens that end at a cut."""
    bounds = np.searchsorted(tokens.rows, np.arange(len(starts_with_cut) + 1))
    starts = bounds[:-1]
    stops = bounds[1:]
    cut_token_bounds = np.searchsorted(cut_tokens, bounds)
    cuts = np.insert(
        cut_tokens + 1, cut_token_bounds[:-1][starts_with_cut], starts[starts_with_cut]
    )
    cut_bounds = cut_token_bounds + ragged.lengths_to_bounds(starts_with_cut)
    has_cut = np.diff(cut_bounds) > 0
    n_groups = np.diff(cut_bounds) - has_cut

    first_cuts, last_cuts = stops.copy(), stops.copy()
    first_cuts[has_cut], last_cuts[has_cut] = (
        cuts[cut_bounds[:-1][has_cut]],
        cuts[cut_bounds[1:][has_cut] - 1],
    )

    def gather_slices(
        values: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> pa.Array:
        return ragged.to_list_array(
            ragged.lengths_to_bounds(lengths),
            values[ragged.expand_ranges(offsets, lengths)],
        )

    sides = ragged.to_struct_array(
        prefix=gather_slices(tokens.ids, starts, first_cuts - starts),
        closed=gather_slices(tokens.ids, first_cuts, last_cuts - first_cuts),
        sizes=gather_slices(np.diff(cuts).astype(np.int32), cut_bounds[:-1], n_groups),
        suffix=gather_slices(tokens.ids, last_cuts, stops - last_cuts),
    )
    return sides, has_cut
