"""Marginalisation over the segmentations of a word too long for a single lattice, such as text without spaces.

At any split point in a word, a segmentation has either a piece boundary or exactly one piece crossing it. These few
options are the split point's *states*. Between the states of consecutive split points lies a short segment that can be
tokenized independently. The word is therefore modelled as a chain over states, and its segments are scored in a batch
like ordinary words. The result is exact: every segmentation is counted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 512

_NO_PIECE = -1
_N_SPLIT_CANDIDATES = 8


class LongWord:
    """A space-prefixed word split into segments, whose distinct values are stored in ``stretches``.

    ``piece_ids`` maps vocabulary pieces to IDs, and ``reach`` is the maximum piece length in bytes.
    """

    def __init__(self, word: bytes, piece_ids: Mapping[bytes, int], reach: int) -> None:
        text = b" " + word
        margin = 2 * reach + _N_SPLIT_CANDIDATES
        step = max(SEGMENT_BYTES, margin)
        inner_splits = (
            _find_best_split(text, pos, piece_ids, reach)
            for pos in range(step, len(text) - margin, step)
        )
        splits = [
            [(0, 0, _NO_PIECE)],
            *inner_splits,
            [(len(text), len(text), _NO_PIECE)],
        ]

        segment_to_id: dict[bytes, int] = {}
        self._links = []
        for prev_states, next_states in pairwise(splits):
            segments = [
                [text[stop:start] for start, _, _ in next_states]
                for _, stop, _ in prev_states
            ]
            segment_ids = [
                [
                    segment_to_id.setdefault(segment, len(segment_to_id))
                    for segment in row
                ]
                for row in segments
            ]
            self._links.append(
                (
                    np.array(segment_ids, np.int32),
                    np.array([piece_id for _, _, piece_id in next_states]),
                )
            )
        self.stretches = pa.array(list(segment_to_id), pa.large_binary())

    def log_likelihood(
        self, segment_scores: np.ndarray, log_probs: np.ndarray
    ) -> np.ndarray:
        """Compute the log-likelihood per language from (segments, languages) and (pieces, languages) log probabilities."""
        *_, final_scores = _forward_pass(self._moves(segment_scores, log_probs))
        return final_scores[0]

    def expected_uses(
        self, segment_scores: np.ndarray, log_probs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the expected counts of segments and of pieces crossing a split point, given single-language inputs."""
        transitions = list(self._moves(segment_scores, log_probs))
        forward = list(_forward_pass(transitions))
        backward = list(_forward_pass(t.swapaxes(0, 1) for t in reversed(transitions)))
        segment_counts = np.zeros(len(segment_scores))
        piece_counts = np.zeros(len(log_probs) + 1)
        for (segment_ids, piece_ids), alpha, transition, beta in zip(
            self._links, forward, transitions, backward[-2::-1]
        ):
            posteriors = np.exp(alpha[:, None] + transition + beta - forward[-1])[
                :, :, 0
            ]
            np.add.at(segment_counts, segment_ids, posteriors)
            np.add.at(piece_counts, piece_ids, posteriors.sum(axis=0))
        return segment_counts, piece_counts[:_NO_PIECE]

    def _moves(
        self, segment_scores: np.ndarray, log_probs: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield (states, next states, languages) transition log probabilities, including the next state's piece."""
        for segment_ids, piece_ids in self._links:
            yield segment_scores[segment_ids] + np.where(
                piece_ids[:, None] == _NO_PIECE, 0, log_probs[piece_ids]
            )


def _forward_pass(transitions: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Run the forward algorithm, yielding the scores at every split point, including the first."""
    return accumulate(
        transitions,
        lambda alpha, t: np.logaddexp.reduce(alpha[:, None] + t),
        initial=np.zeros((1, 1)),
    )


def _find_best_split(
    text: bytes, min_pos: int, piece_ids: Mapping[bytes, int], reach: int
) -> list[tuple[int, int, int]]:
    """Find the split point with the fewest states at or just after ``min_pos``.

    Returns its states as (start, stop, piece ID) tuples. In real text, there is often only one.
    """
    candidates = []
    for pos in range(min_pos, min_pos + _N_SPLIT_CANDIDATES):
        spans = (
            (start, stop)
            for start in range(pos - reach, pos)
            for stop in range(pos + 1, start + reach + 1)
        )
        crossing_pieces = [
            (start, stop, piece_ids[piece])
            for start, stop in spans
            if (piece := text[start:stop]) in piece_ids
        ]
        candidates.append([(pos, pos, _NO_PIECE), *crossing_pieces])
        if not crossing_pieces:
            break
    return min(candidates, key=len)
