"""A linear-chain conditional random field for span tagging (Lafferty, McCallum and Pereira 2001).

Each token has one feature index per row of ``features``. ``offsets`` splits the tokens into sequences,
each of which is implicitly padded with an ``OUTSIDE`` token at both ends.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cellmill.llm import ragged

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF parameters: ``weights`` is indexed by (feature, tag) and ``transitions`` by (tag, next tag)."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return the emission scores, with shape (tokens, tags)."""
        return sum(self.weights.take(row, axis=0) for row in features)

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely tags using the Viterbi algorithm.

        A token that scores best as ``OUTSIDE`` regardless of its neighbours is ``OUTSIDE`` on the best path. This
        holds for most tokens, so sequences are split at them into short runs that are decoded in a vectorised pass.
        """
        scores = self.emissions(features)
        two_step_scores = self.transitions[:, :, None] + self.transitions
        max_gain = (two_step_scores - two_step_scores[:, [OUTSIDE]]).max(axis=(0, 2))
        is_candidate = (
            np.maximum(
                scores[:, BEGIN] + max_gain[BEGIN], scores[:, INSIDE] + max_gain[INSIDE]
            )
            >= scores[:, OUTSIDE]
        )
        starts, stops = ragged.find_true_runs(is_candidate, offsets)

        steps = ragged.positions_by_step(starts, stops)[1:]
        backpointers = np.zeros(scores.shape, np.int8)
        scores[starts] += self.transitions[OUTSIDE]
        for tokens in steps:
            path_scores = scores[tokens - 1][:, :, None] + self.transitions
            backpointers[tokens] = path_scores.argmax(axis=1)
            scores[tokens] += path_scores.max(axis=1)

        tags = np.full(len(scores), OUTSIDE, np.int8)
        tags[stops - 1] = (scores[stops - 1] + self.transitions[:, OUTSIDE]).argmax(
            axis=1
        )
        for tokens in reversed(steps):
            tags[tokens - 1] = backpointers[tokens, tags[tokens]]
        return tags

    def expectations(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token tag marginals and expected transition counts using the forward-backward algorithm."""
        emissions = self.emissions(features)
        exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        exp_transitions = np.exp(self.transitions)
        steps = ragged.positions_by_step(offsets[:-1], offsets[1:])[1:]
        # Forward messages (alpha) are over the previous token's tag, backward messages (beta) over the token's own.
        alpha = np.tile(np.eye(len(TAGS))[OUTSIDE], (len(exp_emissions), 1))
        beta = np.tile(exp_transitions[:, OUTSIDE], (len(exp_emissions), 1))
        for tokens in steps:
            alpha[tokens] = _normalise_rows(
                alpha[tokens - 1] @ exp_transitions * exp_emissions[tokens - 1]
            )
        for tokens in reversed(steps):
            beta[tokens - 1] = _normalise_rows(
                (beta[tokens] * exp_emissions[tokens]) @ exp_transitions.T
            )

        joint = alpha @ exp_transitions * exp_emissions * beta
        totals = joint.sum(axis=1, keepdims=True)
        marginals = joint / totals
        transitions = exp_transitions * ((alpha / totals).T @ (exp_emissions * beta))
        transitions[:, OUTSIDE] += marginals[offsets[1:] - 1].sum(axis=0)
        return marginals, transitions


def fit_crf(
    features: np.ndarray,
    offsets: np.ndarray,
    tags: np.ndarray,
    n_features: int,
    n_epochs: int,
    l2_penalty: float,
) -> LinearChainCRF:
    """Maximise the log-likelihood of ``tags``, minus ``l2_penalty`` / 2 times the squared weights, using AdaGrad.

    The iterates oscillate around the optimum, so the result is averaged over the second half of the epochs.
    """
    active_features, feature_indices = np.unique(features, return_inverse=True)
    model = LinearChainCRF(
        np.zeros((len(active_features), len(TAGS))), np.zeros((len(TAGS), len(TAGS)))
    )
    padded_tags = np.insert(tags, offsets, OUTSIDE)
    observed_transitions = np.zeros_like(model.transitions)
    np.add.at(observed_transitions, (padded_tags[:-1], padded_tags[1:]), 1)

    parameters = (model.weights, model.transitions)
    accumulators = [np.ones_like(values) for values in parameters]
    means = [np.zeros_like(values) for values in parameters]
    for epoch in range(n_epochs):
        marginals, transitions = model.expectations(feature_indices, offsets)
        residuals = [
            np.tile((tags == tag) - marginals[:, tag], len(feature_indices))
            for tag in TAGS
        ]
        weight_gradient = np.column_stack(
            [np.bincount(feature_indices.ravel(), residual) for residual in residuals]
        )
        for values, accumulator, gradient in zip(
            parameters,
            accumulators,
            (weight_gradient, observed_transitions - transitions),
        ):
            gradient = gradient - l2_penalty * values
            accumulator += gradient**2
            values += _LEARNING_RATE * gradient / np.sqrt(accumulator)
        for mean, values in zip(means, parameters):
            mean += (values - mean) / max(epoch - n_epochs // 2 + 1, 1)

    weights = np.zeros((n_features, len(TAGS)), np.float32)
    weights[active_features], transitions = means
    return LinearChainCRF(weights, transitions.astype(np.float32))


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
