"""A linear-chain conditional random field (CRF) for sparse sequence tagging, where tag 0 means "outside"."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class LinearChainCrf:
    """Per-tag feature weights and tag transition scores. Sequences are implicitly padded with tag 0 at both ends.

    Tokens are flattened across sequences: `features` has one array per feature type, with one feature ID per token,
    and sequence i spans the tokens from `bounds[i]` to `bounds[i + 1]` (exclusive).
    """

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: Sequence[np.ndarray]) -> np.ndarray:
        return sum(self.weights.take(feature_ids, axis=0) for feature_ids in features)

    def decode(self, features: Sequence[np.ndarray], bounds: np.ndarray) -> np.ndarray:
        """Return the most likely tags for every sequence.

        A run of nonzero tags can be on the best path only if it scores at least as well as all zeros. An upper
        bound on that gain prunes nearly all tokens in one pass, and Viterbi runs on the remaining spans.
        """
        emissions = self.emissions(features)
        best_entry = self.transitions.max(axis=0) - self.transitions[0, 0]
        best_exit = self.transitions[1:, 0].max() - self.transitions[0, 0]
        best_nonzero = np.maximum.reduce(
            [emissions[:, tag] + best_entry[tag] for tag in range(1, len(best_entry))]
        )
        gains = np.append(0.0, np.cumsum(best_nonzero - emissions[:, 0]))
        gain_bound = (
            np.maximum.accumulate(gains[::-1])[-2::-1]
            - np.minimum.accumulate(gains)[:-1]
            + best_exit
        )
        candidates = np.flatnonzero(gain_bound > -1e-3)

        tags = np.zeros(len(emissions), np.int8)
        split_indices = (
            np.flatnonzero((np.diff(candidates) > 1) | np.isin(candidates[1:], bounds))
            + 1
        )
        for span in np.split(candidates, split_indices) if len(candidates) else ():
            tags[span] = viterbi(emissions[span], self.transitions)
        return tags


def viterbi(emissions: np.ndarray, transitions: np.ndarray) -> list[int]:
    """Return the highest-scoring tags for a token span, assuming tag 0 on both sides."""
    scores = transitions[0] + emissions[0]
    backpointers = []
    for emission in emissions[1:]:
        path_scores = scores[:, None] + transitions
        backpointers.append(path_scores.argmax(axis=0))
        scores = path_scores.max(axis=0) + emission
    tags = [int((scores + transitions[:, 0]).argmax())]
    for pointers in reversed(backpointers):
        tags.append(int(pointers[tags[-1]]))
    return tags[::-1]


def fit_crf(
    features: Sequence[np.ndarray],
    tags: np.ndarray,
    bounds: np.ndarray,
    *,
    n_features: int,
    n_tags: int,
    steps: int = 60,
    l2: float = 0.1,
) -> LinearChainCrf:
    """Fit a CRF to short tagged sequences by maximizing the L2-regularized conditional likelihood with AdaGrad."""
    lengths = np.diff(bounds)
    token_mask = np.arange(lengths.max() + 1)[:, None] < lengths
    # The padded arrays below are indexed by (position, sequence). Map each of their tokens to its flat index.
    token_indices = (np.arange(len(token_mask))[:, None] + bounds[:-1])[token_mask]
    features = [feature_ids[token_indices] for feature_ids in features]
    targets = np.zeros((*token_mask.shape, n_tags))
    targets[..., 0] = 1
    targets[token_mask] = np.eye(n_tags)[tags[token_indices]]
    prev_targets = np.concatenate([targets[-1:], targets[:-1]])
    observed_transitions = np.einsum("psa,psb->ab", prev_targets, targets)

    model = LinearChainCrf(np.zeros((n_features, n_tags)), np.zeros((n_tags, n_tags)))
    accumulators = [
        np.full_like(model.weights, 1.0),
        np.full_like(model.transitions, 1.0),
    ]
    for _ in range(steps):
        # Padding is constrained to tag 0, so it contributes equally to the observed and expected counts.
        potentials = targets.copy()
        potentials[token_mask] = np.exp(model.emissions(features))
        marginals, expected_transitions = _forward_backward(
            potentials, np.exp(model.transitions)
        )
        errors = (marginals - targets)[token_mask].T.copy()
        weight_gradient = np.column_stack(
            [
                sum(
                    np.bincount(feature_ids, tag_errors, n_features)
                    for feature_ids in features
                )
                for tag_errors in errors
            ]
        )
        gradients = [weight_gradient, expected_transitions - observed_transitions]
        for params, gradient, accumulator in zip(
            [model.weights, model.transitions], gradients, accumulators
        ):
            gradient += l2 * params
            accumulator *= 0.7
            accumulator += gradient**2 + 1e-8
            params -= 0.3 * gradient / np.sqrt(accumulator)
    return model


def _forward_backward(
    potentials: np.ndarray, transition_potentials: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tag marginals by position and sequence, and the expected count of each tag transition."""
    forward = [
        np.broadcast_to(np.eye(len(transition_potentials))[0], potentials.shape[1:])
    ]
    scaled = []
    for potential in potentials:
        predicted = forward[-1] @ transition_potentials
        scaled.append(potential / np.einsum("st,st->s", predicted, potential)[:, None])
        forward.append(predicted * scaled[-1])
    backward = np.ones_like(forward[-1])
    marginals = np.empty_like(potentials)
    pair_sums = np.zeros_like(transition_potentials)
    for position in reversed(range(len(potentials))):
        marginals[position] = forward[position + 1] * backward
        weighted_backward = scaled[position] * backward
        pair_sums += forward[position].T @ weighted_backward
        backward = weighted_backward @ transition_potentials.T
    return marginals, pair_sums * transition_potentials
