"""A linear-chain conditional random field (CRF) that labels each sequence item as content or non-content.

Sequences are concatenated into one feature matrix. Each timestep of the dynamic programming passes is
vectorised across all sequences that are long enough.
"""

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.batches import lengths_to_offsets
from tillhouse.llm.training import minimize


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF that scores ``features @ weights`` per content item and ``transitions[a, b]`` per label transition."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a mask of content items using Viterbi decoding. Ties are resolved in favour of content."""
        best_scores = _emission_scores(features, self.weights)
        backpointers = np.zeros(best_scores.shape, np.int8)
        timesteps = _indices_by_timestep(lengths)
        for indices in timesteps:
            path_scores = best_scores[indices - 1, :, None] + self.transitions
            backpointers[indices] = path_scores[:, 1] >= path_scores[:, 0]
            best_scores[indices] += np.maximum(path_scores[:, 0], path_scores[:, 1])
        labels = (best_scores[:, 1] >= best_scores[:, 0]).astype(np.int8)
        for indices in reversed(timesteps):
            labels[indices - 1] = backpointers[indices, labels[indices]]
        return labels.astype(bool)


def fit_crf(
    features: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    penalty: float = 1.0,
    step_penalty: float = 1.0,
) -> LinearChainCRF:
    """Fit a CRF by maximising the conditional likelihood of ``labels``.

    With no training data, the model labels every item as content.

    Args:
        penalty: L2 regularisation strength for the feature weights.
        step_penalty: L2 regularisation strength for the transition scores.
    """
    features = features.astype(float)
    penalties = np.repeat([penalty, step_penalty], [features.shape[1], 4])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = negative_log_likelihood(
            _model_from_params(params), features, lengths, labels
        )
        return loss + penalties @ params**2 / 2, gradient + penalties * params

    return _model_from_params(minimize(objective, len(penalties)))


def negative_log_likelihood(
    model: LinearChainCRF, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the loss and its gradient (weights, then transitions) with the forward-backward algorithm."""
    labels = labels.astype(np.int64)
    emissions = _emission_scores(features, model.weights)
    timesteps = _indices_by_timestep(lengths)
    forward = emissions.copy()
    backward = np.zeros(emissions.shape)
    for indices in timesteps:
        path_scores = forward[indices - 1, :, None] + model.transitions
        forward[indices] += np.logaddexp(path_scores[:, 0], path_scores[:, 1])
    for indices in reversed(timesteps):
        path_scores = (emissions[indices] + backward[indices])[
            :, None, :
        ] + model.transitions
        backward[indices - 1] = np.logaddexp(path_scores[:, :, 0], path_scores[:, :, 1])

    marginal_scores = forward + backward
    log_partition = np.logaddexp(marginal_scores[:, 0], marginal_scores[:, 1])
    dest_rows = np.concatenate([np.zeros(0, np.int64), *timesteps])
    suffix_scores = (emissions + backward - log_partition[:, None])[dest_rows]
    expected_counts = (
        np.exp(
            forward[dest_rows - 1, :, None]
            + model.transitions
            + suffix_scores[:, None, :]
        )
        .sum(axis=0)
        .ravel()
    )
    observed_counts = np.bincount(
        2 * labels[dest_rows - 1] + labels[dest_rows], minlength=4
    )

    sequence_starts = lengths_to_offsets(lengths)[:-1][lengths > 0]
    loss = (
        log_partition[sequence_starts].sum()
        - emissions[:, 1] @ labels
        - model.transitions.ravel() @ observed_counts
    )
    residuals = np.exp(marginal_scores[:, 1] - log_partition) - labels
    return float(loss), np.concatenate(
        [residuals @ features, expected_counts - observed_counts]
    )


def _model_from_params(params: np.ndarray) -> LinearChainCRF:
    return LinearChainCRF(params[:-4], params[-4:].reshape(2, 2))


def _emission_scores(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.column_stack([np.zeros(len(features)), features @ weights])


def _indices_by_timestep(lengths: np.ndarray) -> list[np.ndarray]:
    """Return the row indices across all sequences for each timestep after the first."""
    order = np.argsort(lengths)
    starts = lengths_to_offsets(lengths)[order]
    finished_counts = np.searchsorted(
        lengths[order], np.arange(1, lengths.max(initial=0)), side="right"
    )
    return [
        starts[num_finished:] + timestep
        for timestep, num_finished in enumerate(finished_counts, 1)
    ]
