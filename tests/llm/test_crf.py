from itertools import pairwise, product

import numpy as np
import pytest

from tillhouse.llm.crf import LinearChainCRF, fit_crf, negative_log_likelihood

LENGTHS = np.array([3, 0, 1, 7, 2, 0])


def score_all_label_sequences(
    model: LinearChainCRF, features: np.ndarray
) -> dict[tuple, float]:
    return {
        labels: features @ model.weights @ labels
        + sum(model.transitions[pair] for pair in pairwise(labels))
        for labels in product((0, 1), repeat=len(features))
    }


@pytest.mark.parametrize("seed", range(5))
def test_decoding_likelihood_and_gradient_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(LENGTHS.sum(), 3))
    params = rng.normal(size=7)
    labels = rng.integers(2, size=len(features))
    offsets = np.cumsum(LENGTHS)[:-1]

    def build_model(params: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(params[:3], params[3:].reshape(2, 2))

    def score_sequences(params: np.ndarray) -> list[dict[tuple, float]]:
        return [
            score_all_label_sequences(build_model(params), sequence)
            for sequence in np.split(features, offsets)
        ]

    def compute_loss(params: np.ndarray) -> float:
        sequences = zip(score_sequences(params), np.split(labels, offsets), strict=True)
        return sum(
            np.logaddexp.reduce([*scores.values()]) - scores[tuple(targets)]
            for scores, targets in sequences
        )

    expected_labels = [
        label
        for scores in score_sequences(params)
        for label in max(scores, key=scores.get)
    ]
    assert build_model(params).decode(features, LENGTHS).tolist() == expected_labels
    loss, gradient = negative_log_likelihood(
        build_model(params), features, LENGTHS, labels
    )
    assert loss == pytest.approx(compute_loss(params))
    assert gradient == pytest.approx(
        [(compute_loss(params + step) - loss) / 1e-6 for step in np.eye(7) * 1e-6],
        abs=1e-4,
    )


def test_zero_feature_item_is_labelled_from_neighbours():
    labels = np.repeat([True, False] * 20, 10)
    model = fit_crf(
        (2.0 * labels - 1)[:, None] * (np.arange(400) % 2)[:, None],
        np.full(10, 40),
        labels,
    )
    assert (
        model.decode(np.array([[1], [0], [1], [-1], [0], [-1]]), np.array([6])).tolist()
        == [True] * 3 + [False] * 3
    )
