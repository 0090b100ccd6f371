"""Tests for linear-chain CRF inference, checked against brute-force path enumeration."""

from itertools import pairwise, product

import numpy as np
import pytest

from cartclock.llm.crf import ChainCRF


def _compute_path_weights(model, features):
    emission_scores = features @ model.emission

    def score_path(path):
        transition_scores = model.transition[path[:-1], path[1:]]
        return (
            model.opening[path[0]]
            + emission_scores[range(len(path)), path].sum()
            + transition_scores.sum()
        )

    return {
        path: np.exp(score_path(path))
        for path in product(range(3), repeat=len(features))
    }


def test_marginals_and_viterbi_match_brute_force():
    rng = np.random.default_rng(0)
    model = ChainCRF(
        rng.normal(size=(4, 3)), rng.normal(size=(3, 3)), rng.normal(size=3)
    )
    lengths = np.array([3, 0, 1, 5, 2])
    features = rng.normal(size=(lengths.sum(), 4))
    marginals = model.marginals(features, lengths)
    states = model.viterbi(features, lengths)
    for start, stop in pairwise(np.unique([0, *lengths.cumsum()])):
        weights = _compute_path_weights(model, features[start:stop])
        assert tuple(states[start:stop]) == max(weights, key=weights.get)
        expected = sum(
            np.eye(3)[list(path)] * weight for path, weight in weights.items()
        ) / sum(weights.values())
        np.testing.assert_allclose(marginals[start:stop], expected)


def test_transitions_predict_states_for_rows_without_features():
    states = np.tile([0, 1, 0, 1, 0, 1, 0, 1, 0, 1], 20)
    features = np.zeros((len(states), 2))
    features[::5] = np.eye(2)[states[::5]]
    lengths = np.full(40, 5)
    assert (
        ChainCRF.fit(features, states, lengths, 2).viterbi(features, lengths) == states
    ).all()


def test_long_sequence_does_not_underflow():
    model = ChainCRF(
        np.array([[-30.0, 30.0]]), np.array([[5.0, -5.0], [-5.0, 5.0]]), np.zeros(2)
    )
    assert model.marginals(np.ones((20_000, 1)), np.array([20_000]))[
        :, 1
    ] == pytest.approx(1)


def test_empty_training_data_gives_uniform_marginals():
    model = ChainCRF.fit(np.zeros((0, 3)), np.zeros(0, int), np.zeros(0, int), 2)
    assert model.marginals(np.ones((2, 3)), np.array([2])) == pytest.approx(0.5)
