"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated in one feature matrix, and ``lengths`` gives the number of rows in each. The
recursions are vectorized across sequences and advance one position per step.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from cartclock.llm.batches import lengths_to_offsets

_TOLERANCE = 1e-6
_LBFGS_HISTORY_SIZE = 20


@dataclass(frozen=True)
class ChainCRF:
    """A CRF with emission (feature, state), transition (state, next state) and initial-state weights."""

    emission: np.ndarray
    transition: np.ndarray
    opening: np.ndarray

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each row's marginal state probabilities, using the forward-backward algorithm."""
        return self._forward_backward(
            features @ self.emission, _rows_by_position(lengths)
        )[0]

    def viterbi(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each row's state on its sequence's most probable path."""
        positions = _rows_by_position(lengths)
        best_scores = features @ self.emission
        best_scores[positions[0]] += self.opening
        backpointers = np.zeros(best_scores.shape, np.intp)
        for rows in positions[1:]:
            candidate_scores = best_scores[rows - 1, :, None] + self.transition
            backpointers[rows] = candidate_scores.argmax(axis=1)
            best_scores[rows] += candidate_scores.max(axis=1)
        # The argmax is correct for the last row of each sequence; backtracking overwrites all others.
        states = best_scores.argmax(axis=1)
        for rows in positions[:0:-1]:
            states[rows - 1] = backpointers[rows, states[rows]]
        return states

    def _forward_backward(
        self, scores: np.ndarray, positions: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the marginals, the expected transition counts and the summed log partition functions."""
        scores[positions[0]] += self.opening
        max_scores = scores.max(axis=1, keepdims=True)
        exp_scores = np.exp(scores - max_scores)
        exp_transition = np.exp(self.transition)
        forward = np.empty_like(exp_scores)
        scale = np.empty_like(max_scores)
        for position, rows in enumerate(positions):
            unnormalized = exp_scores[rows] * (
                forward[rows - 1] @ exp_transition if position else 1.0
            )
            scale[rows] = total = unnormalized.sum(axis=1, keepdims=True)
            forward[rows] = unnormalized / total
        exp_scores /= scale
        backward = np.ones_like(exp_scores)
        transition_sums = np.zeros_like(exp_transition)
        for rows in positions[:0:-1]:
            weighted_backward = exp_scores[rows] * backward[rows]
            backward[rows - 1] = weighted_backward @ exp_transition.T
            transition_sums += forward[rows - 1].T @ weighted_backward
        return (
            forward * backward,
            transition_sums * exp_transition,
            float(np.log(scale).sum() + max_scores.sum()),
        )

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        states: np.ndarray,
        lengths: np.ndarray,
        state_count: int,
        penalty: float = 1.0,
        max_iterations: int = 300,
    ) -> "ChainCRF":
        """Maximize the L2-regularized conditional log-likelihood of ``states``. Empty input gives all-zero weights."""
        features, positions = features.astype(np.float64), _rows_by_position(lengths)
        one_hot_states = np.eye(state_count)[states]
        non_initial_rows = np.setdiff1d(np.arange(len(states)), positions[0])
        weight_offsets = lengths_to_offsets(
            [features.shape[1] * state_count, state_count**2, state_count]
        )

        def unpack(weights: np.ndarray) -> "ChainCRF":
            emission, transition, initial = (
                weights[start:stop] for start, stop in pairwise(weight_offsets)
            )
            return cls(
                emission.reshape(-1, state_count),
                transition.reshape(-1, state_count),
                initial,
            )

        def compute_feature_counts(
            state_probs: np.ndarray, transition_counts: np.ndarray
        ) -> np.ndarray:
            return np.concatenate(
                [
                    (features.T @ state_probs).ravel(),
                    transition_counts.ravel(),
                    state_probs[positions[0]].sum(0),
                ]
            )

        empirical_counts = compute_feature_counts(
            one_hot_states,
            one_hot_states[non_initial_rows - 1].T @ one_hot_states[non_initial_rows],
        )

        def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
            model = unpack(weights)
            state_probs, transition_counts, log_partition = model._forward_backward(
                features @ model.emission, positions
            )
            loss = (
                log_partition
                - weights @ empirical_counts
                + penalty / 2 * weights @ weights
            )
            return (
                loss,
                compute_feature_counts(state_probs, transition_counts)
                - empirical_counts
                + penalty * weights,
            )

        return unpack(
            _minimize(loss_and_gradient, np.zeros(weight_offsets[-1]), max_iterations)
        )


def _rows_by_position(lengths: np.ndarray) -> list[np.ndarray]:
    """Group row indices by their position within a sequence: all first rows, all second rows, and so on."""
    lengths = np.asarray(lengths, np.int64)
    longest_first = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=1))
    )
    return [starts[:count] + position for position, count in enumerate(active_counts)]


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Minimize a strictly convex function using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    value, gradient = objective(point)
    for _ in range(max_iterations):
        if np.linalg.norm(gradient) <= _TOLERANCE:
            break
        step = _descent_direction(gradient, history)
        while (
            not (trial_result := objective(point + step))[0]
            <= value + 1e-4 * gradient @ step
        ):
            step /= 2
        improvement = value - trial_result[0]
        history.append((step, trial_result[1] - gradient))
        point, (value, gradient) = point + step, trial_result
        if improvement <= _TOLERANCE * max(1.0, value):
            break
    return point


def _descent_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
