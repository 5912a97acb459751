"""Linear-chain conditional random field (CRF), vectorised over a batch of sequences."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from riskweir.llm.arrays import group_offsets, expand_groups

_LBFGS_HISTORY_SIZE = 10
_CONVERGENCE_TOLERANCE = 1e-5


class _Lattice:
    """Time-major layout of concatenated sequences: ``order`` lists all first tokens, then all second tokens, etc.

    Sequences are sorted by descending length, so the tokens at each time step align with a prefix of the previous
    step. ``links`` pairs the slice of those predecessors with the slice of each step.
    """

    def __init__(self, lengths: np.ndarray):
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        steps, sequences = expand_groups(batch_sizes)
        self.order = group_offsets(lengths)[longest_first[sequences]] + steps
        offsets = group_offsets(batch_sizes).tolist()
        self.links = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, (start, end) in zip(offsets, pairwise(offsets[1:]))
        ]


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF model with parameters ``weights[feature, label]`` and ``transitions[label, next label]``.

    Tokens are passed as a matrix of feature indices with one column per token, along with the sequence lengths.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence using Viterbi decoding. Ties resolve to the lower label."""
        lattice = _Lattice(lengths)
        scores = np.ascontiguousarray(
            _emissions(self.weights, features).take(lattice.order, axis=0).T
        )
        transitions = self.transitions[:, :, None]
        for prev, step in lattice.links:
            best_incoming = (scores[:, None, prev] + transitions).max(axis=0)
            # Only relative scores matter, so keep them small to preserve precision on long sequences.
            scores[:, step] += best_incoming - best_incoming[0]
        path = scores.argmax(axis=0)
        for prev, step in reversed(lattice.links):
            path[prev] = (scores[:, prev] + self.transitions[:, path[step]]).argmax(
                axis=0
            )
        labels = np.empty_like(path)
        labels[lattice.order] = path
        return labels


def fit_crf(
    features: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    shape: tuple[int, int],
    ridge: float,
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-regularised conditional log-likelihood. ``shape`` is (n_features, n_labels)."""
    lattice, n_labels = _Lattice(lengths), shape[1]
    seen_ids, dense_ids = np.unique(features[:, lattice.order], return_inverse=True)
    dense_ids, one_hot = (
        dense_ids.reshape(features.shape),
        np.eye(n_labels)[labels[lattice.order]],
    )

    def count_features(marginals: np.ndarray) -> np.ndarray:
        columns = [
            np.bincount(dense_ids.ravel(), np.tile(col, len(dense_ids)), len(seen_ids))
            for col in marginals.T
        ]
        return np.column_stack(columns)

    true_pairs = sum(
        (one_hot[prev].T @ one_hot[step] for prev, step in lattice.links),
        np.zeros((n_labels,) * 2),
    )
    observed = np.vstack([true_pairs, count_features(one_hot)])

    def loss_fn(params: np.ndarray) -> tuple[float, np.ndarray]:
        transitions, weights = np.split(params, [n_labels])
        log_partition, marginals, pair_counts = _forward_backward(
            _emissions(weights, dense_ids), transitions, lattice
        )
        loss = log_partition + np.vdot(params, ridge / 2 * params - observed)
        return (
            loss,
            np.vstack([pair_counts, count_features(marginals)])
            - observed
            + ridge * params,
        )

    transitions, fitted = np.split(
        _minimise_lbfgs(loss_fn, np.zeros_like(observed)).astype(np.float32), [n_labels]
    )
    weights = np.zeros(shape, np.float32)
    weights[seen_ids] = fitted
    return LinearChainCRF(weights, transitions)


def _emissions(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    scores = weights.take(features[0], axis=0)
    for template in features[1:]:
        scores += weights.take(template, axis=0)
    return scores


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, lattice: _Lattice
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log partition function, the per-token label marginals and the expected transition counts."""
    shifts = emissions.max(axis=1, keepdims=True)
    exp_emissions = np.exp(emissions - shifts)
    exp_transitions = np.exp(transitions)
    scales = exp_emissions.sum(axis=1, keepdims=True)
    forward = exp_emissions / scales
    for prev, step in lattice.links:
        unnormalised = forward[prev] @ exp_transitions * exp_emissions[step]
        scales[step] = unnormalised.sum(axis=1, keepdims=True)
        forward[step] = unnormalised / scales[step]
    backward = np.ones_like(forward)
    pair_sums = np.zeros_like(exp_transitions)
    for prev, step in reversed(lattice.links):
        weighted_backward = exp_emissions[step] * backward[step] / scales[step]
        backward[prev] = weighted_backward @ exp_transitions.T
        pair_sums += forward[prev].T @ weighted_backward
    return (
        shifts.sum() + np.log(scales).sum(),
        forward * backward,
        pair_sums * exp_transitions,
    )


def _minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex loss using L-BFGS with backtracking line search, until the loss converges."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = loss_fn(params)
    while gradient.any():
        step = -_apply_inverse_hessian(gradient, history)
        while not (trial := loss_fn(params + step))[0] <= loss + 1e-4 * np.vdot(
            gradient, step
        ):
            step /= 2
        if loss - trial[0] <= _CONVERGENCE_TOLERANCE * abs(loss):
            return params + step
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from past steps and gradient differences."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(np.vdot(step, direction) / np.vdot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= np.vdot(step, grad_diff) / np.vdot(grad_diff, grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop() - np.vdot(grad_diff, direction) / np.vdot(step, grad_diff)
        ) * step
    return direction
