"""A linear-chain conditional random field (CRF) with binary labels, 0 and 1.

Sequences are concatenated in one array. `offsets` holds each start index, then the total length.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


def _forward_pass(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute both label probabilities at each position, given the sequence up to that position.

    This is a cumulative product of 2 x 2 matrices, computed as a parallel prefix scan in a
    logarithmic number of vectorised steps. Each sequence's first matrix has identical rows, which
    makes the result independent of the preceding sequences.
    """
    prob_diff = np.tanh(np.clip(scores, -30, 30) / 2)
    emissions = np.stack([1 - prob_diff, 1 + prob_diff])
    product = np.exp(transitions - transitions.max())[:, :, None] * emissions
    product[:, :, offsets[:-1]] = emissions[:, offsets[:-1]]
    for level in range(int(np.diff(offsets).max() - 1).bit_length()):
        left = product[:, :, : -(1 << level)]
        right = product[:, :, 1 << level :]
        combined = left[:, 0, None] * right[0] + left[:, 1, None] * right[1]
        right[:] = combined / combined.sum(axis=(0, 1))
    return product.sum(axis=0) / product.sum(axis=(0, 1))


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the marginal of label 1 at each position, the expected transition counts and log Z.

    `scores` holds the emission score of label 1 at each position, and `transitions[i, j]` is the
    score of label j following label i.
    """
    forward = _forward_pass(scores, transitions, offsets)
    backward = _forward_pass(scores[::-1], transitions.T, offsets[-1] - offsets[::-1])[
        :, ::-1
    ]
    non_start_idx = np.delete(np.arange(len(scores)), offsets[:-1])
    messages = forward[:, None, non_start_idx - 1] * np.exp(transitions)[:, :, None]
    pair_marginals = messages * backward[:, non_start_idx]
    pair_marginals /= pair_marginals.sum(axis=(0, 1))

    marginals = forward[1].copy()
    marginals[non_start_idx - 1] = pair_marginals[1].sum(axis=0)
    log_messages = np.zeros_like(forward)
    log_messages[:, non_start_idx] = np.log(messages.sum(axis=0))
    return (
        marginals,
        pair_marginals.sum(axis=2),
        np.logaddexp(log_messages[0], log_messages[1] + scores).sum(),
    )


def _minimise_lbfgs(
    loss_fn: Callable, params: np.ndarray, tolerance: float = 1e-5
) -> np.ndarray:
    """Minimise a strictly convex `loss_fn`, which returns its value and gradient, using L-BFGS."""
    history = deque(maxlen=20)
    loss, gradient = loss_fn(params)
    while True:
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        direction /= max(1.0, np.linalg.norm(direction))
        while (trial := loss_fn(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction /= 2
        if loss - trial[0] <= tolerance * abs(loss):
            return params + direction
        history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary linear-chain CRF model.

    The emission score of label 1 is `features @ weights + bias`, and `moves[i, j]` is the
    transition score from label i to label j.
    """

    weights: np.ndarray
    bias: float
    moves: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 at each position, given the full sequence."""
        return forward_backward(
            features @ self.weights + self.bias, self.moves, offsets
        )[0]


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    l2_penalty: float = 1.0,
) -> LinearChainCRF:
    """Fit a CRF by maximising the conditional log-likelihood with L2 regularisation.

    The regularisation term is `l2_penalty` times half the squared norm of the parameters. With no
    training rows, the model assigns both labels equal probability at every position.
    """
    if not len(labels):
        return LinearChainCRF(np.zeros(features.shape[1]), 0.0, np.zeros((2, 2)))
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.01)
    design_matrix = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
    non_start_idx = np.delete(np.arange(len(labels)), offsets[:-1])
    observed_counts = np.bincount(
        2 * labels[non_start_idx - 1] + labels[non_start_idx], minlength=4
    )

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        transitions = params[:4]
        scores = design_matrix @ params[4:]
        marginals, expected_counts, log_z = forward_backward(
            scores, transitions.reshape(2, 2), offsets
        )
        gradient = np.concatenate(
            [
                expected_counts.ravel() - observed_counts,
                (marginals - labels) @ design_matrix,
            ]
        )
        loss = log_z - scores @ labels - transitions @ observed_counts
        return loss + l2_penalty * params @ params / 2, gradient + l2_penalty * params

    best_params = _minimise_lbfgs(
        compute_loss_and_gradient, np.zeros(4 + design_matrix.shape[1])
    )
    weights = best_params[4:-1] / scale
    return LinearChainCRF(
        weights, best_params[-1] - weights @ mean, best_params[:4].reshape(2, 2)
    )
