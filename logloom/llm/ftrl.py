"""Sparse multinomial logistic regression using follow-the-regularised-leader (FTRL) and temperature scaling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_TEMPERATURES = np.geomspace(0.01, 100, 801)


class Example(NamedTuple):
    """A sparse training example: unique feature indices, their values, and the class index."""

    features: np.ndarray
    values: np.ndarray
    label: int


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal (McMahan et al., 2013) with a softmax loss and an elastic-net penalty.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``. A weight is
    exactly zero while its accumulated gradient stays within ``l1``, and ``l2`` shrinks the non-zero weights.
    """

    alpha: float = 0.5
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3

    def fit(
        self, examples: Sequence[Example], num_features: int, num_classes: int
    ) -> np.ndarray:
        """Train on the examples in order and return a ``(num_features, num_classes)`` weight matrix."""
        linear, grad_sq_sum = np.zeros((2, num_features, num_classes))
        for _ in range(self.epochs):
            for indices, values, label in examples:
                old_linear = linear[indices]
                old_grad_sq_sum = grad_sq_sum[indices]
                weights = self._weights(old_linear, old_grad_sq_sum)
                errors = np.exp(log_softmax(values @ weights))
                errors[label] -= 1
                gradients = np.outer(values, errors)
                grad_sq_sum[indices] = new_grad_sq_sum = old_grad_sq_sum + gradients**2
                sigma = (
                    np.sqrt(new_grad_sq_sum) - np.sqrt(old_grad_sq_sum)
                ) / self.alpha
                linear[indices] = old_linear + gradients - sigma * weights
        return self._weights(linear, grad_sq_sum)

    def _weights(self, linear: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        soft_thresholded = linear - np.clip(linear, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


def fit_temperature(logits: np.ndarray, labels: Sequence[int]) -> float:
    """Return the softmax temperature that maximises held-out likelihood, or 1 if there are no labels.

    Labels use Laplace smoothing, so a perfectly classified sample does not yield probabilities of 1.
    """
    if not len(labels):
        return 1.0
    num_rows, num_classes = logits.shape
    targets = (num_rows * np.eye(num_classes)[labels] + 1) / (num_rows + num_classes)
    log_likelihoods = [
        (targets * log_softmax(logits / temperature)).sum()
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmax(log_likelihoods)])


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Compute log-probabilities along the last axis."""
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))
