"""Linear classifiers over sparse features, for training sets that fit in a single process."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tillwater.llm.arrays import reduce_rows

Loss = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 8


@dataclass
class SparseRows:
    """CSR-style matrix: row ``i`` has value ``scales[i]`` at ``columns[offsets[i]:offsets[i + 1]]``.

    Duplicate entries within a row are summed.
    """

    columns: np.ndarray
    offsets: np.ndarray
    scales: np.ndarray | float = 1.0

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return (
            reduce_rows(np.add, weights.take(self.columns), self.offsets) * self.scales
        )

    def weighted_sum(self, row_weights: np.ndarray, n_features: int) -> np.ndarray:
        """Return the sum of the rows, weighted by ``row_weights``."""
        values = np.repeat(row_weights * self.scales, np.diff(self.offsets))
        return np.bincount(self.columns, values, n_features)


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -x))


def squared_hinge(labels: np.ndarray, sample_weights: np.ndarray) -> Loss:
    """Return the weighted squared hinge (SVM) loss function for labels of +1 and -1."""

    def loss(scores: np.ndarray) -> tuple[float, np.ndarray]:
        slack = np.maximum(0, 1 - labels * scores)
        return (sample_weights * slack**2).sum(), -2 * sample_weights * labels * slack

    return loss


def cross_entropy(targets: np.ndarray, sample_weights: np.ndarray) -> Loss:
    """Return the weighted logistic regression loss function for probabilistic targets."""

    def loss(scores: np.ndarray) -> tuple[float, np.ndarray]:
        value = (sample_weights * (np.logaddexp(0, scores) - targets * scores)).sum()
        return value, sample_weights * (sigmoid(scores) - targets)

    return loss


def fit_weights(
    rows: SparseRows, loss: Loss, l2: np.ndarray, max_iter: int
) -> np.ndarray:
    """Minimise the loss of the rows' scores plus sum(l2 * weights ** 2) / 2 using L-BFGS."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        value, score_grad = loss(rows.times(weights))
        l2_grad = l2 * weights
        return (
            value + _dot(l2_grad, weights) / 2,
            rows.weighted_sum(score_grad, len(l2)) + l2_grad,
        )

    weights, history = np.zeros(len(l2)), deque(maxlen=_LBFGS_HISTORY_SIZE)
    value, gradient = objective(weights)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        if -_dot(step, gradient) <= 1e-7 * value:
            break
        while (trial := objective(weights + step))[0] > value + 1e-4 * _dot(
            step, gradient
        ):
            step /= 2
        if _dot(step, grad_diff := trial[1] - gradient) > 0:
            history.append((step, grad_diff))
        weights, (value, gradient) = weights + step, trial
    return weights


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    # Unlike np.dot, einsum starts no BLAS threads that would compete with Spark's.
    return np.einsum("i,i", a, b)


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over recent (step, gradient difference) pairs."""
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(_dot(step, result) / _dot(step, grad_diff))
        result -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        result *= _dot(step, grad_diff) / _dot(grad_diff, grad_diff)
    for step, grad_diff in history:
        result += (
            alphas.pop() - _dot(grad_diff, result) / _dot(step, grad_diff)
        ) * step
    return result
