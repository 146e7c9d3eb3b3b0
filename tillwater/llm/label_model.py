"""Generative label model for weak supervision (Ratner et al., "Data Programming", 2016).

Each labeling function (LF) fires with a probability conditioned on a latent label. LFs that use the
same signal are correlated, so assuming independence would double-count it. Each LF may therefore
also depend on one parent LF in a Chow-Liu forest of the strongest conditional correlations. The
forest and the probabilities are both fitted by expectation-maximisation on vote pattern counts.
"""

from dataclasses import dataclass

import numpy as np

from tillwater.llm.linear import sigmoid

_SMOOTHING = 0.5
# Attribute weaker correlations to the latent label; otherwise the forest could absorb its signal.
_MIN_CORRELATION = 0.3


@dataclass
class LabelModel:
    """Model parameters, where ``firing[y, i, v]`` is P(LF i fires | label y, parent vote v).

    ``joint[y, i, j, v, w]`` is P(LF i votes v, LF j votes w | label y).
    """

    prior: float
    parents: np.ndarray
    firing: np.ndarray
    joint: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of binary votes."""
        parent_votes = np.where(self.parents < 0, 0, votes[:, self.parents])
        fire_probs = self.firing[:, np.arange(len(self.parents)), parent_votes]
        loglik_neg, loglik_pos = np.log(
            np.where(votes, fire_probs, 1 - fire_probs)
        ).sum(axis=2)
        return sigmoid(np.log(self.prior / (1 - self.prior)) + loglik_pos - loglik_neg)

    def accuracies(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated precision and recall of each LF."""
        false_positive_rate, recall = np.diagonal(
            self.joint[..., 1, 1], axis1=1, axis2=2
        )
        true_positives = self.prior * recall
        return (
            true_positives / (true_positives + (1 - self.prior) * false_positive_rate),
            recall,
        )

    def correlations(self) -> np.ndarray:
        """Return the pairwise LF correlations conditioned on the label."""
        return _compute_correlations(self.prior, self.joint)


def _compute_correlations(prior: float, joint: np.ndarray) -> np.ndarray:
    p_both = joint[..., 1, 1]
    p_fire = np.diagonal(p_both, axis1=1, axis2=2)
    cov = np.tensordot(
        [1 - prior, prior], p_both - p_fire[:, :, None] * p_fire[:, None, :], 1
    )
    std = np.sqrt(np.diagonal(cov))
    return cov / np.outer(std, std)


def _maximum_spanning_forest(correlations: np.ndarray) -> np.ndarray:
    """Return each LF's parent in a maximum spanning forest (Prim's algorithm), or -1 for roots."""
    parents = np.full(len(correlations), -1)
    visited = np.arange(len(correlations)) == 0
    while not visited.all():
        outgoing = np.where(np.outer(visited, ~visited), correlations, -np.inf)
        parent, child = np.unravel_index(outgoing.argmax(), outgoing.shape)
        parents[child], visited[child] = (
            parent if outgoing.max() >= _MIN_CORRELATION else -1
        ), True
    return parents


def _estimate_parameters(
    votes: np.ndarray, counts: np.ndarray, probs: np.ndarray
) -> LabelModel:
    """Estimate the model from each vote pattern's probability of being positive (the M-step)."""
    weights = counts * np.stack([1 - probs, probs])
    priors = (weights.sum(axis=1) + _SMOOTHING) / (counts.sum() + 2 * _SMOOTHING)
    one_hot = np.stack([1 - votes, votes], axis=-1)
    joint = np.einsum("yp,piv,pjw->yijvw", weights, one_hot, one_hot, optimize=True)
    # Smooth in proportion to the class priors so that an LF that never fired stays uninformative.
    joint += _SMOOTHING * priors.reshape(2, 1, 1, 1, 1)
    joint /= joint.sum(axis=(3, 4), keepdims=True)

    parents = _maximum_spanning_forest(_compute_correlations(priors[1], joint))
    parent_joint = joint[:, np.arange(len(parents)), parents]
    parent_joint[:, parents < 0] = parent_joint[:, parents < 0].sum(
        axis=3, keepdims=True
    )
    return LabelModel(
        priors[1], parents, parent_joint[:, :, 1] / parent_joint.sum(axis=2), joint
    )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, max_iter: int = 100
) -> LabelModel:
    """Fit a label model to vote patterns, each with a row count and a label (0, 1 or NaN).

    All labels may be NaN. EM is initialised by treating any vote as evidence for label 1.
    """
    is_unlabelled = np.isnan(labels)
    probs = np.where(is_unlabelled, 1 - 0.5 ** votes.sum(axis=1), labels)
    for _ in range(max_iter):
        model = _estimate_parameters(votes, counts, probs)
        prev_probs = probs
        probs = np.where(is_unlabelled, model.posterior(votes), labels)
        if np.allclose(prev_probs, probs, atol=1e-6):
            break
    return model
