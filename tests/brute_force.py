"""Brute-force reference implementations of logistic regression and ROC AUC, for small arrays."""

import numpy as np


def predict_probabilities(x, weights):
    """Return predicted probabilities. The last element of ``weights`` is the intercept."""
    return 1 / (1 + np.exp(-(np.asarray(x, dtype=float) @ weights[:-1] + weights[-1])))


def fit_logistic(x, y, loss_weight=1.0):
    """Minimise the L2-regularised, class-balanced log loss and return the coefficients followed by the intercept."""
    y = np.asarray(y, dtype=int)
    design = np.column_stack([np.asarray(x, dtype=float), np.ones(len(y))])
    sample_weights = loss_weight * len(y) / (2 * np.bincount(y)[y])
    penalty = np.diag([1.0] * (design.shape[1] - 1) + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(100):
        p = predict_probabilities(x, weights)
        gradient = design.T @ (sample_weights * (p - y)) + penalty @ weights
        weights -= (
            np.linalg.solve(
                (design.T * sample_weights * p * (1 - p)) @ design + penalty, gradient
            )
            / 2
        )
    assert np.abs(gradient).max() < 1e-7
    return weights


def pairwise_auc(labels, scores):
    """Return ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
