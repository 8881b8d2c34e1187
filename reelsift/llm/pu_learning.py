"""Positive-unlabelled (PU) learning of a linear classifier, without negative examples.

The risk estimator follows Kiryo, Niu, du Plessis and Sugiyama, "Positive-Unlabeled Learning with
Non-Negative Risk Estimator", 2017. The class prior is the best-bin estimate of Garg, Wu, Smola,
Balakrishnan and Lipton, "Mixture Proportion Estimation and PU Learning", 2021.
"""

from collections.abc import Callable
from functools import partial

import numpy as np

PRIOR_RANGE = (0.01, 0.99)
# A larger delta lets noise pick the threshold, which underestimates the prior and rejects positives.
_BOUND_DELTA = 1e-6
_MAX_STEPS = 1000
_TOLERANCE = 3e-4


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Map margins to scores between 0 and 1 with the logistic function."""
    return (1 + np.tanh(margins / 2)) / 2


def estimate_class_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the fraction of positives among unlabelled rows from ascending score histograms.

    The scores must come from a ``fit_logistic_regression`` model trained on other rows. Above a
    high enough threshold only positives remain, so the ratio of the two samples' tail fractions
    equals the prior. Uses the threshold that minimises the upper confidence bound on that ratio.
    """
    sample_sizes = positives.sum(), unlabelled.sum()
    positive_tail = np.cumsum(positives[::-1])[::-1][positives > 0] / sample_sizes[0]
    unlabelled_tail = np.cumsum(unlabelled[::-1])[::-1][positives > 0] / sample_sizes[1]
    error_bound = sum(
        np.sqrt(np.log(4 / _BOUND_DELTA) / (2 * size)) for size in sample_sizes
    )
    best_bin = np.argmin((unlabelled_tail + error_bound) / positive_tail)
    return float(
        np.clip(unlabelled_tail[best_bin] / positive_tail[best_bin], *PRIOR_RANGE)
    )


def fit_non_negative(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float, penalty: float
) -> np.ndarray:
    """Fit weights that minimise the non-negative PU risk under the sigmoid loss.

    The last feature must be the constant 1 for the intercept. The negative-class loss is estimated
    as the unlabelled loss minus the positives' contribution. A negative estimate can only come from
    overfitting, so it is clipped at zero. Always predicting the majority class is a local minimum,
    so the optimiser is warm-started from a class-balanced fit.
    """

    def gradient(weights: np.ndarray, positive_weight: float) -> np.ndarray:
        positive_scores = sigmoid(positives @ weights)
        unlabelled_scores = sigmoid(unlabelled @ weights)
        positive_grad = (
            positive_scores * (1 - positive_scores) @ positives / len(positive_scores)
        )
        grad = -positive_weight * positive_grad
        if unlabelled_scores.mean() > prior * positive_scores.mean():
            unlabelled_grad = (
                unlabelled_scores
                * (1 - unlabelled_scores)
                @ unlabelled
                / len(unlabelled_scores)
            )
            grad += (unlabelled_grad - prior * positive_grad) / (1 - prior)
        return grad

    weights = np.zeros(positives.shape[1])
    for odds in (1.0, prior / (1 - prior)):
        weights = _minimize_adam(
            partial(gradient, positive_weight=odds), weights, penalty
        )
    return weights


def fit_logistic_regression(
    positives: np.ndarray, negatives: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a class-balanced logistic regression to the two samples and return its weights."""
    if not (len(positives) and len(negatives)):
        return np.zeros(positives.shape[1], np.float32)

    def gradient(weights: np.ndarray) -> np.ndarray:
        positive_grad = (sigmoid(positives @ weights) - 1) @ positives / len(positives)
        return positive_grad + sigmoid(negatives @ weights) @ negatives / len(negatives)

    return _minimize_adam(gradient, np.zeros(positives.shape[1]), penalty)


def _minimize_adam(
    gradient: Callable, initial_weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Run Adam with learning rate decay until convergence. The L2 penalty skips the intercept."""
    weights = initial_weights.astype(np.float32)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, _MAX_STEPS + 1):
        grad = gradient(weights)
        grad[:-1] += penalty * weights[:-1]
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        grad_rms = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
        update = 0.3 / step**0.5 * first_moment / (1 - 0.9**step) / grad_rms
        weights -= update
        if np.abs(update).max() < _TOLERANCE:
            break
    return weights
