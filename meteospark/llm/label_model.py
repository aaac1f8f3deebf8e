"""Weak supervision: fit models from noisy labeling function votes instead of ground-truth labels.

Both estimators take distinct vote or feature patterns and their counts, aggregated by Spark over the whole corpus.
"""

import numpy as np

# Prior on each labeling function's accuracy, and the strength of that prior as a pseudo-count of votes.
PRIOR_ACCURACY = 0.85
PRIOR_VOTES = 20


def estimate_accuracies(
    votes: np.ndarray,
    counts: np.ndarray,
    positive_share: float,
    tolerance: float = 1e-7,
    max_iter: int = 1000,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeling function's accuracy and each pattern's positive-class probability.

    Uses expectation-maximisation. ``votes`` has one row per pattern and one column per labeling function: 1 for
    positive, -1 for negative and 0 for abstain. Errors are assumed to be independent. A labeling function that
    performs no better than chance is ignored rather than inverted.
    """
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    for _ in range(max_iter):
        posterior = _sigmoid(_logit(positive_share) + votes @ _logit(accuracies))
        expected_correct = (counts * posterior) @ (votes > 0) + (
            counts * (1 - posterior)
        ) @ (votes < 0)
        estimates = (expected_correct + PRIOR_ACCURACY * PRIOR_VOTES) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        previous = accuracies
        accuracies = estimates.clip(0.5, 0.99)
        if np.abs(accuracies - previous).max() < tolerance:
            break
    return accuracies, posterior


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    ridge: float = 0.01,
    max_iter: int = 100,
) -> np.ndarray:
    """Fit logistic regression weights to soft labels in [0, 1], using Newton's method with a bounded step size."""
    weights = np.zeros(features.shape[1])
    for _ in range(max_iter):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + ridge * weights
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _logit(probabilities: np.ndarray | float) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
