"""Linear support vector machine on scaled indicator features, calibrated with Platt scaling."""

from collections.abc import Sequence

import numpy as np

_TOLERANCE = 0.1
_RIDGE = 1e-6


def fit_hinge(
    rows: Sequence[np.ndarray],
    scales: np.ndarray,
    signed_labels: np.ndarray,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias to minimise ‖w‖²/2 + ``cost`` × hinge loss by dual coordinate descent.

    Each row lists distinct feature indices; its feature vector is their ``scales``, L2-normalized.
    Shrinking skips rows whose dual variable stays at a bound. Training stops when a full pass finds
    no projected gradient above the tolerance (Hsieh et al., 2008).
    """
    weights = np.zeros(len(scales))
    bias = 0.0
    duals = np.zeros(len(rows))
    vectors = [scales[row] / (np.linalg.norm(scales[row]) or 1) for row in rows]
    hessian_diag = [1 + vector @ vector for vector in vectors]
    rng = np.random.default_rng(0)
    active_indices = all_indices = list(range(len(rows)))
    while True:
        max_gradient, updated_indices = 0.0, []
        for i in rng.permutation(active_indices).tolist():
            gradient = (
                signed_labels[i] * (weights.take(rows[i]) @ vectors[i] + bias) - 1
            )
            step = min(max(duals[i] - gradient / hessian_diag[i], 0), cost) - duals[i]
            if abs(step) > 1e-12:
                max_gradient = max(max_gradient, abs(gradient))
                duals[i] += step
                weights[rows[i]] += step * signed_labels[i] * vectors[i]
                bias += step * signed_labels[i]
                updated_indices.append(i)
        if max_gradient <= _TOLERANCE and active_indices is all_indices:
            return weights, float(bias)
        active_indices = updated_indices if max_gradient > _TOLERANCE else all_indices


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log odds, using Platt's smoothed targets."""
    n_positive = labels.sum()
    n_negative = len(labels) - n_positive
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.stack([margins, np.ones(len(margins))], axis=1)

    def compute_loss(coefs: np.ndarray) -> float:
        logits = inputs @ coefs
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + _RIDGE * coefs @ coefs / 2

    coefs, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-8:
        probs = sigmoid(inputs @ coefs)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + _RIDGE * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (probs - targets) + _RIDGE * coefs)
        while np.abs(step).max() > 1e-8 and compute_loss(coefs - step) >= compute_loss(
            coefs
        ):
            step /= 2
        coefs -= step
    return float(coefs[0]), float(coefs[1])
