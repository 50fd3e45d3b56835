"""Convert raw model scores to probabilities with Platt scaling (Platt, "Probabilistic Outputs for SVMs", 1999)."""

from dataclasses import dataclass

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class Calibration:
    slope: float
    intercept: float

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)


def fit_calibration(
    scores: np.ndarray,
    is_positive: np.ndarray,
    weights: np.ndarray | None = None,
    counts: np.ndarray | int = 1,
) -> Calibration:
    """Fit a logistic calibration curve to held-out scores and labels.

    Targets are smoothed towards 0.5, so separable scores give a finite slope. Uninformative or negatively correlated
    scores give a constant prediction equal to the positive rate. For rows that aggregate identical observations,
    `counts` holds the number of observations and `weights` their total weight.
    """
    weights = np.ones(len(scores)) if weights is None else weights
    positive_rate = np.clip(
        weights[is_positive].sum() / max(weights.sum(), 1e-9), 1e-6, 1 - 1e-6
    )
    baseline = Calibration(0.0, float(np.log(positive_rate / (1 - positive_rate))))
    if is_positive.all() or not is_positive.any() or scores.std() < 1e-12:
        return baseline

    num_positive = (counts * is_positive).sum()
    num_negative = (counts * ~is_positive).sum()
    targets = np.where(
        is_positive, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    design_matrix = np.column_stack([scores / scores.std(), np.ones(len(scores))])

    def compute_loss(coefs: np.ndarray) -> float:
        logits = design_matrix @ coefs
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    coefs = np.array([0.0, baseline.intercept])
    for _ in range(100):
        fitted = sigmoid(design_matrix @ coefs)
        hessian = (
            design_matrix.T * (weights * fitted * (1 - fitted))
        ) @ design_matrix + 1e-9 * np.eye(2)
        step = np.linalg.solve(
            hessian, design_matrix.T @ (weights * (targets - fitted))
        )
        while np.abs(step).max() > 1e-7 and compute_loss(coefs + step) > compute_loss(
            coefs
        ):
            step /= 2
        if np.abs(step).max() <= 1e-7:
            break
        coefs += step
    return (
        Calibration(float(coefs[0] / scores.std()), float(coefs[1]))
        if coefs[0] > 0
        else baseline
    )
