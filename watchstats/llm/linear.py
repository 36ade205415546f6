"""Linear models fitted in NumPy on features collected from a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class LinearScore:
    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        return (features * self.weights).sum(1) + self.bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.margins(features))


@dataclass(frozen=True)
class FeatureScaler:
    """Standardizes features to zero mean and unit variance so they are regularized equally."""

    centre: np.ndarray
    spread: np.ndarray

    @classmethod
    def of(cls, features: np.ndarray) -> FeatureScaler:
        std = features.std(0)
        return cls(features.mean(0), np.where(std > 1e-9, std, np.inf))

    def design(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix: standardized features followed by an intercept column."""
        return np.column_stack(
            [(features - self.centre) / self.spread, np.ones(len(features))]
        )

    def score(self, coefficients: np.ndarray) -> LinearScore:
        """Convert design matrix coefficients into a `LinearScore` over the unscaled features."""
        weights = coefficients[:-1] / self.spread
        return LinearScore(weights, coefficients[-1] - weights @ self.centre)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, ridge: float = 0.05
) -> LinearScore:
    """Fit ridge logistic regression by Newton's method, or a constant model if a class is absent."""
    if labels.all() or not labels.any():
        odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 2)
        return LinearScore(np.zeros(features.shape[1]), np.log(odds))
    scaler = FeatureScaler.of(features)
    design = scaler.design(features)
    coefficients = np.zeros(design.shape[1])
    for _ in range(200):
        probs = sigmoid(design @ coefficients)
        gradient = design.T @ (probs - labels) + ridge * coefficients
        hessian = (design.T * (probs * (1 - probs))) @ design + ridge * np.eye(
            len(gradient)
        )
        step = np.linalg.solve(hessian, gradient)
        step_norm = np.linalg.norm(step)
        coefficients -= step / max(step_norm, 1)
        if step_norm < 1e-10:
            break
    return scaler.score(coefficients)
