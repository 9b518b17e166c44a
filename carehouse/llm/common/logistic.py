"""Logistic regression on a bounded sample."""

from dataclasses import dataclass

import numpy as np

_MAX_STEPS = 50
_TOLERANCE = 1e-4
_BLOCK_ROWS = 4096


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return each row's log-odds. Unlike matmul, `einsum` rounds the same regardless of position in the batch."""
        return np.einsum("ij,j->i", features, self.weights) + self.bias


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    ridge: float,
    sample_weights: np.ndarray | float = 1.0,
    prior: LinearModel | None = None,
) -> LinearModel:
    """Fit a logistic regression to `targets` in [0, 1] by Newton's method, weighting rows by `sample_weights`.

    `ridge` is the L2 penalty on deviation from `prior` (all zeros by default). Empty input returns the prior.
    """
    prior_params = (
        np.append(prior.weights, prior.bias)
        if prior
        else np.zeros(features.shape[1] + 1)
    )

    def evaluate(params: np.ndarray) -> tuple[np.ndarray, float]:
        log_odds = LinearModel(params[:-1], params[-1]).log_odds(features)
        log_loss = np.sum(
            sample_weights * (np.logaddexp(0, log_odds) - targets * log_odds)
        )
        return sigmoid(log_odds), log_loss + ridge / 2 * np.sum(
            (params - prior_params) ** 2
        )

    params = prior_params
    probs, loss = evaluate(params)
    for _ in range(_MAX_STEPS):
        residuals = sample_weights * (probs - targets)
        sqrt_weights = np.sqrt(sample_weights * probs * (1 - probs))
        gradient = ridge * (params - prior_params)
        hessian = ridge * np.eye(len(params))
        for start in range(0, len(features), _BLOCK_ROWS):
            rows = slice(start, start + _BLOCK_ROWS)
            block = np.pad(features[rows], ((0, 0), (0, 1)), constant_values=1).astype(
                np.float64
            )
            gradient += residuals[rows] @ block
            block *= sqrt_weights[rows, None]
            hessian += block.T @ block
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < _TOLERANCE:
            break
        while (trial := evaluate(params - step))[1] > loss:
            step /= 2
        params, (probs, loss) = params - step, trial
    return LinearModel(params[:-1], float(params[-1]))
