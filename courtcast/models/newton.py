"""Newton solver for regularised logistic regression.

Every computation over the data is a sum, so Spark can run it per block and aggregate the results.
That leaves a system with one unknown per feature. The coefficient vector, ``point``, holds one
weight per standardised feature followed by the intercept.
"""

from dataclasses import dataclass
from typing import ClassVar

import numpy as np

# The fit has converged when a step's mean squared change in log odds falls below this.
TOLERANCE = 1e-11

# A feature is treated as constant if its variance is this small relative to its squared mean,
# since the remaining variation is rounding error.
CONSTANT_VARIANCE = 1e-13

_SPLIT_STEPS = 5_000
_SPLIT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LogisticSettings:
    """Hyperparameters for minimising ``c_value`` times the total log loss plus a penalty: half the
    sum of squared weights (``l2``) or the sum of absolute weights (``l1``), excluding the intercept.
    """

    family: ClassVar[str] = "logistic"

    c_value: float = 0.01
    penalty: str = "l2"
    max_iterations: int = 2000

    def __post_init__(self) -> None:
        if self.penalty not in ("l1", "l2") or self.c_value <= 0:
            raise ValueError(f"penalty must be l1 or l2, and c_value positive: {self}")


def compute_moments(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the row count, win count, and per-feature sums and sums of squares as one vector."""
    counts = [len(labels), labels.sum()]
    return np.concatenate(
        [counts, features.sum(axis=0), np.square(features).sum(axis=0)]
    )


def has_both_labels(totals: np.ndarray) -> bool:
    """Return whether the ``compute_moments`` totals include at least one win and one loss."""
    return 0 < totals[1] < totals[0]


class NewtonSolver:
    """Solver for one model. Pass ``derivatives``, summed over all rows, to ``step`` until done."""

    def __init__(self, settings: LogisticSettings, totals: np.ndarray):
        self.settings = settings
        self.rows = int(totals[0])
        self.means, mean_squares = np.split(totals[2:] / self.rows, 2)
        variances = mean_squares - np.square(self.means)
        self.scales = np.sqrt(
            np.where(variances > CONSTANT_VARIANCE * mean_squares, variances, 0)
        )
        self.point = np.zeros(len(self.means) + 1)
        self.done = False
        self._penalised = np.append(np.ones(len(self.means)), 0)
        self._steps = 0
        self._best_point = self.point
        self._best_objective = np.inf

    def progress(self) -> list[float]:
        """Serialize the solver state to a list of floats that can be stored in a table."""
        scalars = [self._steps, self._best_objective]
        return np.concatenate([scalars, self.point, self._best_point]).tolist()

    def resume(self, state: list[float]) -> None:
        """Restore state saved by ``progress``. The settings and training data must be the same."""
        self._steps, self._best_objective = int(state[0]), state[1]
        self.point, self._best_point = np.split(np.array(state[2:]), 2)

    def design(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix: standardised features and an intercept column of ones.

        Solvers with the same training data can share the result.
        """
        design_matrix = np.ones((len(features), len(self.point)))
        design_matrix[:, :-1] = (features - self.means) / np.where(
            self.scales > 0, self.scales, np.inf
        )
        return design_matrix

    def derivatives(self, features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the log loss, gradient and Hessian at the current coefficients as one vector."""
        return self.design_derivatives(self.design(features), labels)

    def design_derivatives(
        self, design_matrix: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Compute ``derivatives`` from a precomputed design matrix."""
        log_odds = design_matrix @ self.point
        log_normaliser = np.logaddexp(0, log_odds)
        probs = np.exp(log_odds - log_normaliser)
        gradient = design_matrix.T @ (probs - labels)
        weighted = design_matrix * np.sqrt(probs * (1 - probs))[:, None]
        loss = (log_normaliser - labels * log_odds).sum()
        return np.concatenate([[loss], gradient, (weighted.T @ weighted).ravel()])

    def step(self, derivatives: np.ndarray) -> None:
        """Take a Newton step, or backtrack by half if the previous step increased the objective."""
        size = len(self.point)
        point = self.point
        is_l2 = self.settings.penalty == "l2"
        (loss,), gradient, hessian = np.split(
            self.settings.c_value * derivatives, [1, 1 + size]
        )
        hessian = hessian.reshape(size, size)
        objective = loss + self._penalised @ (
            np.square(point) / 2 if is_l2 else np.abs(point)
        )
        self._steps += 1
        self.done = self._steps >= self.settings.max_iterations
        if objective > self._best_objective * (1 + TOLERANCE):
            self.point = (point + self._best_point) / 2
            return
        self._best_point, self._best_objective = point, objective
        rhs = hessian @ point - gradient
        if is_l2:
            self.point, converged = (
                np.linalg.solve(hessian + np.diag(self._penalised), rhs),
                True,
            )
        else:
            self.point, converged = self._sparse_minimum(hessian, rhs, gradient)
        if self.done and not converged:
            raise ArithmeticError(
                f"the L1 fit did not settle in {self._steps} iterations"
            )
        delta = self.point - point
        threshold = TOLERANCE * self.settings.c_value * self.rows
        self.done |= converged and delta @ hessian @ delta <= threshold

    def _sparse_minimum(
        self, hessian: np.ndarray, rhs: np.ndarray, gradient: np.ndarray
    ) -> tuple[np.ndarray, bool]:
        """Minimise the quadratic approximation plus the L1 penalty with ADMM (Boyd et al., 2011).

        Return the coefficients and whether ADMM converged. If not, the next step resumes from them.
        """
        rho = np.sqrt(1 + hessian.diagonal().mean())
        inverse = np.linalg.inv(hessian + rho * np.diag(self._penalised))
        threshold = self._penalised / rho
        sparse_coefs = self.point
        scaled_dual = np.clip(-gradient / rho, -threshold, threshold)
        for _ in range(_SPLIT_STEPS):
            dense_coefs = inverse @ (
                rhs + rho * self._penalised * (sparse_coefs - scaled_dual)
            )
            shifted = dense_coefs + scaled_dual
            scaled_dual = np.minimum(np.maximum(shifted, -threshold), threshold)
            converged = np.abs(dense_coefs - sparse_coefs).max() < _SPLIT_TOLERANCE
            sparse_coefs = shifted - scaled_dual
            if converged:
                break
        return sparse_coefs, converged
