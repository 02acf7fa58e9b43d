"""Solvers that compute coefficients from moments. Cost scales with term count, not row count.

Ridge and lasso need only covariance-vector products, so one matrix-free approach suits any size.
"""

from collections.abc import Callable

import numpy as np

from gatecast.models.moments import Moments

MAX_STEPS = 200_000

_RIDGE_TOLERANCE = 1e-14
_LASSO_TOLERANCE = 1e-11
_POWER_ITERATIONS = 60

LinearOperator = Callable[[np.ndarray], np.ndarray]


class ConvergenceError(RuntimeError):
    """Raised when a fit reaches its iteration limit, leaving its coefficients unreliable."""


def solve_penalised_least_squares(
    moments: Moments,
    strength: float,
    penalty: str,
    fit_intercept: bool,
    max_steps: int = MAX_STEPS,
) -> tuple[float, np.ndarray]:
    """Return the intercept and slopes that minimise the ``linear.LinearLearner`` objective."""
    covariance = moments.covariance()
    mean = moments.mean
    sd = moments.deviations()

    def apply_moments(vector: np.ndarray) -> np.ndarray:
        product = covariance(vector)
        return product if fit_intercept else product + mean * (mean @ vector)

    # Standardise the terms. A scale of 0 excludes the label and constant terms from the solve.
    scale = np.divide(1, sd, out=np.zeros(len(sd)), where=sd > 0)
    scale[0] = 0.0
    rhs = scale * apply_moments(np.eye(1, len(sd))[0])

    def apply_gram(vector: np.ndarray) -> np.ndarray:
        return scale * apply_moments(scale * vector)

    scaled_slopes = np.zeros(len(sd))
    if rhs.any() and (sd[0] > 0 or (penalty == "lasso" and not fit_intercept)):
        if penalty == "ridge" or strength == 0:
            l2_penalty = strength and strength / sd[0]
            scaled_slopes = solve_conjugate_gradient(
                lambda u: apply_gram(u) + l2_penalty * u, rhs, max_steps
            )
        else:
            scaled_slopes = _solve_lasso(apply_gram, rhs, strength, max_steps)
    slopes = scale * scaled_slopes
    centre = mean * fit_intercept
    return float(centre[0] - centre @ slopes), slopes[1:]


def solve_conjugate_gradient(
    matvec: LinearOperator,
    rhs: np.ndarray,
    max_steps: int,
    tolerance: float = _RIDGE_TOLERANCE,
    preconditioner: LinearOperator | None = None,
) -> np.ndarray:
    """Solve ``matvec(u) = rhs`` for a positive semi-definite matrix.

    A ``preconditioner`` that approximately solves a similar system speeds up convergence.
    """
    solution, residual = np.zeros(len(rhs)), rhs
    direction = preconditioner(rhs) if preconditioner else rhs
    for _ in range(max_steps):
        product = matvec(direction)
        step_size = (direction @ residual) / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        if residual @ residual <= tolerance**2 * (rhs @ rhs):
            return solution
        preconditioned = preconditioner(residual) if preconditioner else residual
        direction = (
            preconditioned
            - (preconditioned @ product) / (direction @ product) * direction
        )
    raise ConvergenceError(f"The ridge fit has not converged in {max_steps} steps.")


def _solve_lasso(
    gram: LinearOperator, rhs: np.ndarray, strength: float, max_steps: int
) -> np.ndarray:
    """Minimise ``u'Gu/2 - rhs'u + strength * |u|`` by accelerated proximal gradient (FISTA).

    Follows Beck and Teboulle (2009), with the restart rule of O'Donoghue and Candes (2015).
    """
    top_eigenvector = np.random.default_rng(0).normal(size=len(rhs))
    for _ in range(_POWER_ITERATIONS):
        top_eigenvector = gram(top_eigenvector / np.linalg.norm(top_eigenvector))
    step_size = 0.95 / np.linalg.norm(top_eigenvector)
    tolerance = _LASSO_TOLERANCE * np.abs(rhs).max() * step_size
    solution = lookahead = np.zeros(len(rhs))
    momentum_steps = 0
    for _ in range(max_steps):
        updated = lookahead - step_size * (gram(lookahead) - rhs)
        thresholded = updated - np.clip(
            updated, -step_size * strength, step_size * strength
        )
        if np.abs(thresholded - lookahead).max() <= tolerance:
            return thresholded
        momentum_steps = (
            0
            if (lookahead - thresholded) @ (thresholded - solution) > 0
            else momentum_steps + 1
        )
        solution, lookahead = thresholded, thresholded + momentum_steps / (
            momentum_steps + 3
        ) * (thresholded - solution)
    raise ConvergenceError(f"The lasso has not converged in {max_steps} steps.")
