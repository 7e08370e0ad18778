"""Penalized least squares for a piecewise linear trend plus Fourier terms.

The solvers need only Gram matrices, which can be summed across tasks.
"""

import numpy as np

# The scale of the Laplace prior on slope changes, with time and target both scaled to at most 1.
CHANGEPOINT_PRIOR_SCALE = 0.05

_MAX_STEPS = 500


def gram_matrix(
    t: np.ndarray, y: np.ndarray, knots: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Return the Gram matrix of 1, t, a hinge per knot, a sine and a cosine per period, and y."""
    angles = 2 * np.pi * t / periods[:, None]
    fourier_terms = np.stack([np.sin(angles), np.cos(angles)], axis=1).reshape(
        2 * len(periods), len(t)
    )
    terms = np.vstack(
        [np.ones_like(t), t, np.maximum(t - knots[:, None], 0), fourier_terms, y]
    )
    return terms @ terms.T


def solve_ridge(products: np.ndarray, penalty: float) -> np.ndarray:
    """Return the ridge regression weights for the given L2 ``penalty``. The intercept is not penalized."""
    n_features = len(products) - 1
    return np.linalg.solve(
        products[:-1, :-1] + np.diag([0] + [penalty] * (n_features - 1)),
        products[:-1, -1],
    )


def fit_map_estimate(
    products: np.ndarray, n_knots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum a posteriori weights and noise variance for a batch of `gram_matrix` results.

    For a given variance this is a lasso on the slope changes, solved by an active-set method (Osborne, Presnell and
    Turlach, 2000), so most changes are exactly 0. Fourier terms have a normal prior with the variance of the target.
    A series is excluded from later iterations once its slope changes and noise variance have converged.
    """
    n = products[:, 0, 0]
    n_features = products.shape[1] - 1
    is_seasonal = np.arange(n_features) >= 2 + n_knots
    is_changepoint = (np.arange(n_features) >= 2) & ~is_seasonal
    weights, signs = np.zeros((2, len(products), n_features))
    weights[:, 0] = products[:, 0, -1] / n
    target_var = np.maximum(products[:, -1, -1] / n - weights[:, 0] ** 2, 0)
    noise_var = target_var.copy()

    rows = np.flatnonzero(target_var > 0)
    for _ in range(_MAX_STEPS):
        if not len(rows):
            break
        gram = products[rows, :-1, :-1]
        xty = products[rows, :-1, -1]
        old_var = noise_var[rows]
        active = ~is_changepoint | (signs[rows] != 0)
        penalties = (
            is_seasonal * (old_var / target_var[rows])[:, None] + 1e-13 * n[rows, None]
        )
        solution = _solve_active_set(
            gram,
            penalties,
            xty - old_var[:, None] / CHANGEPOINT_PRIOR_SCALE * signs[rows],
            active,
        )
        weights[rows], signs[rows], is_full_step = _step_active_set(
            weights[rows], solution, signs[rows]
        )

        residual_corr = xty - (gram @ solution[:, :, None])[:, :, 0]
        mse = (
            products[rows, -1, -1] - (solution * (xty + residual_corr)).sum(axis=1)
        ) / n[rows]
        noise_var[rows] = new_var = np.where(
            is_full_step, np.maximum(mse, 1e-10 * target_var[rows]), old_var
        )

        inactive_corr = np.abs(residual_corr) * ~active
        violates_kkt = is_full_step & (
            inactive_corr.max(axis=1)
            > np.maximum(old_var, new_var) / CHANGEPOINT_PRIOR_SCALE * (1 + 1e-6)
        )
        entering_index = inactive_corr[violates_kkt].argmax(axis=1)
        signs[rows[violates_kkt], entering_index] = np.sign(
            residual_corr[violates_kkt, entering_index]
        )
        rows = rows[
            ~is_full_step | violates_kkt | (np.abs(new_var - old_var) > 1e-4 * old_var)
        ]
    return weights, noise_var


def _solve_active_set(
    gram: np.ndarray, penalties: np.ndarray, rhs: np.ndarray, active: np.ndarray
) -> np.ndarray:
    """Solve the penalized normal equations for the active weights. Inactive weights are 0."""
    system = gram * (active[:, :, None] & active[:, None, :])
    diagonal = np.arange(gram.shape[1])
    system[:, diagonal, diagonal] += penalties + ~active
    return np.linalg.solve(system, (rhs * active)[:, :, None])[:, :, 0]


def _step_active_set(
    weights: np.ndarray, solution: np.ndarray, signs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Step toward ``solution`` until a slope change would flip sign, and remove that change from the active set.

    Return the new weights and signs, and whether the full step was taken.
    """
    zero_crossings = np.divide(
        weights,
        weights - solution,
        out=np.full_like(solution, np.inf),
        where=solution * signs < 0,
    )
    step_size = zero_crossings.min(axis=1, keepdims=True, initial=1)
    keep_mask = zero_crossings > step_size
    return (
        (weights + step_size * (solution - weights)) * keep_mask,
        signs * keep_mask,
        keep_mask.all(axis=1),
    )
