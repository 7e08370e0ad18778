"""ARMA estimation and forecasting for a batch of zero-padded series, one per row (Box and Jenkins, 1970).

The optimizer works on ``params``: an intercept, then p AR and q MA partial autocorrelations. Its input is ``signals``:
for each position, the value, an intercept indicator (1 if the model has one), and the p lagged values.
"""

import numpy as np

# Partial autocorrelations stay within this bound, which keeps every model stationary and invertible.
BOUND = 0.999

MAX_STEPS = 50
INITIAL_DAMPING = 1e-4
_TOLERANCE = 1e-6


def estimate(
    z: np.ndarray, lengths: np.ndarray, p: int, q: int, with_mean: np.ndarray
) -> np.ndarray:
    """Fit by conditional least squares. Each row of the result is the mean, then p AR and q MA coefficients.

    The optimization is warm-started from the best pure AR fit, so MA terms can only lower the error.
    """
    mask = np.arange(z.shape[1]) < lengths[:, None]
    shift = (z[:, 0] + ((z - z[:, :1]) * mask).sum(axis=1) / lengths) * with_mean
    z = (z - shift[:, None]) * mask
    scale = np.abs(z).max(axis=1)
    scale[scale == 0] = 1
    lags = lag_matrix(z / scale[:, None], p)
    signals = np.insert(lags, 1, with_mean[:, None], axis=2)

    params = _minimize_sse(signals, mask[:, p:], np.zeros((len(z), 1 + p)), p)
    if q:
        params = _minimize_sse(
            signals, mask[:, p:], np.pad(params, ((0, 0), (0, q))), p
        )
    return unscaled_coefficients(params, p, shift, scale)


def unscaled_coefficients(
    params: np.ndarray, p: int, shift: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Return the original-scale mean and the coefficients of series that were fitted as ``(z - shift) / scale``."""
    coefficients = coefficients_at(params, p)
    coefficients[:, 0] = shift + scale * coefficients[:, 0] / (
        1 - coefficients[:, 1 : 1 + p].sum(axis=1)
    )
    return coefficients + 0.0


def one_step_errors(z: np.ndarray, coefficients: np.ndarray, p: int) -> np.ndarray:
    """Return the one-step-ahead error at every position. The first p lack enough history and are set to 0."""
    lags = lag_matrix(z - coefficients[:, :1], p)
    ar_residuals = lags[:, :, :1] - lags[:, :, 1:] @ coefficients[:, 1 : 1 + p, None]
    passes = inverse_filter_passes(coefficients[:, 1 + p :], z.shape[1])
    return np.pad(apply_passes(ar_residuals, passes)[:, :, 0], ((0, 0), (p, 0)))


def forecast_steps(
    ar: np.ndarray, d: int, ma: np.ndarray, state: np.ndarray, offset: int, steps: int
) -> np.ndarray:
    """Forecast ``steps`` steps after skipping the first ``offset``, assuming future errors are 0.

    ``state`` holds the last p + d values and then the last q errors, newest first. The state transition is linear, so
    a matrix power jumps straight to the offset without computing the intermediate steps.
    """
    polynomial = np.pad(-ar, ((0, 0), (1, 0)), constant_values=1)
    for _ in range(d):
        polynomial = np.diff(polynomial, prepend=0, append=0)
    n_values = polynomial.shape[1] - 1

    # The state is augmented with a leading element that holds the latest forecast.
    transition = np.tile(np.eye(1 + state.shape[1], k=-1), (len(state), 1, 1))
    transition[:, 1 + n_values : 2 + n_values] = 0
    transition[:, : 2 if n_values else 1] = np.hstack(
        [np.zeros((len(state), 1)), -polynomial[:, 1:], ma]
    )[:, None]

    states = (
        np.linalg.matrix_power(transition, offset + 1)
        @ np.pad(state, ((0, 0), (1, 0)))[:, :, None]
    )
    while states.shape[2] < steps:
        states = np.concatenate([states, transition @ states], axis=2)
        transition = transition @ transition
    return states[:, 0, :steps]


def propose_step(
    params: np.ndarray, products: np.ndarray, damping: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per row, whether a bounded Levenberg-Marquardt step should lower the SSE, and its trial parameters."""
    n_params = params.shape[1]
    bounds = np.r_[np.inf, np.full(n_params - 1, BOUND)]
    sse = products[:, 0, 0]
    neg_gradient = products[:, 0, 1:]
    hessian = products[:, 1:, 1:]
    is_free = (np.abs(params) < bounds) | (neg_gradient * params < 0)
    system = (
        hessian
        * is_free[:, :, None]
        * is_free[:, None, :]
        * (1 + damping[:, None, None] * np.eye(n_params))
    )
    delta = np.linalg.solve(
        system + 1e-12 * np.eye(n_params), (neg_gradient * is_free)[:, :, None]
    )[:, :, 0]
    return (delta * neg_gradient).sum(axis=1) > _TOLERANCE * sse, np.clip(
        params + delta, -bounds, bounds
    )


def next_damping(damping: np.ndarray, improved: np.ndarray) -> np.ndarray:
    return np.maximum(damping * np.where(improved, 0.3, 10), 1e-10)


def _minimize_sse(
    signals: np.ndarray, mask: np.ndarray, params: np.ndarray, p: int
) -> np.ndarray:
    """Minimize the SSE with Levenberg-Marquardt. Converged rows are excluded from later iterations."""
    products = _cross_products(signals, mask, params, p)
    damping = np.full(len(params), INITIAL_DAMPING)
    rows = np.arange(len(params))
    for _ in range(MAX_STEPS):
        can_improve, trial = propose_step(params[rows], products[rows], damping[rows])
        rows = rows[can_improve]
        trial = trial[can_improve]
        if not len(rows):
            break
        trial_products = _cross_products(signals[rows], mask[rows], trial, p)
        improved = trial_products[:, 0, 0] < products[rows, 0, 0]
        params[rows[improved]], products[rows[improved]] = (
            trial[improved],
            trial_products[improved],
        )
        damping[rows] = next_damping(damping[rows], improved)
    return params


def _cross_products(
    signals: np.ndarray, mask: np.ndarray, params: np.ndarray, p: int
) -> np.ndarray:
    """Return the Gram matrix of the errors and their negated derivatives with respect to each parameter."""
    coefficients = coefficients_at(params, p)
    n_rows, length, _ = signals.shape
    passes = inverse_filter_passes(coefficients[:, 1 + p :], length)
    terms = np.zeros((n_rows, 1 + params.shape[1], length))
    terms[:, : 2 + p] = apply_passes(signals, passes).swapaxes(1, 2)
    terms[:, :1] -= coefficients[:, None, : 1 + p] @ terms[:, 1 : 2 + p]
    filtered_errors = apply_passes(terms[:, 0], passes)
    for lag in range(1, params.shape[1] - p):
        terms[:, 1 + p + lag, lag:] = filtered_errors[:, :-lag]
    terms *= mask[:, None]
    return reparameterize_products(terms @ terms.swapaxes(1, 2), params, p)


def reparameterize_products(
    products: np.ndarray, params: np.ndarray, p: int
) -> np.ndarray:
    """Convert the Gram matrix of errors and derivatives from coefficient space to parameter space (chain rule)."""
    # The coefficients are linear in each individual parameter, so unit finite differences give exact derivatives.
    jacobian = np.zeros_like(products)
    jacobian[:, 0, 0] = 1
    jacobian[:, 1:, 1:] = (
        coefficients_at(params[:, None] + np.eye(params.shape[1]), p)
        - coefficients_at(params, p)[:, None]
    )
    return jacobian @ products @ jacobian.swapaxes(1, 2)


def coefficients_at(params: np.ndarray, p: int) -> np.ndarray:
    """Convert the AR and MA partial autocorrelations to coefficients, keeping the intercept (Jones, 1980)."""
    result = params.copy()
    for part in (result[..., 1 : 1 + p], result[..., 1 + p :]):
        for k in range(1, part.shape[-1]):
            part[..., :k] -= part[..., k : k + 1] * part[..., k - 1 :: -1]
    result[..., 1 + p :] *= -1
    return result


def inverse_filter_passes(ma: np.ndarray, length: int) -> list[np.ndarray]:
    """Factor the recursion e[t] = x[t] - ma[0] e[t-1] - ... into log(length) FIR passes with strides 1, 2, 4, etc.

    Multiplying the lag polynomial P(B) by its reflection P(-B) leaves only even lags, which doubles the stride.
    """
    q = ma.shape[1]
    polynomial = np.vstack([np.ones(len(ma)), ma.T])
    signs = (-1.0) ** np.arange(q + 1)[:, None]
    passes = []
    while 1 << len(passes) < length and polynomial[1:].any():
        reflected = polynomial * signs
        passes.append(reflected[1:, :, None])
        product = np.zeros((2 * q + 1, len(ma)))
        for k in range(q + 1):
            product[k : k + q + 1] += reflected[k] * polynomial
        polynomial = product[::2] * (np.abs(product[::2]) > 1e-20)
    return passes


def apply_passes(signals: np.ndarray, passes: list[np.ndarray]) -> np.ndarray:
    """Apply the passes from `inverse_filter_passes` along the second axis."""
    flat = signals.reshape(len(signals), -1).copy()
    stride = flat.shape[1] // signals.shape[1]
    for weights in passes:
        for lagged in [
            weight * flat[:, : -k * stride] for k, weight in enumerate(weights, 1)
        ]:
            flat[:, flat.shape[1] - lagged.shape[1] :] += lagged
        stride *= 2
    return flat.reshape(signals.shape)


def lag_matrix(z: np.ndarray, p: int) -> np.ndarray:
    """Return the values at lags 0 to p for each row and each position from p onward."""
    return np.stack([z[:, p - lag : z.shape[1] - lag] for lag in range(p + 1)], axis=2)
