"""Distributed `arma.estimate` for a series split into segments, run one optimizer iteration at a time.

A segment's errors and their derivatives depend on all earlier segments, but only linearly, through the preceding q
values. Each segment is therefore reduced independently to cross products of its zero-state response and its responses
to each unit initial condition. Merging these summaries in order gives the exact cross products of the whole series.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from gaugecast.models.kernels import arma, batches

# Optimizer state. A null ``trial`` means the search has finished, and ``point`` then holds the best parameters.
STATE_FIELDS = {
    "trial": "array<double>",
    "point": "array<double>",
    "products": "array<double>",
    "damping": "double",
    "n_steps": "int",
}
RESULT_FIELDS = {
    "coefficients": "array<double>",
    "recent_errors": "array<double>",
    "sse": "double",
}


def summarize(
    y: np.ndarray, trial: np.ndarray, p: int, d: int, shift: float, scale: float
) -> np.ndarray:
    """Summarize a segment at the trial parameters. The segment must start with p + d values of history.

    The basis holds the filtered signals (the first is the error) and the responses to the q unit initial conditions,
    followed by the error and those responses filtered a second time. The summary is the Gram matrix of the basis at
    lags 0 to q, followed by the last q rows of the basis.
    """
    intercept_and_ar, ma = np.split(arma.coefficients_at(trial, p), [1 + p])
    signals = np.insert(
        arma.lag_matrix((np.diff(y, d)[None] - shift) / scale, p)[0], 1, d == 0, axis=1
    )
    signals[:, 0] -= signals[:, 1:] @ intercept_and_ar
    (length, n_signals), q = signals.shape, len(ma)
    impulses = np.zeros((length, q))
    for lag in range(q):
        impulses[: q - lag, lag] = -ma[lag:][:length]

    passes = arma.inverse_filter_passes(ma[None], length)
    (filtered,) = arma.apply_passes(np.hstack([signals, impulses])[None], passes)
    (filtered_twice,) = arma.apply_passes(
        np.delete(filtered, np.s_[1:n_signals], axis=1)[None], passes
    )
    basis = np.pad(np.hstack([filtered, filtered_twice]), ((q, 0), (0, 0)))
    basis[:q, n_signals : n_signals + q] = np.eye(q)[::-1]
    lags = np.hstack([basis[q - lag :][:length] for lag in range(q + 1)])
    return np.append(lags.T @ lags, basis[::-1][:q])


class CrossProductAccumulator:
    """Accumulates cross products over segments. ``recent`` holds the last q values of each filtered signal."""

    def __init__(self, p: int, q: int):
        self.products = np.zeros((2 + p + q, 2 + p + q))
        self.recent = np.zeros((q, 3 + p))

    def add(self, summary: np.ndarray) -> None:
        q = len(self.recent)
        n_signals = self.recent.shape[1] - 1
        width = n_signals + 1 + 2 * q
        # The weight of each basis column in each filtered signal and in the twice-filtered error.
        weights = np.zeros((width, n_signals + 1))
        weights[:n_signals, :-1], weights[n_signals : n_signals + q] = (
            np.eye(n_signals),
            self.recent,
        )
        weights[n_signals + q :, -1] = 1, *self.recent[:, 0]

        terms = np.zeros((q + 1, width, n_signals + q))
        terms[0, :, :n_signals] = weights[:, :-1]
        for lag in range(q):
            terms[1 + lag, :, n_signals + lag] = weights[:, -1]
        terms = terms.reshape(-1, n_signals + q)
        products, last_rows = np.split(summary, [len(terms) ** 2])
        self.products += terms.T @ products.reshape(len(terms), -1) @ terms
        self.recent = last_rows.reshape(q, width) @ weights


def take_steps(pieces: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run one iteration of each search. Expects one row per segment, in order, with ``summary`` and ``is_last``."""
    accumulator = None
    for batch in pieces:
        states = batch.drop_columns(["is_last", "summary"])
        summaries = batches.split_lists(batch["summary"])
        updated_states = []
        for state, is_last, summary in zip(
            states.to_pylist(), batch["is_last"].tolist(), summaries, strict=True
        ):
            accumulator = accumulator or CrossProductAccumulator(
                state["p"], len(state["trial"]) - 1 - state["p"]
            )
            with np.errstate(all="ignore"):
                accumulator.add(summary)
                if is_last:
                    updated_states.append(
                        _next_trial(_evaluate_trial(state, accumulator))
                    )
                    accumulator = None
        yield pa.RecordBatch.from_pylist(updated_states, states.schema)


def _evaluate_trial(state: dict, accumulator: CrossProductAccumulator) -> dict:
    """Return the updated state, accepting the trial parameters if they are the first or lower the SSE."""
    p = state["p"]
    trial = np.array([state["trial"]])
    scale = state["scale"]
    products = arma.reparameterize_products(
        accumulator.products[None], trial, p
    ).ravel()
    if state["n_steps"] is None:
        state = state | {"damping": arma.INITIAL_DAMPING, "n_steps": 0}
    else:
        improved = products[0] < state["products"][0]
        state = state | {
            "damping": arma.next_damping(state["damping"], improved),
            "n_steps": state["n_steps"] + 1,
        }
        if not improved:
            return state
    result = {
        "coefficients": arma.unscaled_coefficients(trial, p, state["shift"], scale)[0],
        "recent_errors": accumulator.recent[:, 0] * scale,
        "sse": products[0] * scale * scale,
    }
    accepted_state = state | {"point": trial[0], "products": products}
    return accepted_state | (
        result if np.isfinite(result["sse"]) else dict.fromkeys(RESULT_FIELDS)
    )


def _next_trial(state: dict) -> dict:
    """Propose the next trial parameters. Once the pure AR fit converges, restart from it with the MA terms added."""
    params = np.array([state["point"]])
    n_params = 1 + state["p"] + state["q"]
    products = np.reshape(state["products"], (1, params.size + 1, -1))
    (can_improve,), (trial,) = arma.propose_step(
        params, products, np.array([state["damping"]])
    )
    if can_improve and state["n_steps"] < arma.MAX_STEPS:
        return state | {"trial": trial}
    return state | {
        "trial": (
            np.pad(params[0], (0, n_params - params.size))
            if params.size < n_params
            else None
        ),
        "n_steps": None,
    }
