from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from gaugecast.models.kernels import arma, arma_search, network, trend

coefficients = st.lists(st.floats(-0.3, 0.3), max_size=3)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def simulate_arma(
    ar: list[float], ma: list[float], n: int, seed: int = 0
) -> np.ndarray:
    noise = np.random.default_rng(seed).normal(size=n)
    z = np.zeros(n)
    for t in range(3, n):
        z[t] = (
            noise[t]
            + np.dot(ar, z[:t][::-1][: len(ar)])
            + np.dot(ma, noise[:t][::-1][: len(ma)])
        )
    return z


def estimate_single_series(
    z: np.ndarray, p: int, q: int, with_mean: bool, padding: int = 0
) -> np.ndarray:
    return arma.estimate(
        np.pad(z, (0, padding))[None], np.array([len(z)]), p, q, np.array([with_mean])
    )[0]


@pytest.mark.parametrize(
    "ar, ma", [([0.7], []), ([0.6], [0.3]), ([], [-0.5]), ([1.2, -0.5], [0.4, 0.3])]
)
def test_arma_recovers_known_coefficients(ar, ma):
    estimated = estimate_single_series(
        100 + simulate_arma(ar, ma, 6000), len(ar), len(ma), True, padding=50
    )
    assert estimated[0] == approx(100, abs=0.3)
    assert estimated[1:] == approx([*ar, *ma], abs=0.05)


@pytest.mark.parametrize("seed", range(4))
def test_arma_is_no_worse_than_grid_search(seed):
    z = np.diff(simulate_arma([0.5], [], 90, seed))
    grid = np.array(
        [(0, a, m) for a, m in product(np.linspace(-0.99, 0.99, 67), repeat=2)]
    )
    candidates = np.vstack([estimate_single_series(z, 1, 1, False), grid])
    sse = np.square(
        arma.one_step_errors(np.tile(z, (len(candidates), 1)), candidates, 1)
    ).sum(axis=1)
    assert sse[0] <= sse[1:].min() * 1.001


@pytest.mark.parametrize("shape", ["counter", "drift"])
@pytest.mark.parametrize("p, d, q", [*product((1, 2), (0, 1), (0, 1, 2)), (0, 2, 3)])
def test_segmented_arma_search_matches_full_series_estimate(shape, p, d, q):
    noise = np.random.default_rng(0).normal(size=1201)
    y = (
        np.cumsum(3 + noise)
        if shape == "counter"
        else 200 + np.arange(1201) / 100 + noise
    )
    z = np.diff(y, d)
    shift = z.mean() * (d == 0)
    state = dict.fromkeys(arma_search.STATE_FIELDS | arma_search.RESULT_FIELDS)
    state |= {
        "p": p,
        "q": q,
        "shift": shift,
        "scale": np.abs(z - shift).max(),
        "trial": np.zeros(1 + p),
    }
    types = {
        "array<double>": pa.list_(pa.float64()),
        "double": pa.float64(),
        "int": pa.int32(),
        "boolean": pa.bool_(),
    }
    columns = {
        "p": "int",
        "q": "int",
        "shift": "double",
        "scale": "double",
        "is_last": "boolean",
    }
    columns |= (
        {"summary": "array<double>"}
        | arma_search.STATE_FIELDS
        | arma_search.RESULT_FIELDS
    )
    while state["trial"] is not None:
        params = np.array(state["trial"]), p, d, shift, state["scale"]
        summaries = [
            arma_search.summarize(y[max(i - p - d, 0) : i + 300], *params)
            for i in range(0, 1201, 300)
        ]
        rows = [
            state | {"summary": summary, "is_last": summary is summaries[-1]}
            for summary in summaries
        ]
        table = pa.Table.from_pylist(
            rows, pa.schema({name: types[dtype] for name, dtype in columns.items()})
        )
        (state,) = pa.Table.from_batches(
            arma_search.take_steps(table.to_batches(2))
        ).to_pylist()
    expected = estimate_single_series(z, p, q, d == 0)
    (errors,) = arma.one_step_errors(z[None], expected[None], p)
    assert state["coefficients"] == approx(expected, abs=1e-6, rel=1e-6)
    assert [state["sse"], *state["recent_errors"]] == approx(
        [errors @ errors, *errors[::-1][:q]], rel=1e-5
    )


def test_arma_enforces_stationarity_and_handles_constant_series():
    assert estimate_single_series(1.1 ** np.arange(50), 1, 0, False)[1] == arma.BOUND
    assert list(estimate_single_series(np.full(50, 0.1), 2, 2, True)) == [
        0.1,
        0,
        0,
        0,
        0,
    ]


@deterministic_settings
@given(coefficients, coefficients, st.integers(4, 70))
def test_arma_errors_match_reference_recursion(ar, ma, n):
    z, expected = simulate_arma([], [], n) + 2, []
    for t in range(n):
        predicted = sum(a * (z[t - k] - 2) for k, a in enumerate(ar, 1)) + sum(
            map(np.multiply, ma, expected[::-1])
        )
        expected.append(z[t] - 2 - predicted if t >= len(ar) else 0)
    assert arma.one_step_errors(z[None], np.array([[2, *ar, *ma]]), len(ar))[
        0
    ] == approx(expected)


@deterministic_settings
@given(coefficients, st.integers(0, 2), coefficients, st.integers(0, 40))
def test_arma_forecast_matches_reference_recursion(ar, d, ma, skip):
    values = [3.0, 1, 4, 1, 5, 9]
    errors = [0.5, -1, 2]
    state = np.array([values[::-1][: len(ar) + d] + errors[::-1][: len(ma)]])
    for _ in range(skip + 5):
        z = sum(map(np.multiply, ar, np.diff(values, d)[::-1])) + sum(
            map(np.multiply, ma, errors[::-1])
        )
        values.append(z - np.diff([*values, 0], d)[-1])
        errors.append(0)
    assert arma.forecast_steps(np.array([ar]), d, np.array([ma]), state, skip, 5)[
        0
    ] == approx(values[-5:], abs=1e-9)


def test_trend_recovers_changepoint_and_daily_seasonality():
    t = np.linspace(0, 1, 720)
    knots = np.linspace(0, 0.8, 21)[1:]
    periods = np.array([1 / 30])
    signal = (
        0.3 + 0.2 * t + 0.4 * np.maximum(t - 0.4, 0) + 0.05 * np.sin(2 * np.pi * 30 * t)
    )
    y = signal + np.random.default_rng(0).normal(0, 0.005, len(t))
    gram = sum(
        trend.gram_matrix(t[segment], y[segment], knots, periods)
        for segment in (slice(100), slice(100, None))
    )
    (weights,), (variance,) = trend.fit_map_estimate(gram[None], len(knots))
    deltas = weights[2:-2]
    assert (knots[deltas.argmax()], deltas.sum()) == approx((0.4, 0.4), abs=0.03)
    assert (*weights[-2:], np.sqrt(variance)) == approx((0.05, 0, 0.005), abs=0.001)

    # Lasso KKT conditions: the gradient magnitude equals the penalty for nonzero deltas and is at most that elsewhere.
    neg_gradient = (gram[:-1, -1] - gram[:-1, :-1] @ weights)[2:-2] / (
        variance / trend.CHANGEPOINT_PRIOR_SCALE
    )
    assert neg_gradient[deltas != 0] == approx(np.sign(deltas[deltas != 0]), rel=1e-3)
    assert np.abs(neg_gradient[deltas == 0]).max() <= 1


def test_batched_trend_fit_matches_individual_fits():
    t = np.linspace(0, 1, 90)
    knots = np.linspace(0, 0.8, 26)[1:]
    targets = [
        np.zeros(90),
        *np.random.default_rng(1).normal(0, 0.01, (5, 90)).cumsum(axis=1),
    ]
    grams = np.stack([trend.gram_matrix(t, y, knots, np.zeros(0)) for y in targets])
    batched, _ = trend.fit_map_estimate(grams, len(knots))
    assert batched == approx(
        np.vstack([trend.fit_map_estimate(gram[None], len(knots))[0] for gram in grams])
    )
    assert not batched[0].any()


@pytest.mark.parametrize("horizon", [1, 3])
def test_network_gradient_matches_finite_differences(horizon):
    rng = np.random.default_rng(0)
    sequences = [rng.random(12), rng.random(2), rng.random(9)]
    targets = [
        seq[i : i + horizon]
        for seq in sequences
        for i in range(4, len(seq) - horizon + 1)
    ]
    windows = network.Windows([sequences], 20, 4, horizon)
    weights = rng.normal(size=(1, len(network.initial_weights(3, 4, horizon, 0))))

    def loss(params: np.ndarray) -> float:
        return np.mean((network.predict(params, windows)[0] - targets) ** 2)

    assert windows.counts == [12 + 9 - 2 * (3 + horizon)]
    assert network.total_loss(weights, windows) == approx(loss(weights) * len(targets))
    expected = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(weights.size)
    ]
    assert network.gradient(weights, next(windows.batches(20)))[0] == approx(
        expected, abs=1e-7
    )


# Hand-computed second update of each optimizer, given gradients of 2 and then 1.
@pytest.mark.parametrize(
    "optimizer, expected",
    [
        ("SGD", 1),
        ("RMSprop", 1 / 0.46**0.5),
        ("Adagrad", 1 / 5.1**0.5),
        ("Adadelta", (2e-7 / 0.24) ** 0.5),
        ("Adam", 0.28 / 0.19 / (0.004996 / 0.001999) ** 0.5),
        ("Adamax", 0.28 / 0.19 / 1.998),
        ("Nadam", (0.9 * 0.28 / 0.271 + 0.1 / 0.19) / (0.004996 / 0.001999) ** 0.5),
    ],
)
def test_optimizer_update(optimizer, expected):
    first_moment = np.zeros(1)
    second_moment = np.zeros(1)
    network.optimizer_update(optimizer, np.array([2.0]), first_moment, second_moment, 1)
    assert network.optimizer_update(
        optimizer, np.array([1.0]), first_moment, second_moment, 2
    ) == approx(expected, rel=1e-5)


def train_weights(
    sequences: list[np.ndarray], max_windows: int, epochs: int
) -> np.ndarray:
    initial_state = np.tile(
        network.initial_state(network.initial_weights(50, 10, 1, 0)),
        (len(sequences), 1),
    )
    trainer = network.NetworkTrainer(initial_state, "Adam", rate=None)
    windows = network.Windows([[seq] for seq in sequences], max_windows, 10, 1)
    for epoch in range(epochs):
        trainer.run_epoch(windows, 0, epoch)
    return trainer.weights


def test_network_learns_sine_wave():
    sine = 0.5 + np.sin(np.arange(600) / 5) / 2
    (outputs,) = network.predict(
        train_weights([sine[:410]], 400, 60),
        network.Windows([[sine[400:]]], 190, 10, 1),
    )
    assert np.mean((outputs[:, 0] - sine[410:]) ** 2) < 0.02 * sine.var()


def test_batched_network_training_matches_individual_training():
    sequences = [
        np.random.default_rng(n).random(n, np.float32) for n in (130, 75, 74, 11, 5)
    ]
    assert np.array_equal(
        train_weights(sequences, 128, 3),
        np.vstack([train_weights([seq], 128, 3) for seq in sequences]),
    )
