"""Check forecasting jobs against recomputed errors and simple baselines, since they have no exact SQL equivalent."""

from collections import defaultdict
from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from gaugecast.plans import forecasts, saved_models
from gaugecast.plans.catalog import all_jobs, get_job_options
from gaugecast.sources.tables import Table
from tests.odd_tables import make_forecastable_tables, write_tables
from tests.support import assert_same_rows, to_dicts, run_sql

OPTIMIZERS = ["SGD", "RMSprop", "Adagrad", "Adadelta", "Adam", "Adamax", "Nadam"]


@dataclass
class History:
    ts: list[datetime]
    y: np.ndarray

    @property
    def n(self) -> int:
        return len(self.y)

    @property
    def cumulative(self) -> tuple[int, int]:
        return int(self.n * (1 - 0.2 - 0.1)), int(self.n * (1 - 0.1))

    @property
    def additive(self) -> tuple[int, int]:
        return int(0.7 * self.n), int(0.7 * self.n) + int(0.2 * self.n)

    @property
    def days(self) -> np.ndarray:
        return np.array([(ts - self.ts[0]) / timedelta(days=1) for ts in self.ts])

    @property
    def scaled(self) -> np.ndarray:
        train = self.y[: self.additive[0]]
        return (self.y - train.min()) / (np.ptp(train) or 1)

    @property
    def has_trend(self) -> bool:
        return self.n >= 30 and self.ts[self.additive[0] - 1] > self.ts[0]

    def split_at(self, pos: int) -> str:
        return ("train", "valid", "holdout")[
            sum(pos >= boundary for boundary in self.additive)
        ]

    def window_targets(self, horizon: int = 1) -> list[int]:
        positions = range(10, self.n - horizon + 1)
        return [
            pos
            for pos in positions
            if self.split_at(pos - 10) == self.split_at(pos + horizon - 1)
        ]

    def line_mse(self) -> float:
        t = self.days[: self.additive[0]]
        y = self.y[: self.additive[0]]
        return mse(y, np.polyval(np.polyfit(t, y, 1), t))


@pytest.fixture(scope="module", params=["sample", "made-up"])
def tables(request, small, tmp_path_factory) -> str:
    if request.param == "sample":
        return small
    return write_tables(
        make_forecastable_tables(), tmp_path_factory.mktemp("learnable"), small
    )


@pytest.fixture(scope="module")
def runs(
    request, spark, pool, tables, tmp_path_factory
) -> dict[str, tuple[Future, Path]]:
    """Submit the job each selected test is named after, returning its future and output directory by test name."""

    def run(job: Callable, out_dir: Path) -> pa.Table:
        return job(
            spark, tables, **({"out": out_dir} if "out" in get_job_options(job) else {})
        ).toArrow()

    test_names = {
        item.originalname
        for item in request.session.items
        if item.module is request.module
    }
    dirs = {test: tmp_path_factory.mktemp("out") for test in test_names}
    return {
        test: (pool.submit(run, all_jobs()[test.removeprefix("test_")], dst), dst)
        for test, dst in dirs.items()
    }


@pytest.fixture
def result(request, runs) -> pa.Table:
    return runs[request.node.originalname][0].result()


@pytest.fixture
def out(request, runs) -> Path:
    return runs[request.node.originalname][1]


@pytest.fixture(scope="module")
def memory(tables) -> dict[int, History]:
    sql = "SELECT series_id, list(ts ORDER BY pos) AS ts, list(y ORDER BY pos) AS y FROM {{app_memory}} GROUP BY ALL"
    return {
        row["series_id"]: History(row["ts"], np.array(row["y"]))
        for row in to_dicts(run_sql(tables, sql))
    }


def mse(actual, predicted) -> float:
    return float(np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2))


def group_by_series(table, *order_by: str) -> dict[int, list[dict]]:
    groups = defaultdict(list)
    for row in sorted(
        to_dicts(table), key=lambda row: [row[column] for column in order_by]
    ):
        groups[row["series_id"]].append(row)
    return dict(groups)


def column_to_array(rows: list[dict], name: str) -> np.ndarray:
    return np.array([row[name] for row in rows])


def series_with_min_length(
    series_by_id: dict[int, History], min_length: int
) -> set[int]:
    return {key for key, series in series_by_id.items() if series.n >= min_length}


def one_step_errors(y: np.ndarray, ar: float, ma: float) -> np.ndarray:
    z = np.diff(y)
    errors = np.zeros(len(z))
    for i in range(1, len(z)):
        errors[i] = z[i] - ar * z[i - 1] - ma * errors[i - 1]
    return errors[1:]


def additive_curve(model: dict, t: np.ndarray) -> np.ndarray:
    trend_changes = sum(
        c["delta"] * np.maximum(0, t - c["at_day"]) for c in model["changepoints"]
    )
    angles = ((term, 2 * np.pi * t / term["period_days"]) for term in model["waves"])
    seasonal = sum(term["a"] * np.sin(x) + term["b"] * np.cos(x) for term, x in angles)
    return model["intercept"] + model["slope"] * t + trend_changes + seasonal


def test_train_arima(spark, memory, result, out):
    rows = to_dicts(result)
    assert sorted((row["series_id"], row["n"]) for row in rows) == sorted(
        (key, s.n) for key, s in memory.items()
    )
    meets_baseline = []
    for row in rows:
        series = memory[row["series_id"]]
        assert row["eligible"] == (series.n >= 30)
        if not row["eligible"]:
            assert list(row.values())[3:] == [None] * 7
            continue
        (a, b), y, forecast = series.cumulative, series.y, row["forecast"]
        assert len(forecast) == series.n - a
        assert row["valid_mse"] == approx(mse(y[a:b], forecast[: b - a]))
        assert row["holdout_mse"] == approx(mse(y[b:], forecast[b - a :]))
        assert row["shifted_mse"] == approx(mse(y[b:], forecast[: series.n - b]))
        meets_baseline.append(row["valid_mse"] <= 1.1 * mse(y[a:b], y[a - 1]))
    assert np.mean(meets_baseline) >= 0.6

    expected = [
        (row["series_id"], "arima", "{p},{d},{q}".format(**row))
        for row in rows
        if row["eligible"]
    ]
    assert_same_rows(
        Table(spark, out / "models/arima").read().select("series_id", "kind", "params"),
        expected,
    )


def test_arima_tuned_predictions(memory, result):
    groups = group_by_series(result, "pos")
    assert set(groups) == series_with_min_length(memory, 30)
    meets_baseline = []
    for key, rows in groups.items():
        (a, b), y, n = memory[key].cumulative, memory[key].y, memory[key].n
        yhat = [row["yhat"] for row in rows]
        assert (
            list(column_to_array(rows, "y")) == list(y)
            and list(column_to_array(rows, "ts")) == memory[key].ts
        )
        assert list(column_to_array(rows, "split")) == ["train"] * a + ["valid"] * (
            b - a
        ) + ["holdout"] * (n - b)
        assert yhat[:a] == [None] * a and np.isfinite(yhat[a:]).all()
        assert [row["yhat_shifted"] for row in rows] == [None] * b + yhat[a : a + n - b]
        (order,) = {(row["p"], row["d"], row["q"]) for row in rows}
        assert order in product((1, 2), (0, 1), (0, 1, 2))
        meets_baseline.append(mse(y[a:b], yhat[a:b]) <= 1.1 * mse(y[a:b], y[a - 1]))
    assert np.mean(meets_baseline) >= 0.6


def test_arima_fit(memory, result):
    rows = to_dicts(result)
    assert {row["series_id"] for row in rows} == series_with_min_length(memory, 30)
    beats_baseline = []
    for row in rows:
        series = memory[row["series_id"]]
        train = series.y[: series.cumulative[0]]
        errors = one_step_errors(train, row["ar"], row["ma"])
        assert (row["n_train"], row["last_value"]) == (len(train), train[-1])
        assert abs(row["ar"]) < 1 and abs(row["ma"]) < 1
        assert (row["mse"], row["last_error"]) == approx(
            (mse(errors, 0), errors[-1]), abs=1e-9
        )
        if np.ptp(train) == 0:
            assert (row["ar"], row["ma"]) == (0, 0)
        z = np.diff(train)
        best_stationary_ar = np.clip(z[1:] @ z[:-1] / (z[:-1] @ z[:-1] or 1), -1, 1)
        ar_only_mse = mse(one_step_errors(train, best_stationary_ar, 0), 0)
        assert row["mse"] <= 1.001 * ar_only_mse
        beats_baseline.append(row["mse"] < 0.98 * ar_only_mse)
    assert np.mean(beats_baseline) >= 0.4


def test_arima_grid_scores(memory, result):
    groups = group_by_series(result, "grid_pos")
    assert set(groups) == series_with_min_length(memory, 30)
    for key, rows in groups.items():
        a, b = memory[key].cumulative
        assert [(row["p"], row["d"], row["q"]) for row in rows] == list(
            product((1, 2), (0, 1), (0, 1, 2))
        )
        for row in rows:
            assert (len(row["ar"]), len(row["ma"])) == (row["p"], row["q"])
            assert row["valid_mse"] == approx(
                mse(memory[key].y[a:b], row["valid_yhat"])
            )
        assert list(np.flatnonzero(column_to_array(rows, "is_best"))) == [
            column_to_array(rows, "valid_mse").argmin()
        ]


def test_blocks_to_forecast(tables, result):
    sql = """SELECT cgroup, list(value ORDER BY ts_ms, value) AS y
             FROM {{line_samples}} JOIN {{catalog}} USING (block_id)
             WHERE epoch_ms(min_ms) >= '2024-03-05 01:00:00' AND epoch_ms(max_ms) <= '2024-03-30 16:00:00'
               AND metric = 'container_cpu_usage_seconds_total' AND namespace = 'core' AND pod ^@ 'net-access'
               AND container = 'net-access' AND isfinite(value)
             GROUP BY ALL"""
    counters = {
        row["cgroup"]: History([], np.array(row["y"]))
        for row in to_dicts(run_sql(tables, sql))
    }
    rows = to_dicts(result)
    expected = {key: (series.n, series.n >= 30) for key, series in counters.items()}
    assert {row["cgroup"]: (row["n"], row["eligible"]) for row in rows} == expected
    beats_baseline = []
    for row in (row for row in rows if row["eligible"]):
        (a, b), y = counters[row["cgroup"]].cumulative, counters[row["cgroup"]].y
        assert row["valid_mse"] == approx(mse(y[a:b], row["forecast"][: b - a]))
        assert row["holdout_mse"] == approx(mse(y[b:], row["forecast"][b - a :]))
        beats_baseline.append(row["valid_mse"] < mse(y[a:b], y[a - 1]))
    assert np.mean(beats_baseline) >= 0.7


def test_train_additive(memory, result):
    rows = to_dicts(result)
    assert {row["series_id"]: row["eligible"] for row in rows} == {
        key: s.has_trend for key, s in memory.items()
    }
    for row in rows:
        series = memory[row["series_id"]]
        errors = [row["train_mse"], row["valid_mse"], row["holdout_mse"]]
        if row["eligible"]:
            assert errors == approx(
                [
                    mse(split, 0)
                    for split in np.split(series.y - row["yhat"], series.additive)
                ]
            )
        else:
            assert row["yhat"] is None and errors == [None] * 3


def test_additive_fit(memory, result):
    rows = to_dicts(result)
    assert {row["series_id"] for row in rows} == {
        key for key, series in memory.items() if series.has_trend
    }
    beats_linear_trend = []
    for row in rows:
        series = memory[row["series_id"]]
        t, y = series.days[: series.additive[0]], series.y[: series.additive[0]]
        periods = [1 / k for k in range(1, 5) if t[-1] >= 2] + [
            7 / k for k in range(1, 4) if t[-1] >= 14
        ]
        assert [term["period_days"] for term in row["waves"]] == periods and row[
            "n_waves"
        ] == len(periods)
        assert row["origin"] == series.ts[0] and len(row["changepoints"]) <= 25
        assert all(
            0 < changepoint["at_day"] <= t[int(0.8 * len(t)) - 1] + 1e-12
            for changepoint in row["changepoints"]
        )
        assert row["train_mse"] == approx(mse(y, additive_curve(row, t)))
        assert row["train_mse"] <= 1.001 * series.line_mse() + 1e-12
        if periods:
            beats_linear_trend.append(row["train_mse"] <= 0.8 * series.line_mse())
    assert np.mean(beats_linear_trend) >= 0.6
    assert np.median([len(row["changepoints"]) for row in rows]) <= 10


def test_additive_forecast_components(memory, result):
    groups = group_by_series(result, "pos")
    assert set(groups) == {key for key, series in memory.items() if series.has_trend}
    within_interval = []
    for key, rows in groups.items():
        series, a = memory[key], memory[key].additive[0]
        y, trend, seasonal, yhat, lower, upper = (
            column_to_array(rows, name) for name in list(rows[0])[4:]
        )
        assert list(y) == list(series.y)
        assert [row["split"] for row in rows] == list(
            map(series.split_at, range(series.n))
        )
        assert (
            yhat == approx(trend + seasonal)
            and all(lower <= yhat)
            and all(yhat <= upper)
        )
        assert series.days[a - 1] >= 2 or not seasonal.any()
        forecast_days = series.days[a - 1 :]
        assert trend[a - 1 :] == approx(
            np.polyval(np.polyfit(forecast_days, trend[a - 1 :], 1), forecast_days)
        )
        assert all(np.diff((upper - lower)[a - 1 :]) >= -1e-9)
        if np.ptp(y[:a]):
            within_interval.extend(((lower <= y) & (y <= upper))[:a])
    assert 0.75 <= np.mean(within_interval) <= 0.92


def test_forecast_next_day(memory, result):
    groups = group_by_series(result, "hours_ahead")
    assert set(groups) == {
        key for key in series_with_min_length(memory, 30) if memory[key].days[-1] >= 2
    }
    plausible = []
    for key, rows in groups.items():
        y = memory[key].y
        yhat = column_to_array(rows, "yhat")
        assert [row["ts"] for row in rows] == [
            memory[key].ts[-1] + timedelta(hours=h) for h in range(1, 25)
        ]
        assert all(column_to_array(rows, "yhat_lower") <= yhat) and all(
            yhat <= column_to_array(rows, "yhat_upper")
        )
        if np.ptp(y):
            plausible.append(
                y.min() - np.ptp(y) <= yhat.min() < yhat.max() <= y.max() + np.ptp(y)
            )
        else:
            assert yhat == approx(y[0])
    assert np.mean(plausible) >= 0.9


def test_train_lstm(memory, result):
    rows = to_dicts(result)
    assert {row["series_id"]: row["eligible"] for row in rows} == {
        key: s.n >= 101 for key, s in memory.items()
    }
    beats_baseline = []
    for row in rows:
        if not row["eligible"]:
            assert list(row.values())[3:] == [None] * 6
            continue
        (a, b), y = memory[row["series_id"]].additive, memory[row["series_id"]].y
        assert row["units"] in (50, 100, 150) and row["optimizer"] in OPTIMIZERS
        assert row["holdout_mse"] == approx(mse(y[b + 10 :], row["holdout_yhat"]))
        beats_baseline.append(row["train_mse"] < 0.8 * mse(y[10:a], y[:a].min()))
    assert np.mean(beats_baseline) >= 0.7


def test_lstm_grid_scores(spark, tables, memory, result):
    groups = group_by_series(result, "units")
    assert set(groups) == series_with_min_length(memory, 101)
    beats_baseline = []
    for key, rows in groups.items():
        targets = memory[key].scaled[10 : memory[key].additive[0]]
        assert {(row["units"], row["optimizer"]) for row in rows} == set(
            product((50, 100, 150), OPTIMIZERS)
        )
        for row in rows:
            assert row["fold_sizes"] == [
                len(fold) for fold in np.array_split(targets, 3)
            ]
            assert np.isfinite(row["mean_mse"]) and row["mean_mse"] == approx(
                np.mean(row["fold_mse"])
            )
        best = min(
            rows,
            key=lambda row: (
                row["mean_mse"],
                row["units"],
                OPTIMIZERS.index(row["optimizer"]),
            ),
        )
        assert [row for row in rows if row["is_best"]] == [best]
        beats_baseline.append(best["mean_mse"] < 0.8 * mse(targets, 0))
    assert np.mean(beats_baseline) >= 0.7
    assert_same_rows(forecasts.lstm_grid_scores(spark, tables), result, tolerance=0)


def test_lstm_fit_epochs(memory, result):
    groups = group_by_series(result, "epoch")
    assert set(groups) == series_with_min_length(memory, 101)
    beats_mean = []
    for key, rows in groups.items():
        targets = memory[key].scaled[10 : memory[key].additive[0]]
        losses = column_to_array(rows, "loss")
        assert (
            list(column_to_array(rows, "epoch")) == list(range(51))
            and np.isfinite(losses).all()
        )
        assert (rows[0]["n_windows"], rows[0]["target_variance"]) == approx(
            (len(targets), targets.var())
        )
        if targets.var() > 0:
            assert losses[-1] < losses[0]
            beats_mean.append(losses[-1] < targets.var())
    assert np.mean(beats_mean) >= 0.65


def test_lstm_multi_step(memory, result):
    groups = group_by_series(result, "pos", "step")
    assert set(groups) == series_with_min_length(memory, 101)
    beats_mean = []
    for key, rows in groups.items():
        series = memory[key]
        targets = product(series.window_targets(5), range(1, 6))
        expected = [
            (pos, step, series.split_at(pos), series.y[pos + step - 1])
            for pos, step in targets
        ]
        assert [
            (row["pos"], row["step"], row["split"], row["y"]) for row in rows
        ] == expected
        assert np.isfinite(column_to_array(rows, "yhat")).all()
        train = [row for row in rows if row["split"] == "train"]
        beats_mean.append(
            mse(column_to_array(train, "y"), column_to_array(train, "yhat"))
            < column_to_array(train, "y").var()
        )
    assert np.mean(beats_mean) >= 0.65


def test_pooled_lstm(memory, result):
    groups = group_by_series(result, "pos")
    assert set(groups) == series_with_min_length(memory, 101)
    errors = []
    naive_errors = []
    predictions_by_window = defaultdict(set)
    for key, rows in groups.items():
        scaled = memory[key].scaled
        targets = memory[key].window_targets()
        assert list(column_to_array(rows, "pos")) == targets and column_to_array(
            rows, "target"
        ) == approx(scaled[targets])
        for row in rows:
            predictions_by_window[tuple(scaled[row["pos"] - 10 : row["pos"]])].add(
                row["prediction"]
            )
            if row["split"] == "train":
                errors.append(row["target"] - row["prediction"])
                naive_errors.append(row["target"] - scaled[row["pos"] - 1])
    assert mse(errors, 0) <= mse(naive_errors, 0)
    assert all(len(predictions) == 1 for predictions in predictions_by_window.values())


def test_compare_model_families(spark, memory, result, out):
    groups = group_by_series(result, "model")
    assert set(groups) == series_with_min_length(memory, 101)
    meets_baseline = []
    for key, (additive, arima, lstm) in groups.items():
        (a, b), y = memory[key].additive, memory[key].y
        for row, kind, lookback in (
            (additive, "multi_step", 0),
            (arima, "multi_step", 0),
            (lstm, "one_step", 10),
        ):
            assert row["horizon_kind"] == kind
            assert (row["n_valid"], row["n_holdout"]) == (
                b - a - lookback,
                len(y) - b - lookback,
            )
        assert (additive["valid_mse"] is not None) == memory[key].has_trend
        additive_mse = additive["valid_mse"] if memory[key].has_trend else np.inf
        assert (
            arima["is_best"]
            == (arima["valid_mse"] <= additive_mse)
            != additive["is_best"]
        )
        assert lstm["is_best"]
        meets_baseline.append(
            min(arima["valid_mse"], additive_mse) <= 1.1 * mse(y[a:b], y[a - 1])
        )
    assert np.mean(meets_baseline) >= 0.6
    statuses = [(key, model, "ok") for key in groups for model in ("arima", "lstm")]
    statuses += [
        (key, "additive", "ok" if memory[key].has_trend else "one_time")
        for key in groups
    ]
    assert_same_rows(
        Table(spark, out / "scores").read().select("series_id", "model", "status"),
        statuses,
    )
    assert (
        Table(spark, out / "predictions").read().select("model").distinct().count() == 3
    )


def test_refresh_stale_models(spark, tables, memory, result, out):
    sql = """FROM arima_models
             QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY saved_at DESC, model_id DESC) = 1"""
    latest_models = {row["series_id"]: row for row in to_dicts(run_sql(tables, sql))}
    rows = to_dicts(result)
    assert {row["series_id"]: row["n"] for row in rows} == {
        key: series.n for key, series in memory.items()
    }
    beats_baseline = []
    for row in rows:
        series, old_model = memory[row["series_id"]], latest_models.get(
            row["series_id"], {}
        )
        n_new = sum(
            ts > old_model.get("trained_until", datetime.min) for ts in series.ts
        )
        assert (row["old_model_id"], row["n_new"]) == (old_model.get("model_id"), n_new)
        assert row["action"] == (
            "trained" if n_new >= 30 else "kept" if old_model else "waiting"
        )
        if row["action"] == "trained":
            assert row["trained_until"] == series.ts[-1]
            beats_baseline.append(
                mse(one_step_errors(series.y, *row["ar"], *row["ma"]), 0)
                < mse(np.diff(series.y)[1:], 0)
            )
        else:
            assert all(
                repr(row[name]) == repr(old_model.get(name))
                for name in ("trained_until", "ar", "ma")
            )
    assert np.mean(beats_baseline) >= 0.7

    rerun = {
        row["series_id"]: row
        for row in to_dicts(saved_models.refresh_stale_models(spark, tables, out))
    }
    for row in rows:
        assert rerun[row["series_id"]]["action"] == (
            "waiting" if row["action"] == "waiting" else "kept"
        )
        assert repr(rerun[row["series_id"]]["ar"]) == repr(row["ar"])


def test_pooled_seasonal_trend(tables, result):
    sql = """SELECT ts, value / 1048576 AS y FROM {{finite_samples}}
             WHERE metric = 'container_memory_usage_bytes' AND namespace = 'core' AND pod ^@ 'net-access'
               AND container = 'net-access'
             ORDER BY ts, series_id, value"""
    samples = to_dicts(run_sql(tables, sql))
    pooled = History([row["ts"] for row in samples], column_to_array(samples, "y"))
    t, a = pooled.days, pooled.additive[0]
    frequencies = [1, 2, 3, 4, 1 / 7, 2 / 7, 3 / 7]
    x = np.column_stack(
        [
            t**0,
            t,
            *(
                trig_fn(2 * np.pi * f * t)
                for f in frequencies
                for trig_fn in (np.sin, np.cos)
            ),
        ]
    )
    yhat = (
        x
        @ np.linalg.lstsq(
            np.vstack([x[:a], 0.1 * np.eye(16)[1:]]), np.r_[pooled.y[:a], np.zeros(15)]
        )[0]
    )
    groups = defaultdict(list)
    for pos, ts in enumerate(pooled.ts):
        groups[pooled.split_at(pos), ts.date()].append(pos)
    expected = [
        (
            *key,
            len(idx),
            float(pooled.y[idx].mean()),
            float(yhat[idx].mean()),
            mse(pooled.y[idx], yhat[idx]),
        )
        for key, idx in groups.items()
    ]
    assert_same_rows(result, expected)
