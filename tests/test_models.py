"""Test the forecasters on synthetic series, both unsegmented and split into segments."""

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from gaugecast.models import additive, arima, lstm, lstm_training, segments
from gaugecast.models.kernels import network
from gaugecast.models.lstm_training import TrainingConfig
from gaugecast.models.segments import pack, unpack_owned
from gaugecast.models.training import FORECASTERS, backtest
from gaugecast.models.workload import Workload
from gaugecast.operators.preparation import ADDITIVE, CUMULATIVE
from gaugecast.workspace import stage
from tests.support import assert_same_rows, at, to_dicts, make_df, physical_plan, tuples

SERIES_LENGTH = 700
SMALL_GRID = [(4, "SGD"), (6, "RMSprop")]


def make_seasonal_series(n: int, seed: int = 0) -> np.ndarray:
    hours = np.arange(n)
    return (
        100
        + hours / 50
        + 5 * np.sin(2 * np.pi * hours / 24)
        + np.random.default_rng(seed).normal(size=n)
    )


def make_packed_df(spark, series: dict):
    rows = [
        (key, at(3600 * k), float(y))
        for key, values in series.items()
        for k, y in enumerate(values)
    ]
    return pack(make_df(spark, rows, "id string, ts timestamp, y double"), ["id"])


@pytest.fixture(scope="module")
def split(cramped):
    """Return a five-segment series with a null key and a short single-segment series."""
    return make_packed_df(
        cramped,
        {
            None: make_seasonal_series(SERIES_LENGTH),
            "short": make_seasonal_series(120, 1),
        },
    )


@pytest.fixture(scope="module")
def whole(spark):
    return make_packed_df(
        spark,
        {
            None: make_seasonal_series(SERIES_LENGTH),
            "short": make_seasonal_series(120, 1),
        },
    )


def collect_long_series_rows(df, *sort_cols: str) -> list[dict]:
    return sorted(
        (row for row in to_dicts(df) if row["id"] is None),
        key=lambda row: [row[name] for name in sort_cols],
    )


def test_segments_are_bounded_and_preserve_all_samples(cramped, monkeypatch):
    monkeypatch.setattr(segments, "OVERLAP", 20)
    packed = make_packed_df(cramped, {"a": make_seasonal_series(SERIES_LENGTH)})
    assert tuples(packed.rows.selectExpr("segment", "size(y)")) == [
        (0, 150),
        (1, 170),
        (2, 170),
        (3, 170),
        (4, 120),
    ]
    assert_same_rows(
        unpack_owned(packed.rows, []).drop("ts"),
        list(enumerate(make_seasonal_series(SERIES_LENGTH).tolist())),
        tolerance=0,
    )


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_merged_series_sorts_null_labels_last(request, session):
    rows = [(at(k // 2), None if k % 2 else "a", -float(k)) for k in range(200)]
    df = make_df(
        request.getfixturevalue(session), rows, "ts timestamp, label string, y double"
    )
    merged = segments.pack_merged(df, ["ts", "label", "y"])
    assert_same_rows(
        unpack_owned(merged.rows, []).drop("ts"), [(k, -float(k)) for k in range(200)]
    )


@pytest.mark.parametrize("n_samples", [1, 60_000, 10**6])
def test_fan_out_emits_each_series_variant_pair_once(whole, n_samples):
    variants = [{"number": k, "label": f"v{k}"} for k in range(7)]
    expanded_df = replace(whole, workload=Workload(n_samples, n_tasks=8)).fan_out(
        variants
    )
    expected = [(key, k, f"v{k}") for key in (None, "short") for k in range(7)]
    assert_same_rows(expanded_df.select("id", "number", "label"), expected)


def test_segments_of_one_series_are_evenly_partitioned(spark):
    segments_df = spark.range(40).selectExpr(
        "IF(id >= 0, NULL, 'other') AS series", "id AS piece"
    )
    lookup_df = make_df(
        spark,
        [(None, 40, "a"), (None, 40, "b"), ("other", 9, "c")],
        "series string, n long, tag string",
    )
    joined_df = Workload(n_samples=1, n_tasks=4).spread_with(
        segments_df, ["series"], "piece", lookup_df, "n"
    )
    assert physical_plan(joined_df).count("Exchange") == 2
    assert_same_rows(
        joined_df.select("piece", "tag"),
        [(segment, tag) for segment in range(40) for tag in "ab"],
    )
    partition_sizes = (
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert_same_rows(partition_sizes, [(task, 20) for task in range(4)])


def test_join_many_matches_all_segments_when_they_outnumber_tasks(split):
    models = make_df(
        split.rows.sparkSession, [(None, 1), (None, 2)], "id string, model_id int"
    )
    joined = replace(split, workload=Workload(SERIES_LENGTH, n_tasks=2)).join_many(
        models, "model_id"
    )
    assert_same_rows(
        joined.rows.select("segment", "model_id"),
        [(k, model_id) for k in range(5) for model_id in (1, 2)],
    )


def test_segmented_additive_fit_matches_unsegmented(split, whole):
    segmented_df, unsegmented_df = (
        additive.predict(packed, additive.fit(packed, ADDITIVE))
        for packed in (split, whole)
    )
    assert split.any_split and not whole.any_split
    columns = ["id", "pos", "trend", "seasonal", "yhat_upper"]
    assert_same_rows(
        segmented_df.select(columns), unsegmented_df.select(columns), tolerance=1e-6
    )
    assert (
        np.mean(
            [
                (row["y"] - row["yhat"]) ** 2
                for row in collect_long_series_rows(unsegmented_df, "pos")[490:]
            ]
        )
        < 1.5
    )


def test_short_history_has_no_seasonal_terms(spark):
    models = additive.fit(
        make_packed_df(
            spark,
            {
                "day": make_seasonal_series(40),
                "days": make_seasonal_series(80),
                "weeks": make_seasonal_series(500),
            },
        ),
        ADDITIVE,
    )
    assert tuples(models.selectExpr("id", "size(waves)")) == [
        ("day", 0),
        ("days", 4),
        ("weeks", 7),
    ]


def test_segmented_arima_fit_and_forecast_match_reference(split, whole):
    models = stage(arima.fit(split, CUMULATIVE, [(1, 1, 1)]), "models")
    (model,), (expected,) = collect_long_series_rows(models), collect_long_series_rows(
        arima.fit(whole, CUMULATIVE, [(1, 1, 1)])
    )
    (ar,), (ma,), train = (
        model["ar"],
        model["ma"],
        make_seasonal_series(SERIES_LENGTH)[:490],
    )
    z, errors = list(np.diff(train)), [0.0]
    for previous, current in zip(z, z[1:], strict=False):
        errors.append(current - ar * previous - ma * errors[-1])
    assert (model["mse"], *model["recent_errors"]) == approx(
        (np.mean(np.square(errors[1:])), errors[-1])
    )
    assert (ar, ma, model["mse"]) == approx(
        (*expected["ar"], *expected["ma"], expected["mse"])
    )

    expected_yhat = train[-1] + np.cumsum(
        (ar * z[-1] + ma * errors[-1]) * ar ** np.arange(210)
    )
    forecast = collect_long_series_rows(arima.predict(split, models, CUMULATIVE), "pos")
    assert [row["yhat"] for row in forecast] == approx(expected_yhat)
    assert [row["yhat_shifted"] for row in forecast] == approx(
        [None] * 140 + list(expected_yhat[:70])
    )


def test_constant_segments_do_not_bias_arima_fit(spark, cramped):
    series = {
        None: np.r_[
            make_seasonal_series(150), np.full(550, make_seasonal_series(150)[-1])
        ],
        "constant": np.full(SERIES_LENGTH, 3.0),
    }
    segmented_df, unsegmented_df = (
        arima.fit(make_packed_df(session, series), CUMULATIVE, [(1, 1, 1)])
        for session in (cramped, spark)
    )
    models = {row["id"]: row for row in to_dicts(segmented_df)}
    assert models[None]["mse"] == approx(
        collect_long_series_rows(unsegmented_df)[0]["mse"]
    )
    assert models["constant"]["ar"] == models["constant"]["ma"] == [0]


def test_segmented_arima_order_scores_match_unsegmented(split, whole):
    segmented_scores = arima.score_orders(split, CUMULATIVE).toArrow()
    assert_same_rows(
        segmented_scores, arima.score_orders(whole, CUMULATIVE), tolerance=1e-6
    )
    scores = collect_long_series_rows(segmented_scores, "grid_pos")
    assert len(scores) == 12 and sum(row["is_best"] for row in scores) == 1
    for row in scores:
        assert row["valid_mse"] == approx(
            np.mean(
                (make_seasonal_series(SERIES_LENGTH)[490:630] - row["valid_yhat"]) ** 2
            )
        )


def test_sequential_training_across_tasks_matches_single_task(split, whole):
    config = TrainingConfig(horizon=2, epochs=12, learning_rate=0.03)
    models = stage(lstm.fit(split, ADDITIVE, (8, "Adam"), config, curve=True), "models")
    assert_same_rows(
        models,
        lstm.fit(whole, ADDITIVE, (8, "Adam"), config, curve=True),
        tolerance=1e-4,
    )
    (model,) = collect_long_series_rows(models)
    value_range = model["hi"] - model["lo"]
    n_train = int(0.7 * SERIES_LENGTH)
    scaled = (make_seasonal_series(SERIES_LENGTH) - model["lo"]) / value_range
    (outputs,) = network.predict(
        np.array([model["weights"]]), network.Windows([[scaled]], SERIES_LENGTH, 10, 2)
    )
    y = np.column_stack([scaled[10:-1], scaled[11:]])
    assert len(model["losses"]) == 13 and model["losses"][-1] < 0.3 * model["losses"][0]
    assert model["losses"][-1] == approx(
        np.mean((outputs - y)[: n_train - 11] ** 2), rel=1e-4
    )

    predictions = collect_long_series_rows(
        lstm.predict(split, models, ADDITIVE, config)
    )
    assert len(predictions) == 2 * (SERIES_LENGTH - 3 * 11)
    for row in predictions:
        assert row["yhat"] == approx(
            outputs[row["pos"] - 10, row["step"] - 1] * value_range + model["lo"]
        )


def test_cv_folds_span_shards(split, whole):
    segmented_scores, unsegmented_scores = (
        to_dicts(lstm.score_candidates(packed, ADDITIVE, SMALL_GRID))
        for packed in (split, whole)
    )
    assert [row["fold_sizes"] for row in segmented_scores if row["id"] is None] == [
        [160, 160, 159]
    ] * 2
    assert all(
        row in unsegmented_scores for row in segmented_scores if row["id"] == "short"
    )
    assert_same_rows(
        *map(pa.Table.from_pylist, (segmented_scores, unsegmented_scores)),
        tolerance=1e-6,
    )


@pytest.mark.parametrize("is_merged", [False, True])
def test_global_networks_are_independent_of_task_size(
    split, whole, monkeypatch, is_merged
):
    monkeypatch.setattr(lstm_training, "PIECE_WINDOWS", 16)
    monkeypatch.setattr(lstm_training, "SHARD_WINDOWS", 100)

    def train(packed):
        if is_merged:
            return lstm.score_candidates(
                replace(packed.where("id IS NULL"), is_merged=True),
                ADDITIVE,
                SMALL_GRID,
            )
        return lstm.fit_shared(packed, ADDITIVE, (4, "Adam"), TrainingConfig(epochs=2))

    assert_same_rows(train(split), train(whole), tolerance=1e-6)


def test_cv_scores_use_out_of_fold_predictions(whole):
    (scores,) = to_dicts(
        lstm.score_candidates(whole.where("id = 'short'"), ADDITIVE, [(6, "RMSprop")])
    )
    train = make_seasonal_series(120, 1)[:84]
    windows = list(
        np.lib.stride_tricks.sliding_window_view(
            (train - train.min()) / np.ptp(train), 11
        )
    )
    for mse, (start, end) in zip(
        scores["fold_mse"], [(0, 25), (25, 50), (50, 74)], strict=True
    ):
        train_windows = network.Windows([windows[:start] + windows[end:]], 56, 10, 1)
        trainer = network.NetworkTrainer(
            network.initial_state(network.initial_weights(6, 10, 1, seed=0))[None],
            "RMSprop",
            None,
        )
        trainer.run_epoch(train_windows, seed=0, epoch=0)
        (outputs,) = network.predict(
            trainer.weights, network.Windows([windows[start:end]], end - start, 10, 1)
        )
        assert mse == approx(
            np.mean((outputs - np.array(windows)[start:end, 10:]) ** 2), rel=1e-5
        )


@pytest.mark.parametrize("kind", FORECASTERS)
def test_model_is_unaffected_by_holdout_data_or_failing_series(spark, tmp_path, kind):
    forecaster = FORECASTERS[kind]
    if kind == "LSTM":
        forecaster = replace(forecaster, train=partial(lstm.tune, grid=SMALL_GRID))
    series = {
        "plain": make_seasonal_series(200),
        "changed": np.r_[make_seasonal_series(200)[:180], np.zeros(20)],
        "constant": np.full(200, 0.1),
    }
    series |= {
        "few": make_seasonal_series(5),
        "huge": np.resize([1.7e308, -1.7e308, 0], 200),
        "tiny": make_seasonal_series(200) * 1e-320,
    }
    result = backtest(make_packed_df(spark, series), forecaster, str(tmp_path))
    rows = {row["id"]: row for row in to_dicts(result.per_series())}
    assert rows.keys() == series.keys()
    assert (rows["few"]["eligible"], rows["few"]["params"]) == (False, None)
    assert rows["constant"]["valid_mse"] == 0
    assert [rows[key]["status"] for key in ("plain", "few", "huge")] == [
        "ok",
        "too_short",
        "failed",
    ]
    assert rows["huge"]["eligible"]
    differing_cols = {
        name for name, value in rows["plain"].items() if value != rows["changed"][name]
    }
    assert differing_cols == {"id", "holdout_mse"}


def test_invalid_hyperparameters_are_rejected(whole):
    with pytest.raises(ValueError):
        arima.fit(whole, CUMULATIVE, [(1, -1, 0)])
    with pytest.raises(ValueError):
        lstm.fit(whole, ADDITIVE, (50, "adam"))
    with pytest.raises(ValueError):
        TrainingConfig(look_back=0)


def count_spark_jobs(spark, job_group: str, action) -> int:
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))


def test_shared_network_runs_one_spark_job_per_training_round(spark, whole):
    fit = partial(lstm.fit_shared, whole, ADDITIVE, (4, "Adam"))
    one_epoch_jobs, four_epoch_jobs = (
        count_spark_jobs(
            spark, f"waves-{epochs}", partial(fit, TrainingConfig(epochs=epochs))
        )
        for epochs in (1, 4)
    )
    assert four_epoch_jobs - one_epoch_jobs == 3
