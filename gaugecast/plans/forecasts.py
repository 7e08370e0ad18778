"""Jobs that train ARIMA, additive and LSTM forecasters, by default on the application's memory series in MiB."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gaugecast import metrics
from gaugecast.frames import with_columns
from gaugecast.models import additive, arima, lstm, training
from gaugecast.models.evaluation import ONE_STEP, flag_best_model
from gaugecast.models.lstm_training import TrainingConfig
from gaugecast.models.segments import pack_merged
from gaugecast.models.training import (
    ERRORS,
    FORECASTERS,
    MIN_LSTM_ROWS,
    MIN_ROWS,
    collect_predictions,
    mean_squared_error,
)
from gaugecast.operators.preparation import ADDITIVE, ALL_TRAIN, CUMULATIVE, LOOK_BACK
from gaugecast.plans import runs
from gaugecast.plans.common import (
    POOLED_ORDER,
    SERIES,
    app_memory_segments,
    output_folder,
    pooled_app_memory,
)
from gaugecast.sources.tables import save

# Learning rates above the optimizer's default let training on short series converge in a few epochs.
_EXTENDED_CONFIG = TrainingConfig(epochs=30, learning_rate=0.01)
_SHARED_MODEL_CONFIG = TrainingConfig(epochs=15, learning_rate=0.003)

_EVALUATION_COLUMNS = ("n_valid", "n_holdout", "valid_mse", "holdout_mse")
_ARIMA_RESULT = ("n", "eligible", "p", "d", "q", "forecast", "valid_mse", "holdout_mse")


def blocks_to_forecast(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    start: str = runs.DEFAULT_START,
    end: str = runs.DEFAULT_END,
) -> DataFrame:
    """Run the end-to-end pipeline from blocks to a tuned ARIMA forecast of each application container's CPU counter."""
    stages = ["process", "generate", "train"]
    settings = {"feature_type": "cpu", "model_kind": "ARIMA", "by_cgroup": True}
    request = runs.Request(stages, start, end, metrics.CPU_USAGE, "app", **settings)
    results = runs.run(spark, data_dir, request, out).backtest.per_series(
        forecast=collect_predictions()
    )
    return results.select("cgroup", *_ARIMA_RESULT)


def train_arima(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Tune, save and backtest an ARIMA model for each series.

    ``shifted_mse`` scores the first forecast steps against the holdout split.
    """
    shifted_mse_expr = mean_squared_error("yhat_shifted", CUMULATIVE.valid_end, "n")
    results = _backtest(spark, data_dir, out, "ARIMA").per_series(
        forecast=collect_predictions(), shifted_mse=shifted_mse_expr
    )
    return results.select(*SERIES, *_ARIMA_RESULT, "shifted_mse")


def arima_tuned_predictions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return actuals, split labels and tuned ARIMA forecasts (aligned and shifted to the holdout) for plotting."""
    return _backtest(spark, data_dir, out, "ARIMA").aligned("p", "d", "q")


def arima_fit(
    spark: SparkSession, data_dir: str, order: arima.Order = (1, 1, 1)
) -> DataFrame:
    """Fit one ARIMA order to each series' training split and return the lag-1 coefficients, MSE and forecast state."""
    return arima.fit(
        app_memory_segments(spark, data_dir, MIN_ROWS), CUMULATIVE, [order]
    ).selectExpr(
        *SERIES,
        "n_train",
        "get(recent_values, 0) AS last_value",
        "get(ar, 0) AS ar",
        "get(ma, 0) AS ma",
        "mse",
        "get(recent_errors, 0) AS last_error",
    )


def arima_grid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients, forecast and validation MSE of each ARIMA order per series, flagging the best order."""
    scores = arima.score_orders(
        app_memory_segments(spark, data_dir, MIN_ROWS), CUMULATIVE
    )
    return scores.select(
        *SERIES,
        "grid_pos",
        "p",
        "d",
        "q",
        "ar",
        "ma",
        "valid_yhat",
        "valid_mse",
        "is_best",
    )


def train_additive(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit, save and backtest a trend-plus-seasonality model for each series."""
    results = _backtest(spark, data_dir, out, "ADDITIVE").per_series(
        predictions=collect_predictions()
    )
    return results.selectExpr(*SERIES, "n", "eligible", "predictions AS yhat", *ERRORS)


def additive_fit(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit an additive model per series and return its trend changepoints, seasonal terms and training MSE."""
    results = (
        _backtest(spark, data_dir, out, "ADDITIVE")
        .per_series()
        .where("origin IS NOT NULL")
    )
    model_exprs = (
        "origin",
        "size(waves) AS n_waves",
        "intercept",
        "slope",
        "changepoints",
        "waves",
    )
    return results.selectExpr(*SERIES, *model_exprs, "train_mse")


def additive_forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's trend, seasonality and 80% prediction interval, fitting on the training split only."""
    segments = app_memory_segments(spark, data_dir, MIN_ROWS)
    predictions = with_columns(
        additive.predict(segments, additive.fit(segments, ADDITIVE)),
        split=ADDITIVE.name_at("pos"),
    )
    return predictions.select(
        *SERIES,
        "pos",
        "ts",
        "split",
        "y",
        "trend",
        "seasonal",
        "yhat",
        "yhat_lower",
        "yhat_upper",
    )


def forecast_next_day(
    spark: SparkSession, data_dir: str, out: str | None = None, hours: int = 24
) -> DataFrame:
    """Save hourly forecasts past the end of each series, with 80% prediction intervals.

    Series too short to fit daily seasonality are skipped.
    """
    models = additive.fit(
        app_memory_segments(spark, data_dir, MIN_ROWS),
        ALL_TRAIN,
        [additive.DAILY, additive.WEEKLY],
    )
    forecasts = additive.forecast_hours(models.where("size(waves) > 0"), hours)
    output_df = forecasts.select(
        *SERIES, "hours_ahead", "ts", "yhat", "yhat_lower", "yhat_upper"
    )
    return save(output_df, f"{output_folder(spark, out, 'next-day')}/forecasts")


def train_lstm(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Tune, save and backtest an LSTM for each series."""
    results = _backtest(spark, data_dir, out, "LSTM").per_series(
        holdout_yhat=collect_predictions(ADDITIVE.valid_end)
    )
    return results.select(
        *SERIES, "n", "eligible", "units", "optimizer", *ERRORS, "holdout_yhat"
    )


def lstm_aligned_predictions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return actuals, split labels and the tuned LSTM's one-step predictions per series, aligned for plotting."""
    return _backtest(spark, data_dir, out, "LSTM").aligned()


def lstm_grid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate every combination of LSTM size and optimizer per series, flagging the best one."""
    scores = lstm.score_candidates(
        app_memory_segments(spark, data_dir, MIN_LSTM_ROWS), ADDITIVE
    )
    return scores.select(
        *SERIES, "units", "optimizer", "fold_sizes", "fold_mse", "mean_mse", "is_best"
    )


def lstm_fit_epochs(
    spark: SparkSession, data_dir: str, out: str | None = None, epochs: int = 50
) -> DataFrame:
    """Train and save the default LSTM for each series, and return its learning curve."""
    segments = app_memory_segments(spark, data_dir, MIN_LSTM_ROWS)
    fitted = lstm.fit(
        segments, ADDITIVE, setup=TrainingConfig(epochs=epochs), curve=True
    )
    models = training.save_models(
        fitted, FORECASTERS["LSTM"], output_folder(spark, out, "learning-curves")
    )
    curves = models.select(*SERIES, "losses").join(
        lstm.target_statistics(segments, ADDITIVE), list(SERIES)
    )
    epoch_losses = curves.selectExpr("*", "posexplode(losses) AS (epoch, loss)")
    return epoch_losses.select(*SERIES, "epoch", "n_windows", "target_variance", "loss")


def lstm_multi_step(
    spark: SparkSession, data_dir: str, out: str | None = None, horizon: int = 5
) -> DataFrame:
    """Train and save a direct multi-step LSTM for each series, and return all its predictions."""
    out = output_folder(spark, out, "multi-step")
    config = replace(_EXTENDED_CONFIG, horizon=horizon)
    segments = app_memory_segments(spark, data_dir, MIN_LSTM_ROWS)
    models = training.save_models(
        lstm.fit(segments, ADDITIVE, setup=config), FORECASTERS["LSTM"], out
    )
    predictions = with_columns(
        lstm.predict(segments, models, ADDITIVE, config), split=ADDITIVE.name_at("pos")
    )
    return predictions.select(*SERIES, "pos", "step", "split", "y", "yhat")


def pooled_lstm(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train one LSTM on all series and return scaled predictions for every window.

    The model is saved along with each series' scaling parameters.
    """
    out = output_folder(spark, out, "shared-lstm")
    segments = app_memory_segments(spark, data_dir, MIN_LSTM_ROWS)
    model = training.save_models(
        lstm.fit_shared(segments, ADDITIVE, setup=_SHARED_MODEL_CONFIG),
        FORECASTERS["LSTM"],
        out,
    )
    bounds = lstm.with_scaling(segments, ADDITIVE).rows.where("segment = 0")
    scaling = save(
        bounds.select(*SERIES, "trained_until", "lo", "hi"), f"{out}/scaling"
    )
    predictions = with_columns(
        lstm.predict_shared(segments, model, scaling, ADDITIVE),
        split=ADDITIVE.name_at("pos"),
    )
    return predictions.selectExpr(
        *SERIES, "pos", "split", "scaled_y AS target", "scaled_yhat AS prediction"
    )


def compare_model_families(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Backtest all three forecasters on the same splits and flag the best model per series and horizon type."""
    out = output_folder(spark, out, "comparison")
    segments = app_memory_segments(spark, data_dir, MIN_LSTM_ROWS)
    untuned_lstm = replace(
        FORECASTERS["LSTM"], train=partial(lstm.fit, setup=_EXTENDED_CONFIG)
    )
    forecasters = [
        replace(FORECASTERS["ARIMA"], rule=ADDITIVE),
        FORECASTERS["ADDITIVE"],
        untuned_lstm,
    ]
    backtests = training.backtest_all(
        spark, [(segments, forecaster) for forecaster in forecasters], out
    )
    _, scores = training.save_evaluation(backtests, out)

    # Keep a row with the expected prediction counts even when a forecaster fails on a series.
    model_kinds_sql = ", ".join(
        f"('{forecaster.kind}', '{forecaster.horizon_kind}')"
        for forecaster in forecasters
    )
    n_skipped_expr = f"IF(horizon_kind = '{ONE_STEP}', {LOOK_BACK}, 0)"
    candidates = with_columns(
        segments.lengths.selectExpr(
            "*", f"inline(array({model_kinds_sql})) AS (model, horizon_kind)"
        ),
        n_valid=f"{ADDITIVE.valid_end} - {ADDITIVE.train_end} - {n_skipped_expr}",
        n_holdout=f"n - {ADDITIVE.valid_end} - {n_skipped_expr}",
    )
    scored = candidates.join(
        scores.select(*SERIES, "model", *ERRORS), [*SERIES, "model"], "left"
    )
    ranked = flag_best_model(
        scored, [*SERIES, "horizon_kind"], "valid_mse", "model != 'arima'"
    )
    return ranked.select(
        *SERIES, "model", "horizon_kind", *_EVALUATION_COLUMNS, "is_best"
    )


def backtest_merged_containers(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Tune, save and score each forecaster once, on all application containers pooled into a single series."""
    out = output_folder(spark, out, "merged")
    segments = pack_merged(pooled_app_memory(spark, data_dir), POOLED_ORDER)
    backtests = training.backtest_all(
        spark, [(segments, forecaster) for forecaster in FORECASTERS.values()], out
    )
    _, scores = training.save_evaluation(backtests, out)
    return scores.where("params IS NOT NULL").select(
        "model", "params", "horizon_kind", *_EVALUATION_COLUMNS
    )


def _backtest(
    spark: SparkSession, data_dir: str, out: str | None, model_kind: str
) -> training.Backtest:
    out = output_folder(spark, out, "training")
    return training.backtest(
        app_memory_segments(spark, data_dir), FORECASTERS[model_kind], out
    )
