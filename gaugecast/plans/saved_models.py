"""Jobs that register, compare and run inference with saved models of memory usage in MiB."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from gaugecast.functions.values import bytes_to_mib
from gaugecast.models import additive, arima, lstm
from gaugecast.models.registry import Registry, count_unusable, refresh_stale
from gaugecast.models.segments import Segments, pack
from gaugecast.models.training import FORECASTERS, MIN_ROWS, backtest_all
from gaugecast.operators.joins import Lookup
from gaugecast.operators.preparation import to_observations
from gaugecast.plans.common import (
    SERIES,
    app_memory_segments,
    current_additive_models,
    read_saved_models,
    output_folder,
    read_saved_samples,
    successive_ranges,
)
from gaugecast.sources.inputs import MODEL_PARAMETER_COLUMNS


def arima_predict_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast all samples after each usable ARIMA model's training cutoff, without refitting or using their actual values."""
    models = read_saved_models(spark, data_dir, "arima")
    count_unusable(models, arima.IS_USABLE)
    predictions = arima.predict_saved(
        _segments_with_models(spark, data_dir, models), models
    )
    return predictions.select("model_id", "step", *SERIES, "ts", "y", "yhat")


def additive_predict_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every application memory sample with the prediction of its series' latest usable additive model, if any."""
    predictions = additive.predict(
        app_memory_segments(spark, data_dir),
        current_additive_models(spark, data_dir),
        "left",
    )
    components = "trend", "seasonal", "yhat", "yhat_lower", "yhat_upper"
    return predictions.selectExpr(
        *SERIES,
        "pos",
        "ts",
        "y",
        "model_id",
        "ts > trained_until AS is_future",
        *components,
    )


def lstm_predict_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable LSTM's one-step-ahead predictions after its training cutoff, using actual values as history."""
    models = read_saved_models(spark, data_dir, "lstm")
    count_unusable(models, lstm.IS_USABLE)
    predictions = lstm.predict_saved(
        _segments_with_models(spark, data_dir, models), models
    )
    return predictions.select("model_id", "pos", *SERIES, "ts", "y", "yhat")


def best_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each series' saved additive model with the lowest error on samples that none of its models was trained on."""
    models = read_saved_models(spark, data_dir, "additive")
    return additive.select_best_out_of_sample(
        _segments_with_models(spark, data_dir, models), models
    )


def upsert_model_registry(
    spark: SparkSession, data_dir: str, out: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert saved models of all kinds into one registry in batches, and return each series' current models."""
    models_by_kind = {
        kind: read_saved_models(spark, data_dir, kind)
        for kind in MODEL_PARAMETER_COLUMNS
    }
    registry = Registry(spark, f"{output_folder(spark, out, 'registry')}/registry")
    save_times = reduce(
        DataFrame.union,
        (models.select("saved_at") for models in models_by_kind.values()),
    )
    for batch_filter in successive_ranges(save_times, "saved_at", batches):
        registry.upsert(
            {
                kind: models.where(batch_filter)
                for kind, models in models_by_kind.items()
            }
        )
    return registry.current()


def refresh_stale_models(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert the saved ARIMA models into a registry, and add a new model for each series whose model is missing or stale."""
    registry = Registry(spark, f"{output_folder(spark, out, 'registry')}/registry")
    registry.upsert({"arima": read_saved_models(spark, data_dir, "arima")})
    return refresh_stale(
        registry, app_memory_segments(spark, data_dir), MIN_ROWS, (1, 1, 1)
    )


def register_trained_models(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train all three forecasters on the application's memory series and register the results as the current models."""
    out = output_folder(spark, out, "registry")
    registry = Registry(spark, f"{out}/registry")
    segments = app_memory_segments(spark, data_dir)
    backtests = backtest_all(
        spark, [(segments, forecaster) for forecaster in FORECASTERS.values()], out
    )
    models_by_kind = {
        backtest.forecaster.kind: backtest.models for backtest in backtests
    }
    models_by_kind["lstm"] = lstm.split_weights_by_gate(models_by_kind["lstm"])
    registry.upsert(
        {
            kind: registry.with_new_ids(kind, models)
            for kind, models in models_by_kind.items()
        }
    )
    return registry.current()


def _segments_with_models(
    spark: SparkSession, data_dir: str, models: DataFrame
) -> Segments:
    """Pack the series into segments, first filtering out those without a model if that requires no shuffle."""
    samples = to_observations(
        read_saved_samples(spark, data_dir), SERIES, bytes_to_mib("value")
    )
    series_lookup = Lookup(models.select(*SERIES).distinct(), SERIES)
    return pack(
        series_lookup.join(samples, "left_semi") if series_lookup.is_small else samples,
        SERIES,
    )
