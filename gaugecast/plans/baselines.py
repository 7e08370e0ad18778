"""Baseline forecasts with closed-form solutions, used as benchmarks for trained models."""

from pyspark.sql import DataFrame, SparkSession

from gaugecast.frames import aggregate
from gaugecast.functions.aggregates import mean_squared_error
from gaugecast.functions.times import utc_day
from gaugecast.models import additive, linear
from gaugecast.models.training import MIN_ROWS
from gaugecast.operators.ordering import order_series
from gaugecast.operators.preparation import ADDITIVE, CUMULATIVE
from gaugecast.plans.common import (
    POOLED_ORDER,
    SERIES,
    app_memory_series,
    read_all_series,
    pooled_app_memory,
)


def baseline_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score three naive forecasts for each series: training mean, last training value and previous value."""
    errors = linear.baseline_errors(read_all_series(spark, data_dir), ADDITIVE)
    return errors.select(*SERIES, "model", "split", "horizon_kind", "n_scored", "mse")


def autoregression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an AR(1) model to each application memory series and score its one-step-ahead predictions."""
    return linear.first_order_autoregression(
        app_memory_series(spark, data_dir, MIN_ROWS), CUMULATIVE
    )


def arima_aligned_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actuals, split labels and ARIMA(1,1,0) forecasts for plotting each application memory series."""
    forecasts = linear.arima_110_forecast(
        app_memory_series(spark, data_dir, MIN_ROWS), CUMULATIVE
    )
    return forecasts.select(*SERIES, "pos", "ts", "split", "y", "yhat", "yhat_shifted")


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a linear trend on each application memory series from five rolling origins to assess its stability."""
    return linear.rolling_origin_errors(
        app_memory_series(spark, data_dir, MIN_ROWS), range(5, 10)
    )


def pooled_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one AR(2) model to the memory of all application containers, pooled into a single series."""
    pooled_series = order_series(pooled_app_memory(spark, data_dir), [], POOLED_ORDER)
    return linear.second_order_autoregression(pooled_series, CUMULATIVE)


def pooled_seasonal_trend(
    spark: SparkSession, data_dir: str, penalty: float = 0.01
) -> DataFrame:
    """Fit one trend with daily and weekly seasonality to pooled application memory and score it per split and day."""
    pooled_series = order_series(pooled_app_memory(spark, data_dir), [], POOLED_ORDER)
    return aggregate(
        linear.ridge_seasonal_trend(
            pooled_series, ADDITIVE, [additive.DAILY, additive.WEEKLY], penalty
        ),
        ["split", f"{utc_day('ts')} AS day"],
        n_scored="count(*)",
        mean_y="avg(y)",
        mean_yhat="avg(yhat)",
        mse=mean_squared_error("y - yhat"),
    )
