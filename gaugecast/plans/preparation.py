"""Jobs that profile and preprocess time series for training."""

from pyspark.sql import DataFrame, SparkSession

from gaugecast.frames import with_columns
from gaugecast.models.training import MIN_LSTM_ROWS, MIN_ROWS
from gaugecast.operators import diagnostics, preparation
from gaugecast.operators.preparation import ADDITIVE, CUMULATIVE, LOOK_BACK, with_split
from gaugecast.operators.selection import finite_samples
from gaugecast.plans.common import (
    SERIES,
    app_memory,
    app_memory_series,
    read_all_series,
    read_saved_samples,
)


def split_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's position and its assigned split under the cumulative and additive rules."""
    splits = {
        "split_cumulative": CUMULATIVE.name_at("pos"),
        "split_additive": ADDITIVE.name_at("pos"),
    }
    return with_columns(read_all_series(spark, data_dir).rows, **splits).select(
        *SERIES, "pos", "ts", "y", *splits
    )


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each series using its training range, and return the scaled and inverse-transformed values."""
    scaled_df = with_split(
        preparation.minmax_scale(read_all_series(spark, data_dir), ADDITIVE), ADDITIVE
    ).rows
    restored_expr = f"{preparation.unscale('scaled')} AS restored"
    return scaled_df.selectExpr(
        *SERIES, "pos", "split", "y", "lo", "span", "scaled", restored_expr
    )


def lookback_windows(
    spark: SparkSession, data_dir: str, look_back: int = LOOK_BACK, horizon: int = 1
) -> DataFrame:
    """Build sliding input and target windows for supervised learning within each split of each series."""
    return preparation.lookback_windows(
        read_all_series(spark, data_dir), ADDITIVE, look_back, horizon
    )


def cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each series' training windows into contiguous cross-validation folds."""
    return preparation.cv_folds(read_all_series(spark, data_dir), ADDITIVE)


def series_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each series' length, duplicates, sampling interval and variability, and flag those long enough for an LSTM."""
    profiles = diagnostics.profile_series(read_saved_samples(spark, data_dir), SERIES)
    return with_columns(profiles, lstm_ready=f"n_finite >= {MIN_LSTM_ROWS}")


def scrape_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scrape gaps in each series, which a forecaster that indexes by row position would silently ignore."""
    return diagnostics.find_gaps(
        finite_samples(read_saved_samples(spark, data_dir)), SERIES
    )


def resample_series(
    spark: SparkSession, data_dir: str, seconds: int = 300
) -> DataFrame:
    """Resample each application memory series to a fixed interval, forward-filling gaps."""
    return diagnostics.resample(
        app_memory(spark, data_dir), SERIES, seconds
    ).withColumnRenamed("y", "mib")


def series_autocorrelation(
    spark: SparkSession, data_dir: str, max_lag: int = LOOK_BACK
) -> DataFrame:
    """Compute the autocorrelation of each raw and differenced application memory series, for model order selection."""
    return diagnostics.autocorrelation(
        app_memory_series(spark, data_dir, MIN_ROWS), max_lag
    )
