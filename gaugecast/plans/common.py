"""Input readers and output directory helpers shared across jobs."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from gaugecast import metrics
from gaugecast.functions.values import bytes_to_mib
from gaugecast.models import additive
from gaugecast.models.registry import get_latest_models
from gaugecast.models.segments import Segments, pack
from gaugecast.operators.ordering import Series, order_series
from gaugecast.operators.preparation import TIME_ORDER, to_observations
from gaugecast.operators.selection import (
    Selection,
    filter_by_metric,
    get_monitored_application,
)
from gaugecast.sources.inputs import read_input
from gaugecast.workspace import unique_folder_path

log = logging.getLogger(__name__)

SERIES = ("series_id",)
# Sort order for pooled series: ties within a second are broken by series ID.
POOLED_ORDER = ("ts", "series_id", "y")


def output_folder(spark: SparkSession, out: str | None, job_name: str) -> str:
    folder = str(out).rstrip("/") if out else unique_folder_path(spark, job_name)
    log.info("%s saves to %s", job_name, folder)
    return folder


def block_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "block_entries")


def decoder_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "decoder_lines")


def series_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "series_chunks")


def read_saved_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "metric_samples")


def saved_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "saved_features")


def run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "run_requests")


def read_saved_models(spark: SparkSession, data_dir: str, model_kind: str) -> DataFrame:
    return read_input(spark, data_dir, f"{model_kind}_models")


def current_additive_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest usable additive model for each series."""
    return get_latest_models(
        read_saved_models(spark, data_dir, "additive").where(additive.IS_USABLE)
    )


def filter_application_metric(df: DataFrame, metric: str) -> DataFrame:
    """Filter to the given metric for the monitored application's containers."""
    return df.where(
        Selection(
            metric, "app", application=get_monitored_application(df.sparkSession)
        ).condition
    )


def read_all_series(spark: SparkSession, data_dir: str) -> Series:
    """Read the finite samples of every series in time order, keeping their original units."""
    return order_series(
        to_observations(read_saved_samples(spark, data_dir), SERIES), SERIES, TIME_ORDER
    )


def app_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the application container's memory observations in MiB, across all pods."""
    samples = filter_by_metric(
        read_saved_samples(spark, data_dir), metrics.MEMORY
    ).where(get_monitored_application(spark).is_container)
    return to_observations(samples, SERIES, bytes_to_mib("value"))


def app_memory_series(spark: SparkSession, data_dir: str, min_rows: int) -> Series:
    return order_series(app_memory(spark, data_dir), SERIES, TIME_ORDER).where(
        f"n >= {min_rows}"
    )


def app_memory_segments(
    spark: SparkSession, data_dir: str, min_rows: int = 0
) -> Segments:
    return pack(app_memory(spark, data_dir), SERIES).where(f"n >= {min_rows}")


def pooled_app_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read memory observations in MiB for all application containers, for pooling into a single series."""
    return to_observations(
        filter_application_metric(read_saved_samples(spark, data_dir), metrics.MEMORY),
        SERIES,
        bytes_to_mib("value"),
    )


def successive_ranges(df: DataFrame, column: str, n_batches: int) -> list[Column]:
    """Build predicates that split an integer or timestamp column into ``n_batches`` equal-width ranges.

    The predicates compare the column directly, so predicate pushdown can skip the files of other batches.
    """
    lo, hi = df.selectExpr(
        f"nvl(bigint(min({column})), 0)", f"nvl(bigint(max({column})), 0)"
    ).first()
    boundaries = [
        f"CAST({lo + (hi + 1 - lo) * k // n_batches} AS {dict(df.dtypes)[column]})"
        for k in range(1, n_batches)
    ]
    lower_bounds = ["true", *(f"{column} >= {boundary}" for boundary in boundaries)]
    upper_bounds = [*(f"{column} < {boundary}" for boundary in boundaries), "true"]
    return [
        expr(f"{lower} AND {upper}")
        for lower, upper in zip(lower_bounds, upper_bounds, strict=True)
    ]
