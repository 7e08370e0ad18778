"""Streaming jobs. Each processes the available input in micro-batches and returns the cumulative result.

Rerunning a job with the same ``out`` resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from gaugecast import metrics
from gaugecast.frames import aggregate
from gaugecast.functions.values import finite_or_null, bytes_to_mib
from gaugecast.operators.chunks import BLOCK_MILLIS
from gaugecast.operators.preparation import to_observations
from gaugecast.operators.selection import finite_samples
from gaugecast.plans.common import (
    SERIES,
    current_additive_models,
    filter_application_metric,
    output_folder,
)
from gaugecast.sources.inputs import input_path, read_input
from gaugecast.streaming import trackers
from gaugecast.streaming.feed import process_available_batches, read_table_stream

_SAMPLE = ("series_id", "ts", "value")


def stream_dump_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream decoder lines into a sample table, quarantining invalid lines, and summarize the table by metric and day."""
    out = output_folder(spark, out, "dump-stream")
    lines = _read_input_stream(spark, data_dir, out, "*", table="decoder_lines")
    return aggregate(
        process_available_batches(
            lines, trackers.DumpIngest(spark, out), f"{out}/checkpoint"
        ),
        ["metric_label AS metric", "day"],
        n_samples="count(*)",
        n_finite=f"count({finite_or_null('value')})",
        n_pods="count(DISTINCT pod)",
        max_value=f"max({finite_or_null('value')})",
    )


def stream_memory_windows(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute memory statistics per application pod over ten-minute windows that slide every five minutes."""
    out = output_folder(spark, out, "window-stream")
    samples = _read_input_stream(
        spark, data_dir, out, "metric", "namespace", "pod", "container", "ts", "value"
    )
    memory_samples = to_observations(
        filter_application_metric(samples, metrics.MEMORY),
        ["pod"],
        bytes_to_mib("value"),
    )
    window_tracker = trackers.SlidingWindows(
        spark, out, ["pod"], length="10 minutes", slide="5 minutes"
    )
    return process_available_batches(
        memory_samples, window_tracker, f"{out}/checkpoint"
    ).withColumnsRenamed({"mean": "mean_mib", "peak": "max_mib"})


def stream_cpu_rate(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Track the current CPU rate and utilization of each series, handling out-of-order samples."""
    out = output_folder(spark, out, "rate-stream")
    counters = finite_samples(
        _read_input_stream(spark, data_dir, out, "metric", *_SAMPLE), metrics.CPU_USAGE
    )
    return process_available_batches(
        counters.select(*_SAMPLE),
        trackers.CurrentRates(spark, out),
        f"{out}/checkpoint",
    )


def stream_dedupe_samples(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Deduplicate finite samples, which overlapping loads can deliver more than once."""
    out = output_folder(spark, out, "dedupe-stream")
    samples = finite_samples(_read_input_stream(spark, data_dir, out, *_SAMPLE))
    return process_available_batches(
        samples, trackers.StreamDeduplicator(spark, out), f"{out}/checkpoint"
    )


def stream_reporting_sessions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Group each pod's samples into session windows, with a maximum gap of one block duration."""
    out = output_folder(spark, out, "session-stream")
    pod_samples = _read_input_stream(
        spark, data_dir, out, "namespace", "pod", "ts"
    ).where("pod IS NOT NULL")
    session_tracker = trackers.SessionWindows(
        spark, out, ["namespace", "pod"], gap_seconds=BLOCK_MILLIS // 1000
    )
    return process_available_batches(pod_samples, session_tracker, f"{out}/checkpoint")


def stream_forecast_errors(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Track daily forecast error and 80% prediction interval breaches for each series' saved additive model."""
    out = output_folder(spark, out, "error-stream")
    samples = to_observations(
        _read_input_stream(spark, data_dir, out, *_SAMPLE),
        SERIES,
        bytes_to_mib("value"),
    )
    error_tracker = trackers.ForecastErrors(
        spark, out, current_additive_models(spark, data_dir)
    )
    return process_available_batches(samples, error_tracker, f"{out}/checkpoint")


def _read_input_stream(
    spark: SparkSession,
    data_dir: str,
    out: str,
    *columns: str,
    table: str = "metric_samples",
) -> DataFrame:
    static_df = read_input(spark, data_dir, table).select(*columns)
    return read_table_stream(static_df, input_path(data_dir, table), f"{out}/inbox")
