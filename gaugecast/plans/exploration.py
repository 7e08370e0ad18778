"""Exploratory analysis jobs: label profiles, duplicate timestamps, chart traces and summary statistics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gaugecast import metrics
from gaugecast.frames import first_rows, with_columns
from gaugecast.functions.text import CONTAINER_KIND, short_name
from gaugecast.functions.values import bytes_to_mib, nan_to_null
from gaugecast.operators import duplicates, labels, summaries, traces
from gaugecast.operators.selection import (
    finite_samples,
    filter_by_metric,
    get_monitored_application,
)
from gaugecast.plans.common import output_folder, read_saved_samples, series_chunks
from gaugecast.sources.tables import Table

_BY_LEVEL = ("metric", "container_level")


def null_profile(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    metric: str = metrics.MEMORY,
) -> DataFrame:
    """Count nulls per label and metric, and save the given metric's chunks with all-null columns dropped."""
    out = output_folder(spark, out, "filled-columns")
    chunks = series_chunks(spark, data_dir)
    Table(spark, f"{out}/chunks").replace(
        labels.drop_null_columns(filter_by_metric(chunks, metric))
    )
    return labels.null_profile(chunks, ["metric"], labels.label_columns(chunks))


def focus_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct label combinations, excluding uninformative labels."""
    chunks = series_chunks(spark, data_dir)
    return labels.label_combinations(chunks, labels.informative_label_columns(chunks))


def inspect_duplicate(
    spark: SparkSession, data_dir: str, seed: int | None = None
) -> DataFrame:
    """Return the application's chunks at each metric's most duplicated timestamp, with their labels and values.

    If ``seed`` is given, a duplicate timestamp is sampled at random instead.
    """
    chunks = series_chunks(spark, data_dir).where(
        get_monitored_application(spark).in_pods
    )
    select_timestamp = (
        duplicates.busiest_second
        if seed is None
        else partial(duplicates.draw_duplicate, seed=seed)
    )
    matching_chunks = duplicates.find_chunks_at_seconds(
        chunks, select_timestamp(chunks, ["metric"]), ["metric"]
    )
    labeled_chunks = duplicates.with_formatted_labels(
        matching_chunks, labels.informative_label_columns(chunks)
    )
    return labeled_chunks.select(
        "chunk_id", "metric", "ts", "n_samples", "finite_values", "labels"
    )


def duplicate_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the seconds in which a metric has multiple samples and count their distinct sources."""
    return duplicates.duplicate_origins(series_chunks(spark, data_dir), ["metric"])


def values_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect all values reported by the application's pods per metric and second."""
    return duplicates.values_by_second(
        series_chunks(spark, data_dir).where(get_monitored_application(spark).in_pods),
        ["metric"],
    )


def values_by_timestamp_in_parts(
    spark: SparkSession, data_dir: str, part_size: int = 1000
) -> DataFrame:
    """Collect values per metric and second in parts of bounded size, for fleets too large for a single array."""
    chunks = series_chunks(spark, data_dir).where(
        get_monitored_application(spark).in_pods
    )
    return duplicates.value_parts(chunks, ["metric"], part_size)


def sample_duplicates(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Randomly sample one duplicate timestamp per metric and pod, weighted by how often it repeats."""
    return duplicates.draw_duplicate(
        series_chunks(spark, data_dir).where("pod IS NOT NULL"), ["metric", "pod"], seed
    )


def explore_cpu_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily chart traces of CPU, process and thread metrics for each container in the application's pods."""
    chunks = filter_by_metric(
        series_chunks(spark, data_dir), *metrics.CPU_FAMILY
    ).where(get_monitored_application(spark).in_pods)
    named_chunks = with_columns(chunks, short_name=short_name("name"))
    return traces.daily_traces(named_chunks, ["metric", "pod", "short_name"]).drop(
        "n_seconds"
    )


def traces_by_cgroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily chart traces per metric and cgroup to separate series that share timestamps."""
    return traces.daily_traces(series_chunks(spark, data_dir), ["metric", "cgroup"])


def traces_by_cgroup_in_parts(
    spark: SparkSession, data_dir: str, part_size: int = 1000
) -> DataFrame:
    """Build daily traces per metric and cgroup in parts of bounded size, for traces too long for a single row."""
    return traces.trace_parts(
        series_chunks(spark, data_dir), ["metric", "cgroup"], part_size
    )


def explore_file_system_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pods in the application's network that report file system reads, with their devices and reporting times."""
    reads = filter_by_metric(series_chunks(spark, data_dir), metrics.FILE_SYSTEM_READS)
    return traces.reporting_pods(
        reads.where(get_monitored_application(spark).in_network)
    )


def describe_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact summary statistics, quartiles included, per metric and container level."""
    samples = with_columns(
        finite_samples(read_saved_samples(spark, data_dir)),
        container_level=CONTAINER_KIND,
    )
    return summaries.describe(samples, _BY_LEVEL)


def preview_samples(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """The earliest samples of each metric and container level."""
    samples = with_columns(
        read_saved_samples(spark, data_dir),
        container_level=CONTAINER_KIND,
        value=nan_to_null("value"),
    )
    earliest = first_rows(samples, _BY_LEVEL, "ts, series_id, value NULLS LAST", count)
    return earliest.selectExpr(
        *_BY_LEVEL, "place - 1 AS pos", "series_id", "ts", "value"
    )


def approx_describe_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per metric and namespace in a single scan, with approximate quartiles."""
    samples = finite_samples(read_saved_samples(spark, data_dir))
    return summaries.describe_approx(samples, ["metric", "namespace"]).drop("std")


def approx_series_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily series and pod cardinality and cumulative series cardinality per metric, to size training runs."""
    return summaries.daily_cardinality(read_saved_samples(spark, data_dir), ["metric"])


def approx_memory_percentiles(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Estimate each container's p50 and p95 memory over a trailing window (a week by default), for capacity planning."""
    memory = finite_samples(read_saved_samples(spark, data_dir), metrics.MEMORY).where(
        "container IS NOT NULL"
    )
    quantiles = {"p50_mib": 0.5, "p95_mib": 0.95}
    window_stats = summaries.trailing_quantiles(
        with_columns(memory, value=bytes_to_mib("value")),
        ["container"],
        quantiles,
        days,
    )
    return window_stats.withColumnRenamed("max_value", "max_mib")
