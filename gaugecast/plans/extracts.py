"""Jobs that select the application's series and derive features from them."""

from pyspark.sql import DataFrame, SparkSession

from gaugecast import metrics
from gaugecast.operators import features
from gaugecast.operators.chunks import folder_range_millis, with_formatted_times
from gaugecast.operators.extraction import extract_samples, pod_baselines
from gaugecast.operators.selection import (
    APP_PLUS_SUPPORT,
    Selection,
    explode_container_levels,
    finite_samples,
    get_monitored_application,
)
from gaugecast.operators.summaries import column_reports, describe_columns
from gaugecast.plans import runs
from gaugecast.plans.common import (
    SERIES,
    decoder_lines,
    filter_application_metric,
    output_folder,
    saved_features,
    read_saved_samples,
    series_chunks,
)
from gaugecast.session import run_concurrently
from gaugecast.sources import dumps
from gaugecast.sources.extracts import (
    PREVIEW_ROWS,
    write_summary_report,
    save_extract,
    build_selection_tags,
    quarantine_malformed_chunks,
)
from gaugecast.sources.inputs import input_path
from gaugecast.sources.tables import save
from gaugecast.workspace import ScratchScope

_SAMPLE = ("ts", "value")
_DIFFERENCES = (*_SAMPLE, "time_diff", "usage_diff")
_EXTRACT_COLUMNS = (
    "chunk_id",
    "metric",
    "pod",
    "cgroup",
    "short_name",
    "ts_ms",
    *_SAMPLE,
    "baseline",
)


def select_container_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The application's chunks at each container level that they meet, with the working labels and readable times."""
    chunks_by_level = explode_container_levels(
        with_formatted_times(series_chunks(spark, data_dir)),
        get_monitored_application(spark),
    )
    n_values_expr = "array_size(sample_values) AS n_values"
    return chunks_by_level.selectExpr(
        "chunk_id", "container_level", *metrics.WORKING_LABELS, "times", n_values_expr
    )


def support_baseline_per_pod(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pod's sandbox baseline (first and minimum value) and the application mean plus that baseline."""
    return pod_baselines(
        series_chunks(spark, data_dir), get_monitored_application(spark)
    )


def extract_pod_total_samples(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    metric: str = metrics.CPU_USAGE,
    level: str = "upperlimit",
    pod_prefix: str | None = None,
) -> DataFrame:
    """Save one metric's samples as gzip-compressed Parquet. Defaults to total CPU time per pod."""
    saved = _extract(
        spark,
        data_dir,
        out,
        Selection(metric, level, pod_prefix, get_monitored_application(spark)),
        "gzip",
    )
    tag_exprs = (
        "tag_level AS container_level",
        "tag_range_start AS range_start",
        "tag_range_end AS range_end",
    )
    return saved.selectExpr("chunk_id", "pod", "short_name", *_SAMPLE, *tag_exprs)


def extract_app_plus_support(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Save the application's memory samples with the sandbox baseline added to each."""
    saved = _extract(
        spark,
        data_dir,
        out,
        Selection(
            metrics.MEMORY,
            APP_PLUS_SUPPORT,
            application=get_monitored_application(spark),
        ),
    )
    return saved.select("chunk_id", "pod", "ts", "baseline", "value")


def extract_all_metrics(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Save the application's samples for all metrics, adding the per-metric sandbox baseline to each."""
    saved = _extract(
        spark,
        data_dir,
        out,
        Selection(level=APP_PLUS_SUPPORT, application=get_monitored_application(spark)),
    )
    return saved.select(
        "chunk_id", "metric", "pod", "short_name", "ts", "baseline", "value"
    )


def generate_memory_features(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Dump all decoder output, then extract and save the application container's memory in MiB."""
    saved = _generate_from_all(spark, data_dir, out, metrics.MEMORY, "memory")
    return saved.select("pod", "cgroup", "short_name", *_SAMPLE)


def generate_cpu_utilization(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Dump all decoder output, then compute and save each application container's CPU utilization."""
    saved = _generate_from_all(
        spark, data_dir, out, metrics.CPU_USAGE, "cpu_utilization"
    )
    return saved.select("cgroup", "pos", *_DIFFERENCES, "utilization")


def engineer_saved_features(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    feature_type: str | None = None,
) -> DataFrame:
    """Compute and save features for all saved samples, using ``feature_type`` if given or each metric's default."""
    types_by_metric = (
        {}
        if feature_type
        else {metrics.MEMORY: "memory", metrics.CPU_USAGE: "cpu_utilization"}
    )
    typed_samples = features.with_feature_type(
        read_saved_samples(spark, data_dir), types_by_metric, feature_type
    )
    path = f"{output_folder(spark, out, 'features')}/features"
    with ScratchScope(spark):
        features_df = features.engineer_mixed_features(
            typed_samples.select(*SERIES, "feature_type", *_SAMPLE), SERIES, _SAMPLE
        )
        saved = save_extract(
            features_df, path, {"source": input_path(data_dir, "metric_samples")}
        )
    write_summary_report(saved, path)
    return saved.select(*SERIES, "feature_type", "pos", *_DIFFERENCES, "utilization")


def pooled_cpu_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CPU utilization with all application containers pooled, so differences cross series boundaries."""
    features_df = features.cpu_utilization(
        _app_cpu(spark, data_dir), [], ["ts", "series_id", "value"]
    )
    return features_df.select("pos", "series_id", *_DIFFERENCES, "utilization")


def describe_cpu_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics over the finite values in each of the application's CPU feature columns."""
    features_df = features.cpu_utilization(_app_cpu(spark, data_dir), SERIES, _SAMPLE)
    return describe_columns(features_df, features.FEATURE_COLUMNS)


def report_saved_features(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Save a report for each saved feature table, with exact statistics and a preview of each numeric column."""
    features_df = saved_features(spark, data_dir)
    order_by = ["ts", "series_id"]
    with ScratchScope(spark):
        reports = column_reports(
            features_df, ["data_path"], features.FEATURE_COLUMNS, order_by, PREVIEW_ROWS
        )
        return save(reports, f"{output_folder(spark, out, 'feature-reports')}/reports")


def cpu_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' CPU usage between consecutive samples as a percentage of one core.

    A counter reset produces a negative rate.
    """
    samples = finite_samples(
        read_saved_samples(spark, data_dir), metrics.CPU_USAGE
    ).select(*SERIES, *_SAMPLE)
    return features.cpu_rate(samples, SERIES, _SAMPLE).select(
        *SERIES, "pos", *_DIFFERENCES, "cpu_rate"
    )


def _app_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_application_metric(
        read_saved_samples(spark, data_dir), metrics.CPU_USAGE
    ).select(*SERIES, *_SAMPLE)


def _extract(
    spark: SparkSession,
    data_dir: str,
    out: str | None,
    selection: Selection,
    compression: str = "snappy",
) -> DataFrame:
    """Save the selected samples, tagged with the dump directory's time range, and return the saved data.

    Also quarantines malformed chunks and writes a summary report.
    """
    out, chunks = output_folder(spark, out, "extract"), series_chunks(spark, data_dir)
    n_malformed, time_range, samples = run_concurrently(
        spark,
        lambda: quarantine_malformed_chunks(
            chunks.where(selection.condition), f"{out}/quarantine"
        ),
        lambda: folder_range_millis(chunks),
        lambda: extract_samples(chunks, selection),
    )
    extract_df = samples.select(
        *(column for column in _EXTRACT_COLUMNS if column in samples.columns)
    )
    saved = save_extract(
        extract_df,
        f"{out}/samples",
        build_selection_tags(selection, *time_range),
        compression,
    )
    write_summary_report(saved, f"{out}/samples", n_damaged_chunks=n_malformed)
    return saved


def _generate_from_all(
    spark: SparkSession, data_dir: str, out: str | None, metric: str, feature_type: str
) -> DataFrame:
    out = output_folder(spark, out, "features")
    dumps.write_dumps(
        dumps.drop_preamble(decoder_lines(spark, data_dir)).select("line_text"),
        f"{out}/dumps",
    )
    selection = Selection(metric, "app", application=get_monitored_application(spark))
    return runs.generate(
        dumps.read_dumps(spark, f"{out}/dumps"),
        selection,
        feature_type,
        out,
        by_cgroup=True,
    )
