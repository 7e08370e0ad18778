"""Read and write sample and feature extracts, tagged with lineage metadata."""

import json
import logging
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    current_timestamp,
    expr,
    lit,
    timestamp_millis,
)

from gaugecast.frames import aggregate, observe_metrics, with_columns
from gaugecast.functions.values import finite_or_null
from gaugecast.metrics import WORKING_LABELS
from gaugecast.operators.chunks import split_by_day, filter_malformed_chunks, unpack
from gaugecast.operators.joins import null_safe_join, key_hash
from gaugecast.operators.selection import Selection
from gaugecast.operators.summaries import QUARTILES, describe_columns
from gaugecast.session import EXACT_REPORTS, estimate_sort_partitions
from gaugecast.sources.dumps import OTHER_LABELS_JSON
from gaugecast.sources.files import Folder
from gaugecast.sources.tables import Table, save
from gaugecast.workspace import ScratchScope

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5
SAMPLE_PARTITIONS = ("metric", "day")

_STATISTICS_TEMPLATE = """struct(count({x}) AS count, avg({x}) AS mean, stddev({x}) AS std, min({x}) AS min,
                        percentile_approx({x}, array(0.25D, 0.5D, 0.75D), 500) AS quartiles, max({x}) AS max)"""

_NANOS_AS_LONG_KEY = "spark.sql.legacy.parquet.nanosAsLong"

# Expressions that convert a pandas-written ``date_col`` to a timestamp, keyed by the type Spark infers for it.
_PANDAS_TIMESTAMP_EXPRS = {
    "bigint": "timestamp_micros(date_col div 1000)",
    "timestamp_ntz": "timestamp(concat(string(date_col), 'Z'))",
    "timestamp": "date_col",
}


def build_selection_tags(
    selection: Selection, first_ms: int | None, last_ms: int | None
) -> dict:
    """Build the tags describing the series and time range an extract covers."""
    return {
        "metric": lit(selection.metric).cast("string"),
        "pod_prefix": selection.pod_prefix or selection.application.pod_prefix,
        "level": selection.level,
        "range_start": timestamp_millis(lit(first_ms).cast("long")),
        "range_end": timestamp_millis(lit(last_ms).cast("long")),
    }


def save_extract(
    rows: DataFrame, path: str, tags: Mapping, compression: str = "snappy"
) -> DataFrame:
    """Save the rows as Parquet with a constant ``tag_<name>`` column per tag, and return the saved table."""
    tag_cols = {f"tag_{name}": lit(value) for name, value in tags.items()} | {
        "tag_saved_at": current_timestamp()
    }
    return save(rows.withColumns(tag_cols), path, compression=compression)


def quarantine_malformed_chunks(chunks: DataFrame, path: str) -> int:
    """Write chunks whose timestamp and value arrays cannot be zipped to a quarantine table, and return their count."""
    n_malformed = Table(chunks.sparkSession, path).replace(
        filter_malformed_chunks(chunks)
    )
    log.info("%d damaged chunks were set aside in %s", n_malformed, path)
    return n_malformed


def write_summary_report(rows: DataFrame, path: str, **counts: int) -> dict:
    """Log a saved table's summary statistics and earliest rows, and write them to its ``_reports`` folder.

    The statistics cover the finite values of every double column and are computed in the same scan as the preview.
    Quartiles are approximate unless the session enables `EXACT_REPORTS`, which requires additional passes.
    """
    spark = rows.sparkSession
    double_cols = [name for name, dtype in rows.dtypes if dtype == "double"]
    column_stats = (
        f"{_STATISTICS_TEMPLATE.format(x=finite_or_null(name))} AS {name}"
        for name in double_cols
    )
    stats_sql = ", ".join(["count(*) AS n_rows", *column_stats])
    observed_df, observation = observe_metrics(
        rows, summary=f"to_json(struct({stats_sql}))"
    )
    preview_df = observed_df.orderBy("ts", *double_cols).limit(PREVIEW_ROWS)
    ((preview_json,),) = preview_df.selectExpr(
        "to_json(collect_list(struct(*)), map('timeZone', 'UTC'))"
    ).collect()
    summary = json.loads(observation.get["summary"])
    if double_cols and spark.conf.get(EXACT_REPORTS, "false").lower() == "true":
        with ScratchScope(spark):
            for name, *quartiles in (
                describe_columns(rows, double_cols)
                .select("column_name", *QUARTILES)
                .collect()
            ):
                summary[name]["quartiles"] = quartiles
    report = {**counts, "summary": summary, "first_rows": json.loads(preview_json)}
    report_json = json.dumps(report, indent=1)
    Folder(spark, f"{path}/_reports").publish_text(
        f"{datetime.now(UTC):%Y%m%d-%H%M%S-%f}.json", report_json
    )
    log.info("saved %s: %s", path, report_json)
    return report


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by `save_extract`, or plain Parquet with ``ts`` and ``value`` columns.

    Also supports extracts written by pandas, which have ``date_col``, ``values`` and a short name in ``container``.
    """
    table = Table(spark, path)
    if table.exists:
        return table.read()
    try:
        rows = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PARQUET_TYPE_ILLEGAL":
            raise
        rows = _read_with_nanoseconds(spark, path)
    if "date_col" not in rows.columns:
        return rows
    normalized = with_columns(
        rows,
        ts=_PANDAS_TIMESTAMP_EXPRS[dict(rows.dtypes)["date_col"]],
        value="double(`values`)",
    )
    return normalized.drop("date_col", "values").withColumnRenamed(
        "container", "short_name"
    )


def open_sample_table(spark: SparkSession, path: str) -> Table:
    """Open the long-term sample table, which stores `to_sample_rows` output partitioned by metric and day."""
    return Table(spark, path, SAMPLE_PARTITIONS, gather=False)


def to_sample_rows(
    chunks: DataFrame, lineage_cols: Sequence[str], gather: bool = True
) -> DataFrame:
    """Explode chunks into sample table rows, keeping the ``lineage_cols`` that identify their source.

    ``gather`` clusters the chunks by metric and day before exploding them, so labels are shuffled and sorted once
    per chunk instead of once per sample. Labels outside `WORKING_LABELS` are preserved as JSON. Spark cannot
    distinguish an empty partition value from null, so ``metric_label`` holds an exact copy of the metric.
    """
    columns = [
        *lineage_cols,
        *WORKING_LABELS,
        "metric AS metric_label",
        "timestamps",
        "sample_values",
    ]
    if "labels" in chunks.columns:
        columns.append(f"{OTHER_LABELS_JSON} AS other_labels")
    daily_chunks = split_by_day(chunks.selectExpr(*columns))
    if gather:
        daily_chunks = _repartition_by_sample_count(daily_chunks).sortWithinPartitions(
            *SAMPLE_PARTITIONS, "cgroup"
        )
    return unpack(daily_chunks).drop("ts")


def _repartition_by_sample_count(chunks: DataFrame) -> DataFrame:
    """Balance chunks across tasks by sample count, since the writer sorts exploded samples with all their labels.

    The driver collects one count per table partition, and the cumulative counts are split into equal ranges. Small
    partitions therefore share a task, while a large one spans several.
    """
    spark = chunks.sparkSession
    sizes = aggregate(
        chunks, SAMPLE_PARTITIONS, _size="sum(size(timestamps))"
    ).toArrow()
    n_samples = pc.sum(sizes["_size"], min_count=0).as_py()
    n_tasks = estimate_sort_partitions(spark, n_samples)
    if not n_tasks:
        return chunks.hint("rebalance", *SAMPLE_PARTITIONS)
    end_offsets = spark.createDataFrame(
        sizes.append_column("_end", pc.cumulative_sum(sizes["_size"])).combine_chunks()
    )
    offset_expr = (
        f"_end - 1 - pmod({key_hash(chunks.drop('sample_values').columns)}, _size)"
    )
    task_id = expr(f"int(({offset_expr}) * {n_tasks} div {n_samples})")
    return (
        null_safe_join(chunks, broadcast(end_offsets), SAMPLE_PARTITIONS)
        .repartitionById(n_tasks, task_id)
        .drop("_size", "_end")
    )


def _read_with_nanoseconds(spark: SparkSession, path: str) -> DataFrame:
    """Read pandas nanosecond timestamps as longs. Spark only supports them with this flag set at schema inference."""
    previous_setting = spark.conf.get(_NANOS_AS_LONG_KEY)
    spark.conf.set(_NANOS_AS_LONG_KEY, "true")
    try:
        return spark.read.parquet(path)
    finally:
        spark.conf.set(_NANOS_AS_LONG_KEY, previous_setting)
