"""Tests that rows per task stay bounded as the table grows. All test data is synthetic."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from gaugecast import metrics
from gaugecast.frames import with_columns
from gaugecast.operators import diagnostics, traces, usage
from gaugecast.session import ROWS_PER_SORT, ROWS_PER_TASK
from gaugecast.sources.extracts import to_sample_rows, open_sample_table
from tests.support import assert_same_rows, make_df, physical_plan, settings

MAX_SORT_ROWS = 1000


@pytest.fixture(autouse=True)
def small_sorts(spark):
    with settings(spark, {ROWS_PER_SORT: MAX_SORT_ROWS}):
        yield


def test_samples_per_write_task_are_bounded(spark, tmp_path):
    labels = [f"'a' AS {name}" for name in metrics.WORKING_LABELS if name != "metric"]
    arrays = (
        "sequence(20 * id, 20 * id + 19) AS timestamps",
        "array_repeat(1D, 20) AS sample_values",
    )
    chunks_df = spark.range(1200).selectExpr(
        "id", "IF(id < 1100, 'large', NULL) AS metric", *labels, *arrays
    )
    table = open_sample_table(spark, tmp_path)
    table.replace(to_sample_rows(chunks_df, ["id"]))
    rows_per_task = Counter()
    for file in tmp_path.rglob("part-*.parquet"):
        rows_per_task[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    assert max(rows_per_task.values()) < 2 * MAX_SORT_ROWS
    expected = [
        (ms // 20, "large" if ms < 22_000 else None, ms) for ms in range(24_000)
    ]
    assert_same_rows(table.read().select("id", "metric", "ts_ms"), expected)


def make_counters(spark, n_series: int, length: int = 20):
    """Build counter series that increase by 1 every ten seconds, with the sixth sample missing."""
    tick = f"(id div {n_series} + int(id div {n_series} >= 5))"
    # Avoid plain literals: unlike real label columns, Spark would constant-fold them out of the keys.
    label_values = {"pod": "pod", "name": "name", "metric": metrics.CPU_USER}
    label_exprs = (
        f"IF(id >= 0, '{value}', NULL) AS {label}"
        for label, value in label_values.items()
    )
    sample_exprs = f"timestamp_seconds(10 * {tick}) AS ts", f"double({tick}) AS value"
    return spark.range(n_series * length).selectExpr(
        f"id % {n_series} AS series_id", *label_exprs, *sample_exprs
    )


def max_partition_load(df, weight_expr: str) -> int:
    loads_df = (
        df.selectExpr("spark_partition_id() AS task", f"{weight_expr} AS weight")
        .groupBy("task")
        .sum("weight")
    )
    return max(load for _, load in loads_df.collect())


def test_profiling_parallelism_scales_with_series_count(spark):
    profiles_df = diagnostics.profile_series(make_counters(spark, 1200), ["series_id"])
    assert max_partition_load(profiles_df, "n_rows") < 2 * MAX_SORT_ROWS
    assert_same_rows(
        profiles_df.select("series_id", "n_times", "median_step"),
        [(k, 20, 10.0) for k in range(1200)],
    )


def test_series_over_sort_limit_is_split_even_without_skew(spark):
    with settings(spark, {ROWS_PER_TASK: 800}):
        profiles_df = diagnostics.profile_series(
            make_counters(spark, 20, 1200), ["series_id"]
        )
    assert sum("/sorted-" in path for path in profiles_df.inputFiles()) == 24
    assert_same_rows(
        profiles_df.select("series_id", "n_times", "median_step"),
        [(k, 1200, 10.0) for k in range(20)],
    )


def test_counter_sort_parallelism_scales_with_series_count(spark):
    samples_df = make_counters(spark, 1200)
    assert (
        max_partition_load(
            usage.counter_increases(samples_df, ["series_id", "pod", "name", "metric"]),
            "1",
        )
        < 2 * MAX_SORT_ROWS
    )
    assert_same_rows(
        usage.daily_cpu_modes(samples_df).select("user_seconds", "system_seconds"),
        [(24_000.0, None)],
    )


def test_counter_sort_parallelism_scales_with_label_length(spark):
    samples_df = with_columns(make_counters(spark, 400), name="repeat(name, 100)")
    assert (
        max_partition_load(
            usage.counter_increases(samples_df, ["series_id", "pod", "name", "metric"]),
            "1",
        )
        < MAX_SORT_ROWS / 2
    )
    assert_same_rows(
        usage.daily_cpu_modes(samples_df).select("user_seconds", "system_seconds"),
        [(8000.0, None)],
    )


def test_gap_detection_parallelism_scales_with_series_count(spark):
    gaps_df = diagnostics.find_gaps(make_counters(spark, 1200), ["series_id"])
    assert max_partition_load(gaps_df, "20") < 2 * MAX_SORT_ROWS
    assert_same_rows(
        gaps_df.select("series_id", "gap_seconds", "usual_step"),
        [(k, 20.0, 10.0) for k in range(1200)],
    )


def test_gap_detection_ignores_duplicate_timestamps_without_hash_aggregate(spark):
    samples_df = make_counters(spark, 3)
    gaps_df = diagnostics.find_gaps(
        samples_df.union(samples_df).union(samples_df), ["series_id"]
    )
    assert "HashAggregate" not in physical_plan(gaps_df)
    assert_same_rows(
        gaps_df.select("series_id", "gap_seconds", "usual_step"),
        [(k, 20.0, 10.0) for k in range(3)],
    )


def test_long_series_are_split_across_tasks(spark):
    samples_df = make_counters(spark, 2, 12_000)
    with settings(spark, {ROWS_PER_TASK: 200}):
        intervals_df = diagnostics.find_gaps(samples_df, ["series_id"], tolerance=0.5)
        increases_df = usage.counter_increases(
            samples_df.union(samples_df), ["series_id"]
        )
    assert max_partition_load(intervals_df, "1") < 2 * MAX_SORT_ROWS
    assert max_partition_load(increases_df, "1") < 2 * MAX_SORT_ROWS
    assert_same_rows(
        intervals_df.groupBy("gap_seconds", "usual_step").count(),
        [(10.0, 10.0, 23_996), (20.0, 10.0, 2)],
    )
    assert_same_rows(increases_df.groupBy("gain").count(), [(1.0, 23_996), (2.0, 2)])


def test_trace_parts_uses_window_only_for_oversized_traces(spark):
    sizes = {None: 7, "short": 3}
    rows = [
        (key, [1000 * k, None, 0], [float(k), 1.0, None])
        for key, n in sizes.items()
        for k in reversed(range(n))
    ]
    chunks_df = make_df(
        spark,
        rows,
        "cgroup string, timestamps array<long>, sample_values array<double>",
    )
    expected = [
        (None, 0, [0.0, 1.0, 2.0]),
        (None, 1, [3.0, 4.0, 5.0]),
        (None, 2, [6.0]),
        ("short", 0, [0.0, 1.0, 2.0]),
    ]
    for limit, has_oversized_trace in ((100, False), (10, True)):
        with settings(spark, {ROWS_PER_TASK: limit}):
            parts_df = traces.trace_parts(chunks_df, ["cgroup"], 3)
        assert ("Window" in physical_plan(parts_df)) == has_oversized_trace
        assert_same_rows(parts_df.select("cgroup", "part", "sample_values"), expected)
