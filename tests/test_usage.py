"""Tests for usage reports and array aggregation of oversized groups, using hand-computed expected results."""

from datetime import date

from gaugecast.metrics import (
    CPU_SYSTEM,
    CPU_USAGE,
    CPU_USER,
    MEMORY,
    THREAD_LIMIT,
    THREADS,
)
from gaugecast.operators import duplicates, traces, usage
from tests.support import assert_same_rows, at, make_df, naive_utc_at, settings

HOUR = 3600
MIB = 1048576
MONDAY = date(2024, 3, 4)
APP = ("app", "image", "name")
SANDBOX = (None, "pause", "sandbox")
TOTAL = (None, None, None)


def samples(spark, *series: tuple):
    """Build a samples DataFrame from one (metric, pod, container labels, [(second, value), ...]) tuple per series."""
    rows = [
        (series_id, metric, "core", pod, *labels, at(second), float(value))
        for series_id, (metric, pod, labels, points) in enumerate(series)
        for second, value in points
    ]
    labels = ", ".join(
        f"{label} string"
        for label in ("metric", "namespace", "pod", "container", "image", "name")
    )
    return make_df(spark, rows, f"series_id long, {labels}, ts timestamp, value double")


def test_hourly_cpu_handles_counter_resets_and_excludes_pod_total(spark):
    counter = [(0, 10), (60, 14), (60, 13), (120, 3), (HOUR, 8)]
    df = samples(
        spark, *((CPU_USAGE, "a", labels, counter) for labels in (APP, APP, TOTAL))
    )
    expected = [
        ("core", "a", naive_utc_at(0), 2 * (4.0 + 3), 4, 2, 2),
        ("core", "a", naive_utc_at(HOUR), 2 * 5.0, 2, 0, 2),
    ]
    assert_same_rows(usage.hourly_cpu(df), expected)


def test_system_cpu_share_is_relative_to_user_plus_system_time(spark):
    deltas = {CPU_USER: 6, CPU_SYSTEM: 2, CPU_USAGE: 9}
    df = samples(
        spark,
        *(
            (metric, "a", APP, [(0, 100), (60, 100 + delta)])
            for metric, delta in deltas.items()
        ),
    )
    assert_same_rows(
        usage.daily_cpu_modes(df), [("a", "name", MONDAY, 6.0, 2.0, 9.0, 0.25)]
    )


def test_memory_reconciliation_uses_per_series_mean(spark):
    usage_mib = [(APP, (10, 30)), (APP, (50,)), (SANDBOX, (10,)), (TOTAL, (90, 110))]
    df = samples(
        spark,
        *(
            (MEMORY, "a", labels, enumerate(mib * MIB for mib in values))
            for labels, values in usage_mib
        ),
    )
    assert_same_rows(
        usage.reconcile_memory(df),
        [("core", "a", naive_utc_at(0), 70.0, 10.0, 100.0, 0.8)],
    )


def test_thread_saturation_uses_limit_as_of_sample_time(spark):
    counts = [(0, 5), (10, 5), (20, 8), (30, 8)]
    limits = [(10, 10), (25, 0)]
    df = samples(spark, (THREADS, "a", APP, counts), (THREAD_LIMIT, "a", APP, limits))
    expected = [(5.0, None, None), (5.0, 10.0, 0.5), (8.0, 10.0, 0.8), (8.0, 0.0, None)]
    expected = [
        ("a", "name", naive_utc_at(10 * k), *row) for k, row in enumerate(expected)
    ]
    assert_same_rows(usage.thread_saturation(df), expected)


def test_top_memory_pods_reports_earliest_peak_and_breaks_ties_by_name(spark):
    points_by_pod = {
        "b": [(0, 3 * MIB)],
        "a": [(0, MIB), (9, 3 * MIB), (5, 3 * MIB)],
        "c": [(0, 2 * MIB)],
    }
    totals = ((MEMORY, pod, TOTAL, points) for pod, points in points_by_pod.items())
    df = samples(spark, *totals, (MEMORY, "c", APP, [(0, 99 * MIB)]))
    expected = [
        ("core", MONDAY, 1, "a", 3.0, naive_utc_at(5)),
        ("core", MONDAY, 2, "b", 3.0, naive_utc_at(0)),
    ]
    assert_same_rows(usage.top_memory_pods(df, 2), expected)


def test_weekly_memory_profile_is_normalized_per_series(spark):
    df = samples(
        spark,
        (MEMORY, "a", APP, [(0, 1), (25 * HOUR, 3)]),
        (MEMORY, "b", APP, [(7 * 24 * HOUR, 500)]),
    )
    assert_same_rows(
        usage.weekly_memory_profile(df),
        [("app", 1, 0, 2, 2, 0.75, 1.0), ("app", 2, 1, 1, 1, 1.5, 1.5)],
    )


def test_oversized_groups_are_sorted_across_tasks_or_split_into_parts(cramped):
    values_expr = "array(double(499 - id), double('nan')) AS sample_values"
    timestamps_expr = "array(1709510400000L, 1709510401000L) AS timestamps"
    chunks_df = cramped.range(500).selectExpr(
        "string(NULL) AS pod", timestamps_expr, values_expr
    )
    sorted_values = [float(k) for k in range(500)]
    timestamps = [naive_utc_at(0)] * 500
    with settings(cramped, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        expected_by_second = [
            (None, naive_utc_at(0), 500, sorted_values),
            (None, naive_utc_at(1), 500, []),
        ]
        assert_same_rows(
            duplicates.values_by_second(chunks_df, ["pod"]), expected_by_second
        )
        assert_same_rows(
            traces.daily_traces(chunks_df, ["pod"]),
            [(None, MONDAY, 500, 1, timestamps, sorted_values)],
        )
    parts = [slice(0, 200), slice(200, 400), slice(400, 500)]
    expected = [
        (None, naive_utc_at(0), index, sorted_values[part])
        for index, part in enumerate(parts)
    ]
    assert_same_rows(duplicates.value_parts(chunks_df, ["pod"], 200), expected)
    expected = [
        (None, MONDAY, index, timestamps[part], sorted_values[part])
        for index, part in enumerate(parts)
    ]
    assert_same_rows(traces.trace_parts(chunks_df, ["pod"], 200), expected)
