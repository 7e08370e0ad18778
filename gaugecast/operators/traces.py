"""Build datasets for exploratory charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gaugecast.frames import aggregate, with_columns, with_expensive_column
from gaugecast.functions.aggregates import value_if
from gaugecast.functions.times import millis_to_timestamp
from gaugecast.functions.values import is_finite
from gaugecast.operators.chunks import IS_VALID_CHUNK, split_by_day, unpack
from gaugecast.operators.ordering import (
    apply_to_part,
    collect_sorted,
    collect_sorted_parts,
    split_by_skew,
    union_parts,
)
from gaugecast.session import rows_per_task

_POINT = ("ts", "value")
_ARRAYS = ("items.ts AS times", "items.value AS sample_values")


def daily_traces(chunks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one chart trace per group and day: parallel arrays of ``times`` and finite ``sample_values`` in time order.

    Splitting by day keeps trace size independent of history length. Invalid samples are dropped and chunks are shuffled
    while still packed. Skewed traces use a distributed sort; for traces too large for one row, see `trace_parts`.
    """
    trace_keys = [*keys, "day"]

    def sort_distributed(day_chunks: DataFrame) -> DataFrame:
        return collect_sorted(_unpack_finite_points(day_chunks), trace_keys, _POINT)

    small_traces, skewed_chunks = _split_traces_by_skew(chunks, keys)
    traces = union_parts(small_traces, apply_to_part(skewed_chunks, sort_distributed))
    count_exprs = (
        "bigint(size(items)) AS n",
        "bigint(size(array_distinct(items.ts))) AS n_seconds",
    )
    return traces.selectExpr(*trace_keys, *count_exprs, *_ARRAYS)


def trace_parts(chunks: DataFrame, keys: Sequence[str], part_size: int) -> DataFrame:
    """Return the arrays of `daily_traces`, split into numbered parts of at most ``part_size`` points.

    Only skewed traces are exploded to one row per point. The others are shuffled packed, then sorted and sliced.
    """
    trace_keys = [*keys, "day"]

    def slice_traces(traces: DataFrame) -> DataFrame:
        part_indices = f"sequence(0L, (size(items) - 1) div {part_size})"
        part = f"struct(part, slice(items, int(part * {part_size} + 1), int(least({part_size}, size(items)))))"
        return traces.selectExpr(
            *trace_keys,
            f"inline(transform({part_indices}, part -> {part})) AS (part, items)",
        )

    def sort_distributed(day_chunks: DataFrame) -> DataFrame:
        return collect_sorted_parts(
            _unpack_finite_points(day_chunks), trace_keys, _POINT, part_size
        )

    small_traces, skewed_chunks = _split_traces_by_skew(chunks, keys)
    parts = union_parts(
        apply_to_part(small_traces, slice_traces),
        apply_to_part(skewed_chunks, sort_distributed),
    )
    return parts.selectExpr(*trace_keys, "part", *_ARRAYS)


def reporting_pods(chunks: DataFrame) -> DataFrame:
    """Summarize each pod's devices, chunk and sample counts and reporting time range without unpacking the chunks."""
    return aggregate(
        with_columns(chunks, paired_ms=value_if(IS_VALID_CHUNK, "timestamps")),
        ["pod"],
        n_chunks="count(*)",
        devices="sort_array(collect_set(device))",
        n_samples="coalesce(sum(array_size(array_compact(paired_ms))), 0)",
        first_ts=millis_to_timestamp("min(array_min(paired_ms))"),
        last_ts=millis_to_timestamp("max(array_max(paired_ms))"),
    )


def _split_traces_by_skew(
    chunks: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame | None, DataFrame | None]:
    """Return the sorted ``items`` of traces that fit in one task, and the packed daily chunks of the skewed ones."""
    trace_keys = [*keys, "day"]

    def sort_in_single_task(day_chunks: DataFrame) -> DataFrame:
        is_valid = (
            f"point.timestamps IS NOT NULL AND {is_finite('point.sample_values')}"
        )
        valid_points = (
            f"filter(arrays_zip(timestamps, sample_values), point -> {is_valid})"
        )
        filtered = with_expensive_column(day_chunks, "kept", valid_points)
        collect_expr = (
            "collect_list(struct(kept.timestamps AS ms, kept.sample_values AS value))"
        )
        daily = aggregate(
            filtered.where("size(kept) > 0"), trace_keys, pieces=collect_expr
        )
        point = f"struct({millis_to_timestamp('ms')} AS ts, value AS value)"
        points = f"zip_with(flatten(pieces.ms), flatten(pieces.value), (ms, value) -> {point})"
        return with_expensive_column(daily, "items", f"sort_array({points})").drop(
            "pieces"
        )

    limit = rows_per_task(chunks.sparkSession)
    non_skewed, skewed = split_by_skew(
        _daily_chunks(chunks, keys), trace_keys, limit, weight="size(timestamps)"
    )
    return apply_to_part(non_skewed, sort_in_single_task), skewed


def _daily_chunks(chunks: DataFrame, keys: Sequence[str]) -> DataFrame:
    return split_by_day(chunks.select(*keys, "timestamps", "sample_values"))


def _unpack_finite_points(chunks: DataFrame) -> DataFrame:
    return unpack(chunks).where(is_finite("value")).drop("ts_ms")
