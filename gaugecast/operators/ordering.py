"""Skew-aware sorting and window operations for series of any length.

A window partitioned by series processes each series in one task. That is the best plan for most series, but fails when
one holds a large share of the table, so series sizes are profiled first. Short series use a single shuffle and regular
window functions. Long (skewed) series are numbered by a distributed sort and then processed in overlapping segments,
identified by ``_stretch``. Both paths produce the same rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last

from gaugecast.frames import aggregate, window, with_columns
from gaugecast.functions.aggregates import collect_ordered
from gaugecast.operators.joins import (
    MAX_HEAVY_KEYS,
    find_skewed_keys,
    profile_key_skew,
    key_hash,
    lookup_join,
)
from gaugecast.session import (
    max_rows_per_sort_task,
    rows_per_task,
    shuffle_partitions,
    estimate_sort_partitions,
)
from gaugecast.workspace import stage

Step = Callable[[DataFrame], DataFrame]

_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

# SQL that merges a segment's running aggregate with the aggregate of all preceding segments. Either may be null.
_CARRY = {
    "sum": "coalesce(_earlier + _local, _earlier, _local)",
    "min": "least(_earlier, _local)",
    "max": "greatest(_earlier, _local)",
}

# Approximate memory footprint of a sample without labels in a sort or aggregation.
_SAMPLE_BYTES = 64

# The lower 33 bits of this ID are the row index within the partition.
_ROW_IN_PARTITION = f"monotonically_increasing_id() % {1 << 33}"


@dataclass(frozen=True)
class Series:
    """Rows annotated with their zero-based position ``pos`` and series length ``n``. See `order_series`."""

    keys: tuple[str, ...]
    short: DataFrame | None
    long: DataFrame | None
    short_window: str
    stretch_rows: int
    long_tasks: int | None = None

    @property
    def rows(self) -> DataFrame:
        return union_parts(self.short, self.long)

    def where(self, condition: str) -> "Series":
        """Filter whole series. Later steps need complete series, so the condition should be constant within each."""
        return self._apply(lambda rows: rows.where(condition))

    def with_columns(self, **columns: str) -> "Series":
        """Add columns. Key and sort columns must not be modified."""
        return self._apply(lambda rows: with_columns(rows, **columns))

    def with_lags(self, **lags: tuple[str, int]) -> "Series":
        """Add a k-row lag for each ``name=(column, k)``, or a lead if k is negative. Null outside the series."""

        def add_lags(rows: DataFrame, window_spec: str) -> DataFrame:
            columns = {
                name: f"lag({column}, {k}) OVER ({window_spec})"
                for name, (column, k) in lags.items()
            }
            return with_columns(rows, **columns)

        def add_lags_by_segment(rows: DataFrame) -> DataFrame:
            offsets = [0, *(k for _, k in lags.values())]
            segments = split_with_overlap(
                rows, self.stretch_rows, back=max(offsets), ahead=-min(offsets)
            )
            is_original_row = f"_stretch = pos div {self.stretch_rows}"
            return (
                add_lags(self._by_stretch(segments), self._stretch_window)
                .where(is_original_row)
                .drop("_stretch")
            )

        return self._apply(
            lambda rows: add_lags(rows, self.short_window), add_lags_by_segment
        )

    def with_totals(self, **aggregates: str) -> "Series":
        """Add whole-series aggregates to every row. Each expression must be a single aggregate call."""

        def add_window_totals(rows: DataFrame) -> DataFrame:
            over_clause = f"OVER ({self.short_window} {_UNBOUNDED_FRAME})"
            return with_columns(
                rows,
                **{name: f"{expr} {over_clause}" for name, expr in aggregates.items()},
            )

        def join_totals(rows: DataFrame) -> DataFrame:
            return lookup_join(
                rows, aggregate(rows, self.keys, **aggregates), self.keys
            )

        return self._apply(add_window_totals, join_totals)

    def with_running(self, name: str, agg_func: str, value: str) -> "Series":
        """Add the cumulative ``sum``, ``min`` or ``max`` of a value within each series."""

        def running_expr(window_spec: str) -> str:
            return f"{agg_func}({value}) OVER ({window_spec} {_CUMULATIVE_FRAME})"

        def add_by_segment(rows: DataFrame) -> DataFrame:
            segment_keys = [*self.keys, "_stretch"]
            rows = with_columns(rows, _stretch=f"pos div {self.stretch_rows}")
            totals = aggregate(rows, segment_keys, _total=f"{agg_func}({value})")
            prefix_agg = f"{agg_func}(_total) OVER ({window(self.keys)} ORDER BY _stretch {_PRECEDING_FRAME}) AS _earlier"
            segment_running = with_columns(
                self._by_stretch(rows), _local=running_expr(self._stretch_window)
            )
            joined = lookup_join(
                segment_running,
                totals.selectExpr(*segment_keys, prefix_agg),
                segment_keys,
            )
            return with_columns(joined, **{name: _CARRY[agg_func]}).drop(
                "_stretch", "_earlier", "_local"
            )

        return self._apply(
            lambda rows: with_columns(rows, **{name: running_expr(self.short_window)}),
            add_by_segment,
        )

    @property
    def _stretch_window(self) -> str:
        return f"{window([*self.keys, '_stretch'])} ORDER BY pos"

    def _by_stretch(self, rows: DataFrame) -> DataFrame:
        return (
            rows.repartition(self.long_tasks, *self.keys, "_stretch")
            if self.long_tasks
            else rows
        )

    def _apply(self, short_step: Step, long_step: Step | None = None) -> "Series":
        short = apply_to_part(self.short, short_step)
        long = apply_to_part(self.long, long_step or short_step)
        return replace(self, short=short, long=long)


def order_series(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    reduce: Step | None = None,
) -> Series:
    """Number the rows of each series by the ``order_by`` columns, ascending with nulls last.

    Without keys, all rows form one series. The optional ``reduce`` step first merges rows of a series that share a sort
    key, such as duplicate timestamps; for short series this needs no extra shuffle.

    The task count scales with the row count and the key size, since every row includes its keys. Windows spill to
    disk, so a series is treated as long only if it would also add more than 50% to the average task's load.
    """
    spark = rows.sparkSession
    limit = rows_per_task(spark)
    short = None
    long = rows
    short_load = 0
    long_load = 0
    if keys:
        key_counts, n_rows, key_bytes = profile_key_skew(rows, keys, limit)
        weight = 1 + key_bytes / _SAMPLE_BYTES
        avg_task_rows = min(
            n_rows / shuffle_partitions(spark), max_rows_per_sort_task(spark) / weight
        )
        skewed_keys = {
            hash_value: n
            for hash_value, n in key_counts.items()
            if n > avg_task_rows / 2
        }
        short, long = _split_by_key_hashes(rows, keys, skewed_keys)
        n_long = n_rows if short is None else sum(skewed_keys.values())
        short_load = round(weight * (n_rows - n_long))
        long_load = round(weight * n_long)
    long_tasks = estimate_sort_partitions(spark, long_load)
    if n_tasks := estimate_sort_partitions(spark, short_load):
        short = short.repartition(n_tasks, *keys)
    elif reduce:
        short = apply_to_part(short, lambda part: part.repartition(*keys))
    if reduce:
        short = apply_to_part(short, reduce)
        long = apply_to_part(
            long, lambda part: _reduce_ties(part, keys, order_by, reduce, long_tasks)
        )

    spec = f"{window(keys)} ORDER BY {', '.join(f'{column} NULLS LAST' for column in order_by)}"
    window_exprs = {
        "pos": f"row_number() OVER ({spec}) - 1L",
        "n": f"count(*) OVER ({spec} {_UNBOUNDED_FRAME})",
    }
    return Series(
        keys=tuple(keys),
        short=apply_to_part(short, lambda part: with_columns(part, **window_exprs)),
        long=apply_to_part(
            long, lambda part: with_row_numbers(part, keys, order_by, long_tasks)
        ),
        short_window=spec,
        stretch_rows=max(1, limit // 8),
        long_tasks=long_tasks,
    )


def split_by_skew(
    rows: DataFrame,
    keys: Sequence[str],
    limit: int,
    share: float = 0,
    weight: str = "1",
) -> tuple[DataFrame | None, DataFrame | None]:
    """Split rows into non-skewed and potentially skewed series using `find_skewed_keys`. An empty side is None."""
    return (
        _split_by_key_hashes(
            rows, keys, find_skewed_keys(rows, keys, limit, share, weight)
        )
        if keys
        else (None, rows)
    )


def _split_by_key_hashes(
    rows: DataFrame, keys: Sequence[str], skewed_keys: dict[int, int]
) -> tuple[DataFrame | None, DataFrame | None]:
    if len(skewed_keys) >= MAX_HEAVY_KEYS:
        return None, rows
    if not skewed_keys:
        return rows, None
    is_skewed = f"{key_hash(keys)} IN ({', '.join(f'{hash_value}L' for hash_value in skewed_keys)})"
    return rows.where(f"NOT {is_skewed}"), rows.where(is_skewed)


def with_row_numbers(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n_tasks: int | None = None,
) -> DataFrame:
    """Add ``pos`` and ``n`` without shuffling a whole series into one task.

    Rows are range-partitioned, then sorted and numbered within each partition. The result is materialized because Spark
    picks range boundaries by sampling. The row counts, one per shuffle partition, then give each row's global position.
    """
    sort_cols = _sort_order(keys, order_by)
    sorted_rows = (
        _range_partition(rows, sort_cols, n_tasks)
        .sortWithinPartitions(*sort_cols)
        .drop("_source")
    )
    numbered = stage(with_columns(sorted_rows, _row=_ROW_IN_PARTITION), "sorted")

    sizes = dict(numbered.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=0,
    )
    global_pos = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range] + _row"
    )
    indexed = with_columns(numbered, pos=global_pos).drop("_range", "_row")
    if not keys:
        return with_columns(indexed, n=f"{sum(sizes.values())}L")
    series_stats = aggregate(indexed, keys, _first="min(pos)", n="count(*)")
    return with_columns(
        lookup_join(indexed, series_stats, keys), pos="pos - _first"
    ).drop("_first")


def collect_sorted(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Collect the ``order_by`` columns, which must be non-null, into a sorted ``items`` array per skewed group.

    Ranges of a group are sorted in parallel, so the task that holds the final array only concatenates them.
    """
    items_expr = f"sort_array(collect_list(struct({', '.join(order_by)})))"
    ranges = aggregate(
        _range_partition(rows, _sort_order(keys, order_by)),
        [*keys, "_range"],
        items=items_expr,
    )
    return aggregate(
        ranges, keys, items=f"flatten({collect_ordered('_range', 'items')})"
    )


def collect_sorted_parts(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], part_size: int
) -> DataFrame:
    """Like `collect_sorted`, for groups of any size: one row per zero-based ``part`` of up to ``part_size`` items."""
    numbered = order_series(rows.select(*keys, *order_by), keys, order_by).rows
    items_expr = f"sort_array(collect_list(struct({', '.join(order_by)})))"
    return aggregate(
        numbered, [*keys, f"pos div {part_size} AS part"], items=items_expr
    )


def split_with_overlap(
    rows: DataFrame, size: int, back: int, ahead: int = 0
) -> DataFrame:
    """Split numbered rows into segments (``_stretch``), padded with ``back`` preceding and ``ahead`` following rows."""
    first_segment = f"greatest(pos - {ahead}, 0) div {size}"
    last_segment = f"least(pos + {back}, n - 1) div {size}"
    return with_columns(
        rows, _stretch=f"explode(sequence({first_segment}, {last_segment}))"
    )


def apply_to_part(part: DataFrame | None, step: Step) -> DataFrame | None:
    return None if part is None else step(part)


def union_parts(short: DataFrame | None, long: DataFrame | None) -> DataFrame:
    if short is None or long is None:
        return long if short is None else short
    return short.unionByName(long)


def _reduce_ties(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    reduce: Step,
    n_tasks: int | None,
) -> DataFrame:
    """Merge rows with equal sort keys across ``n_tasks`` tasks.

    Rows with a null sort key may make up most of a series, so they skip the repartition to avoid skew.
    """
    if not n_tasks or not set(order_by) <= set(rows.columns):
        return reduce(rows)
    has_sort_key = " AND ".join(f"{column} IS NOT NULL" for column in order_by)
    repartitioned = rows.where(has_sort_key).repartition(n_tasks, *keys, *order_by)
    return reduce(repartitioned).unionByName(
        reduce(rows.where(f"NOT ({has_sort_key})"))
    )


def _sort_order(keys: Sequence[str], order_by: Sequence[str]) -> list[Column]:
    """Build the sort columns. The source partition ID breaks ties, so even duplicate rows are spread across ranges."""
    return [asc_nulls_last(column) for column in (*keys, *order_by, "_source")]


def _range_partition(
    rows: DataFrame, sort_cols: Sequence[Column], n_tasks: int | None = None
) -> DataFrame:
    tagged = with_columns(rows, _source="spark_partition_id()")
    repartitioned = (
        tagged.repartitionByRange(n_tasks, *sort_cols)
        if n_tasks
        else tagged.repartitionByRange(*sort_cols)
    )
    return with_columns(repartitioned, _range="spark_partition_id()")
