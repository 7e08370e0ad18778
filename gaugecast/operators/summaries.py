"""Exact and approximate summary statistics for finite ``value`` columns."""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from gaugecast.frames import aggregate, first_rows, window, with_columns
from gaugecast.functions.aggregates import collect_ordered, value_if
from gaugecast.functions.times import utc_day
from gaugecast.functions.values import INFINITY, is_finite, nan_to_null
from gaugecast.operators.joins import Lookup, null_safe_join
from gaugecast.operators.ordering import order_series
from gaugecast.workspace import stage

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# The quantile sketch has a relative rank error of at most 1 / accuracy.
_SKETCH_ACCURACY = 2000
# HyperLogLog distinct counts use 2 ** 14 registers, for a standard error of 0.8%.
_REGISTER_BITS = 14
# Up to this rank, floating-point sums of 2 ** -rank over all registers are exact and therefore order-independent.
_MAX_RANK = 52 - _REGISTER_BITS
# KLL sketches of this size have a rank error of about 0.2%.
_MERGEABLE_SKETCH_SIZE = 1600

_MOMENTS = {
    "n": "count(*)",
    "mean": "avg(value)",
    "std": "stddev_samp(value)",
    "min_value": "min(value)",
    "max_value": "max(value)",
}


def describe(
    samples: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact, linearly interpolated quantiles per group.

    Spark's ``percentile`` holds all values of a group in one task. To avoid that, a first pass uses a sketch to bound
    each quantile within an interval. A second pass counts each distinct value inside the intervals and bins the values
    outside them, so only a small fraction of the data is shuffled and ranked.
    """
    margin = 3 / _SKETCH_ACCURACY
    edges = [
        min(max(q + sign * margin, 0.0), 1.0)
        for q in sorted(quantiles.values())
        for sign in (-1, 1)
    ]
    group_stats = Lookup(
        aggregate(samples, keys, **_MOMENTS, edges=_sketch_quantiles(edges)), keys
    )
    bins = _count_by_bin(
        group_stats.join(samples.select(*keys, "value")), keys, len(quantiles)
    )
    ranked = (
        order_series(stage(bins, "cells"), keys, ["cell", "bulk"])
        .with_running("through", "sum", "size")
        .rows
    )
    exact_quantiles = aggregate(
        ranked,
        keys,
        **{name: _interpolated_quantile(q) for name, q in quantiles.items()},
    )
    return group_stats.join(exact_quantiles).select(
        *keys, "n", "mean", "std", "min_value", *quantiles, "max_value"
    )


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Run `describe` on the finite values of each column, returning one row per ``column_name``."""
    unpivoted = _unpivot_columns(stage(df.select(*columns), "columns"), [], columns)
    return describe(unpivoted.where(is_finite("value")), ["column_name"])


def column_reports(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order_by: Sequence[str],
    n_preview: int,
) -> DataFrame:
    """Profile each column per group: null and infinite counts, `describe` of the finite values, and a preview.

    NaN counts as null, and columns that are entirely null within a group are omitted. ``first_values`` holds the values
    of the group's first ``n_preview`` rows, sorted by ``order_by`` and then by ``columns``.
    """
    df = with_columns(df, **{name: nan_to_null(name) for name in columns})
    group_keys = [*keys, "column_name"]
    unpivoted = _unpivot_columns(df, keys, columns)
    counts = aggregate(
        unpivoted,
        group_keys,
        n_null="count(*) - count(value)",
        n_infinite=f"count_if(NOT {is_finite('value')})",
        is_filled="count(value) > 0",
    )
    head = first_rows(
        df,
        keys,
        ", ".join(f"{name} NULLS LAST" for name in (*order_by, *columns)),
        n_preview,
    )
    previews = aggregate(
        _unpivot_columns(head, [*keys, "place"], columns),
        group_keys,
        first_values=collect_ordered("place", "value"),
    )
    stats = null_safe_join(
        counts,
        describe(unpivoted.where(is_finite("value")), group_keys),
        group_keys,
        "left",
    )
    return null_safe_join(
        stats.where("is_filled").drop("is_filled").fillna(0, ["n"]),
        previews,
        group_keys,
    )


def describe_approx(
    samples: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Approximate `describe` in a single pass, with a quantile rank error of at most 0.05%."""
    group_stats = aggregate(
        samples, keys, **_MOMENTS, estimates=_sketch_quantiles(quantiles.values())
    )
    return group_stats.selectExpr(
        *keys,
        *_MOMENTS,
        *(f"estimates[{i}] AS {name}" for i, name in enumerate(quantiles)),
    )


def trailing_quantiles(
    samples: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float], days: int
) -> DataFrame:
    """Compute count, max and approximate quantiles over the trailing ``days`` days, per group and day with samples.

    Samples are pre-aggregated into daily sketches, so only the sketches are replicated across overlapping windows.
    """
    daily = aggregate(
        samples,
        [*keys, f"{utc_day('ts')} AS own_day"],
        n="count(*)",
        max_value="max(value)",
        sketch=f"kll_sketch_agg_double(value, {_MERGEABLE_SKETCH_SIZE})",
    )
    windows = aggregate(
        daily.selectExpr("*", f"explode(sequence(0, {days - 1})) AS age"),
        [*keys, "date_add(own_day, age) AS day"],
        youngest="min(age)",
        n="sum(n)",
        max_value="max(max_value)",
        sketch=f"kll_merge_agg_double(sketch, {_MERGEABLE_SKETCH_SIZE})",
    )
    estimates = (
        f"kll_sketch_get_quantile_double(sketch, {q}D) AS {name}"
        for name, q in quantiles.items()
    )
    return windows.where("youngest = 0").selectExpr(
        *keys, "day", "n", "max_value", *estimates
    )


def daily_cardinality(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows and estimate distinct series, distinct pods and cumulative distinct series per group and day.

    The HyperLogLog estimates use only per-register minima and maxima, so they are deterministic for a given set of
    values. Estimates from Spark's built-in sketches are not: they vary with merge order.
    """
    hash_expr = f"stack(2, true, xxhash64(series_id), false, {value_if('pod IS NOT NULL', 'xxhash64(pod)')})"
    hashed = samples.selectExpr(
        *keys, f"{utc_day('ts')} AS day", f"{hash_expr} AS (is_series, hash)"
    )
    rank_capped_hash = f"(hash | {1 << _MAX_RANK - 1})"
    registers = aggregate(
        hashed.where("hash IS NOT NULL"),
        [*keys, "day", "is_series", f"hash >>> {64 - _REGISTER_BITS} AS register"],
        n_rows="count(*)",
        weight=f"0.5D / max({rank_capped_hash} & -{rank_capped_hash})",
        lo="min(hash)",
        hi="max(hash)",
    )
    # Per-register statistics: [1 if non-empty, 2 ** -rank, lower bound on the distinct count].
    over_days = f"OVER ({window([*keys, 'is_series', 'register'])} ORDER BY day)"
    register_stats = with_columns(
        registers,
        today="array(1D, weight, IF(lo < hi, 2, 1))",
        so_far=f"array(1D, min(weight) {over_days}, IF(min(lo) {over_days} < max(hi) {over_days}, 2, 1))",
    )

    def map_stats(template: str) -> str:
        return f"array({', '.join(template.format(k) for k in range(3))})"

    daily = aggregate(
        with_columns(register_stats, before=f"lag(so_far) {over_days}"),
        [*keys, "day"],
        n_rows="sum(IF(is_series, n_rows, 0))",
        series=map_stats("sum(IF(is_series, today[{}], 0))"),
        pods=map_stats("sum(IF(is_series, 0, today[{}]))"),
        news=map_stats("sum(IF(is_series, so_far[{0}] - nvl(before[{0}], 0), 0))"),
    )
    cumulative = with_columns(
        daily,
        series_so_far=map_stats(f"sum(news[{{}}]) OVER ({window(keys)} ORDER BY day)"),
    )
    estimates = (
        f"{_hll_estimate(name)} AS n_{name}"
        for name in ("series", "pods", "series_so_far")
    )
    return cumulative.selectExpr(*keys, "day", "n_rows", *estimates)


def _hll_estimate(stats_col: str) -> str:
    """Return SQL for the HyperLogLog estimate from summed register statistics, valid at any cardinality (Ertl, 2017)."""
    n_registers = 1 << _REGISTER_BITS
    empty_frac = f"(1 - {stats_col}[0] / {n_registers})"
    sigma = f"aggregate(sequence(1, 24), {empty_frac}, (total, k) -> total + pow({empty_frac}, 1 << k) * (1 << (k - 1)))"
    estimate = f"{n_registers**2 / (2 * math.log(2))}D / ({n_registers} * {sigma} + {stats_col}[1])"
    return f"bigint(greatest(round({estimate}), {stats_col}[2]))"


def _unpivot_columns(
    df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    return df.unpivot(list(id_cols), list(value_cols), "column_name", "value")


def _sketch_quantiles(probabilities: Iterable[float]) -> str:
    return f"percentile_approx(value, array({', '.join(f'{q}D' for q in probabilities)}), {_SKETCH_ACCURACY})"


def _count_by_bin(df: DataFrame, keys: Sequence[str], n_intervals: int) -> DataFrame:
    """Count values per bin (``cell``).

    Each distinct value inside a quantile interval gets its own bin. Other values are flagged as ``bulk`` and binned by
    the nearest interval edge below them.
    """
    intervals = [(f"edges[{2 * i}]", f"edges[{2 * i + 1}]") for i in range(n_intervals)]
    in_interval = " OR ".join(
        f"value BETWEEN {lower} AND {upper}" for lower, upper in intervals
    )
    edges_below = ", ".join(
        value_if(f"{upper} < value", upper) for _, upper in intervals
    )
    # In a small group an interval can span less than one row, so every distinct value gets its own bin.
    flagged = with_columns(df, bulk=f"n >= {_SKETCH_ACCURACY} AND NOT ({in_interval})")
    bin_expr = f"IF(bulk, greatest(-{INFINITY}, {edges_below}), value) AS cell"
    return aggregate(
        flagged, [*keys, bin_expr, "bulk"], size="count(*)", last_rank="max(n) - 1"
    )


def _interpolated_quantile(q: float) -> str:
    """Return a SQL aggregate that interpolates quantile ``q`` from bins with cumulative counts in ``through``."""

    def value_at_rank(rank: str) -> str:
        value = "IF(bulk, raise_error('a quantile lies outside its bracket'), cell)"
        return (
            f"max({value_if(f'{rank} BETWEEN through - size AND through - 1', value)})"
        )

    lower = value_at_rank(f"floor(last_rank * {q}D)")
    upper = value_at_rank(f"ceil(last_rank * {q}D)")
    return f"{lower} + ({upper} - {lower}) * (max(last_rank) * {q}D % 1)"
