"""Time series diagnostics to run before training: length, sampling interval, gaps and autocorrelation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gaugecast.frames import aggregate, with_columns
from gaugecast.functions.aggregates import value_if
from gaugecast.functions.times import floor_div, seconds_between
from gaugecast.functions.values import is_finite
from gaugecast.operators.ordering import Series, order_series


def profile_series(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Profile each series: row counts, duplicate timestamps, median sampling interval and whether it is constant.

    Only ``n_rows`` includes null and non-finite values.
    """

    def aggregate_by_timestamp(df: DataFrame) -> DataFrame:
        return aggregate(
            df, [*keys, "ts"], copies="count(*)", lo="min(value)", hi="max(value)"
        )

    is_valid = is_finite("value")
    masked = samples.selectExpr(
        *keys,
        f"{value_if(is_valid, 'ts')} AS ts",
        f"{value_if(is_valid, 'value')} AS value",
    )
    return aggregate(
        _with_intervals(
            order_series(masked, keys, ["ts"], aggregate_by_timestamp)
        ).rows,
        keys,
        n_rows="sum(copies)",
        n_finite="sum(IF(ts IS NULL, 0, copies))",
        n_times="count(ts)",
        n_conflicts="count_if(lo < hi)",
        first_ts="min(ts)",
        last_ts="max(ts)",
        median_step="percentile(step, 0.5D)",
        is_constant="coalesce(min(lo) = max(hi), false)",
    )


def find_gaps(
    samples: DataFrame, keys: Sequence[str], tolerance: float = 1.5
) -> DataFrame:
    """Return the intervals between distinct timestamps that exceed ``tolerance`` times the series' median interval.

    Duplicate timestamps are adjacent after sorting and their zero intervals are set to null, so no task has to hold a
    set of timestamps to deduplicate them.
    """
    intervals = _with_intervals(
        order_series(samples.select(*keys, "ts"), keys, ["ts"])
    ).with_columns(step="nullif(step, 0D)")
    gaps = intervals.with_totals(usual_step="percentile(step, 0.5D)").rows.where(
        f"step > {tolerance}D * usual_step"
    )
    return gaps.selectExpr(
        *keys,
        "ts_before AS gap_start",
        "ts AS gap_end",
        "step AS gap_seconds",
        "usual_step",
    )


def resample(
    observations: DataFrame, keys: Sequence[str], bucket_seconds: int
) -> DataFrame:
    """Average ``y`` over fixed-width time buckets. Empty buckets are forward-filled and have ``n`` = 0."""

    def aggregate_by_bucket(df: DataFrame) -> DataFrame:
        return aggregate(df, [*keys, "bucket"], size="count(*)", y="avg(y)")

    bucketed = with_columns(
        observations, bucket=floor_div("unix_seconds(ts)", bucket_seconds)
    )
    bucket_means = (
        order_series(bucketed, keys, ["bucket"], aggregate_by_bucket)
        .with_lags(following=("bucket", -1))
        .rows
    )
    grid = with_columns(
        bucket_means, slot="explode(sequence(bucket, coalesce(following - 1, bucket)))"
    )
    bucket_start = f"timestamp_seconds(slot * {bucket_seconds}) AS bucket_start"
    return grid.selectExpr(*keys, bucket_start, "IF(slot = bucket, size, 0) AS n", "y")


def autocorrelation(series: Series, max_lag: int) -> DataFrame:
    """Compute the autocorrelation ``acf`` of ``y`` (``d`` = 0) and its differences (``d`` = 1). Lags are in rows."""

    def term(d: int, lag: int = 0) -> str:
        return f"(y_{lag} - y_{lag + 1})" if d else f"y_{lag}"

    def summary_expr(d: int) -> str:
        sums = ", ".join(
            f"sum(({term(d)} - mean_{d}) * ({term(d, lag)} - mean_{d}))"
            for lag in range(max_lag + 1)
        )
        return f"struct({d} AS d, count({term(d)}) AS n, min({term(d)}) < max({term(d)}) AS varies, array({sums}) AS sums)"

    lagged = series.with_lags(
        **{f"y_{lag}": ("y", lag) for lag in range(1, max_lag + 2)}
    ).with_columns(y_0="y")
    with_means = lagged.with_totals(
        mean_0=f"avg({term(0)})", mean_1=f"avg({term(1)})"
    ).rows
    summaries = aggregate(
        with_means, series.keys, by_d=f"array({summary_expr(0)}, {summary_expr(1)})"
    )
    per_lag = with_columns(
        summaries.selectExpr(*series.keys, "inline(by_d)"),
        lag=f"explode(sequence(1, {max_lag}))",
    )
    with_acf = with_columns(
        per_lag, acf=value_if("varies", "try_divide(coalesce(sums[lag], 0D), sums[0])")
    )
    return with_acf.select(*series.keys, "d", "lag", "n", "acf")


def _with_intervals(series: Series) -> Series:
    """Add ``step``, the seconds since the previous timestamp.

    Its exact median is cheap because cardinality is low: k distinct intervals span about k * k / 2 time units.
    """
    return series.with_lags(ts_before=("ts", 1)).with_columns(
        step=seconds_between("ts_before", "ts")
    )
