"""CPU, memory and thread usage reports for pods and containers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gaugecast import metrics
from gaugecast.frames import aggregate, first_rows, with_columns
from gaugecast.functions.aggregates import value_if
from gaugecast.functions.text import CONTAINER_KIND
from gaugecast.functions.times import SECONDS_PER_HOUR, bucket_start, utc_day, utc_hour
from gaugecast.functions.values import bytes_to_mib
from gaugecast.operators.ordering import order_series
from gaugecast.operators.selection import IS_POD_TOTAL, finite_samples

_HOUR_START = f"{bucket_start('ts', SECONDS_PER_HOUR)} AS hour_start"
_IS_INSTANCE = "pod IS NOT NULL AND name IS NOT NULL"


def counter_increases(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each counter's increase (``gain``) between consecutive timestamps, omitting the first timestamp.

    After a ``reset``, the increase is measured from zero. Samples are deduplicated by timestamp, keeping the maximum.
    """

    def deduplicate_timestamps(df: DataFrame) -> DataFrame:
        return aggregate(df, [*keys, "ts"], value="max(value)")

    lagged = (
        order_series(samples, keys, ["ts"], deduplicate_timestamps)
        .with_lags(before=("value", 1))
        .rows
    )
    increase_expr = "IF(value < before, value, value - before) AS gain"
    return lagged.where("before IS NOT NULL").selectExpr(
        *keys, "ts", "value < before AS reset", increase_expr
    )


def hourly_cpu(samples: DataFrame) -> DataFrame:
    """Sum CPU seconds per pod and hour, using only named containers to avoid double-counting the pod total."""
    keys = ["series_id", "namespace", "pod"]
    counters = finite_samples(samples, metrics.CPU_USAGE).where(
        "pod IS NOT NULL AND container IS NOT NULL"
    )
    increases = counter_increases(counters, keys)
    per_series = aggregate(
        increases,
        [*keys, _HOUR_START],
        gain="sum(gain)",
        steps="count(*)",
        resets="count_if(reset)",
    )
    return aggregate(
        per_series,
        ["namespace", "pod", "hour_start"],
        cpu_seconds="sum(gain)",
        n_steps="sum(steps)",
        n_resets="sum(resets)",
        n_series="count(*)",
    )


def daily_cpu_modes(samples: DataFrame) -> DataFrame:
    """Compute user, system and total CPU seconds and the system share per container instance and day."""
    modes = {
        "user_seconds": metrics.CPU_USER,
        "system_seconds": metrics.CPU_SYSTEM,
        "usage_seconds": metrics.CPU_USAGE,
    }
    counters = finite_samples(samples, *modes.values()).where(_IS_INSTANCE)
    daily_usage = aggregate(
        counter_increases(counters, ["series_id", "pod", "name", "metric"]),
        ["pod", "name", f"{utc_day('ts')} AS day"],
        **{
            column: f"sum({value_if(f'metric = {metric!r}', 'gain')})"
            for column, metric in modes.items()
        },
    )
    return with_columns(
        daily_usage,
        system_share="try_divide(system_seconds, user_seconds + system_seconds)",
    )


def reconcile_memory(samples: DataFrame) -> DataFrame:
    """Compare mean container, sandbox and total memory in MiB per pod and hour.

    ``explained`` is the fraction of the pod total that the containers and sandbox account for.
    """
    per_series = aggregate(
        finite_samples(samples, metrics.MEMORY).where("pod IS NOT NULL"),
        ["namespace", "pod", _HOUR_START, f"{CONTAINER_KIND} AS kind", "series_id"],
        mean=f"avg({bytes_to_mib('value')})",
    )
    kinds = {
        "container_mib": "container",
        "support_mib": "support",
        "total_mib": "upperlimit",
    }
    hourly_memory = aggregate(
        per_series,
        ["namespace", "pod", "hour_start"],
        **{
            column: f"sum({value_if(f'kind = {kind!r}', 'mean')})"
            for column, kind in kinds.items()
        },
    )
    return with_columns(
        hourly_memory,
        explained="try_divide(nvl(container_mib, 0D) + nvl(support_mib, 0D), total_mib)",
    )


def thread_saturation(samples: DataFrame) -> DataFrame:
    """Compare each thread count with the latest limit reported at or before it. A limit of 0 means unlimited.

    This is an as-of join: counts and limits are ordered together per container, and the limit is forward-filled.
    """
    thread_samples = finite_samples(
        samples, metrics.THREADS, metrics.THREAD_LIMIT
    ).where(_IS_INSTANCE)
    events = thread_samples.selectExpr(
        "pod", "name", "ts", f"metric = '{metrics.THREADS}' AS is_count", "value"
    )
    ordered = order_series(events, ["pod", "name"], ["ts", "is_count"])
    counts = ordered.with_running(
        "in_force", "max", value_if("NOT is_count", "struct(ts, value)")
    ).rows.where("is_count")
    return counts.selectExpr(
        "pod",
        "name",
        "ts",
        "value AS threads",
        "in_force.value AS thread_limit",
        f"{value_if('in_force.value > 0', 'value / in_force.value')} AS saturation",
    )


def top_memory_pods(samples: DataFrame, top_n: int) -> DataFrame:
    """Return the top pods by peak total memory per namespace and day, with the time each first reached its peak."""
    pod_samples = finite_samples(samples, metrics.MEMORY).where(
        "namespace IS NOT NULL AND pod IS NOT NULL"
    )
    totals = pod_samples.where(IS_POD_TOTAL)
    peaks = aggregate(
        totals,
        ["namespace", f"{utc_day('ts')} AS day", "pod"],
        peak="min(struct(-value AS depth, ts))",
    )
    ranked = first_rows(peaks, ["namespace", "day"], "peak.depth, pod", top_n)
    peak_exprs = f"{bytes_to_mib('-peak.depth')} AS peak_mib", "peak.ts AS peak_ts"
    return ranked.selectExpr("namespace", "day", "place", "pod", *peak_exprs)


def weekly_memory_profile(samples: DataFrame) -> DataFrame:
    """Profile memory by container, weekday and hour, normalized by each series' mean.

    Samples are pre-aggregated into 168 hour-of-week buckets, and the series mean is computed from those buckets.
    """
    buckets = aggregate(
        finite_samples(samples, metrics.MEMORY).where(
            "value > 0 AND container IS NOT NULL"
        ),
        [
            "series_id",
            "container",
            f"weekday({utc_day('ts')}) + 1 AS weekday",
            f"{utc_hour('ts')} AS hour_of_day",
        ],
        n="count(*)",
        total="sum(value)",
        peak="max(value)",
    )
    series_mean_expr = "sum(total) OVER (PARTITION BY series_id) / sum(n) OVER (PARTITION BY series_id)"
    return aggregate(
        with_columns(buckets, level=series_mean_expr),
        ["container", "weekday", "hour_of_day"],
        n="sum(n)",
        n_series="count(*)",
        mean_ratio="sum(total / level) / sum(n)",
        max_ratio="max(peak / level)",
    )
