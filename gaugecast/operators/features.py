"""Memory and CPU feature engineering for samples with ``ts`` and ``value`` columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from gaugecast.frames import with_columns
from gaugecast.functions.times import seconds_between
from gaugecast.functions.values import (
    ieee_divide,
    bytes_to_mib,
    nan_to_null,
    zero_if_missing,
)
from gaugecast.operators.ordering import order_series

# Maps user-facing names to canonical feature types.
FEATURE_TYPES = {
    "memory": "memory",
    "cpu": "cpu",
    "utilization": "cpu_utilization",
    "cpu_utilization": "cpu_utilization",
}

FEATURE_COLUMNS = ("value", "time_diff", "usage_diff", "utilization")

CPU_RATE = "try_divide(usage_diff, time_diff) * 100"

# Utilization uses the counter's second difference, so a constant load yields 0. Missing values are filled last.
_UTILIZATION_COLUMNS = {
    "value": zero_if_missing("value"),
    "time_diff": zero_if_missing("time_diff"),
    "usage_diff": zero_if_missing("usage_diff"),
    "utilization": zero_if_missing(f"{ieee_divide('usage_change', 'time_diff')} * 100"),
}


def resolve_feature_type(name: str | None) -> str:
    """Return the canonical feature type for a name. ``None`` resolves to 'cpu', which leaves values unchanged."""
    if name is not None and name not in FEATURE_TYPES:
        raise ValueError(
            f"unknown feature type {name!r}; choose from {', '.join(FEATURE_TYPES)}"
        )
    return FEATURE_TYPES[name or "cpu"]


def engineer_features(
    samples: DataFrame,
    feature_type: str | None,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Apply one feature type: 'memory' converts to MiB, 'cpu' is a no-op and 'cpu_utilization' adds differences.

    Only 'cpu_utilization' needs sorted samples, and therefore a shuffle.
    """
    resolved_type = resolve_feature_type(feature_type)
    if resolved_type == "cpu_utilization":
        return cpu_utilization(samples, keys, order_by)
    return (
        with_columns(samples, value=bytes_to_mib("value"))
        if resolved_type == "memory"
        else samples
    )


def with_feature_type(
    samples: DataFrame, by_metric: Mapping[str, str], default: str | None = None
) -> DataFrame:
    """Add a ``feature_type`` column based on each sample's metric, falling back to ``default``."""
    cases = [
        when(col("metric") == metric, resolve_feature_type(name))
        for metric, name in by_metric.items()
    ]
    return samples.withColumn(
        "feature_type", coalesce(*cases, lit(resolve_feature_type(default)))
    )


def engineer_mixed_features(
    samples: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Compute features according to each sample's ``feature_type`` column, in a single pass."""
    differences = _with_differences(samples, [*keys, "feature_type"], order_by)
    fallback_exprs = {
        "value": f"IF(feature_type = 'memory', {bytes_to_mib('value')}, value)"
    }
    columns = {
        name: f"IF(feature_type = 'cpu_utilization', {expr}, {fallback_exprs.get(name, 'NULL')})"
        for name, expr in _UTILIZATION_COLUMNS.items()
    }
    return with_columns(differences, **columns).drop("usage_change")


def cpu_utilization(
    samples: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``pos``, ``time_diff``, ``usage_diff`` and ``utilization``, the second difference per second in percent."""
    return with_columns(
        _with_differences(samples, keys, order_by), **_UTILIZATION_COLUMNS
    ).drop("usage_change")


def cpu_rate(
    samples: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``pos``, ``time_diff``, ``usage_diff`` and ``cpu_rate``, in percent of one core. Nulls are not filled."""
    return with_columns(
        _with_differences(samples, keys, order_by), cpu_rate=CPU_RATE
    ).drop("usage_change")


def _with_differences(
    samples: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    series = order_series(
        with_columns(samples, value=nan_to_null("value")), keys, order_by
    )
    lags = {"ts_1": ("ts", 1), "value_1": ("value", 1), "value_2": ("value", 2)}
    differences = with_columns(
        series.with_lags(**lags).rows,
        time_diff=seconds_between("ts_1", "ts"),
        usage_diff="value - value_1",
        usage_change="(value - value_1) - (value_1 - value_2)",
    )
    return differences.drop("n", *lags)
