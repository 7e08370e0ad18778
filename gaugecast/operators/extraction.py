"""From packed series to the sample table of one metric and container level."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gaugecast.frames import aggregate, with_columns
from gaugecast.functions.aggregates import value_if
from gaugecast.functions.text import short_name
from gaugecast.functions.values import is_finite, nan_to_null
from gaugecast.operators.chunks import IS_VALID_CHUNK, unpack
from gaugecast.operators.joins import lookup_join
from gaugecast.operators.selection import (
    APP_PLUS_SUPPORT,
    IS_SUPPORT,
    Application,
    Selection,
    finite_samples,
)


def extract_samples(chunks: DataFrame, selection: Selection) -> DataFrame:
    """Return the selected samples with their labels and ``short_name``. Chunks are filtered before unpacking."""
    selected = chunks.where(selection.condition)
    if selection.level == APP_PLUS_SUPPORT:
        selected = with_support_baseline(
            selected, [] if selection.metric else ["metric"], selection.application
        )
    return unpack_samples(selected)


def unpack_samples(chunks: DataFrame) -> DataFrame:
    """Unpack chunks for an extract, adding any ``baseline`` to each value and converting NaN to null."""
    value = (
        "value + coalesce(baseline, 0D)" if "baseline" in chunks.columns else "value"
    )
    return with_columns(
        unpack(with_columns(chunks, short_name=short_name("name"))),
        value=nan_to_null(value),
    )


def support_baseline(chunks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the sandbox's overhead per group: the first value of its earliest chunk, not necessarily its minimum."""
    with_first = with_columns(
        chunks, first_ms="get(timestamps, 0)", first_value="get(sample_values, 0)"
    )
    valid = with_first.where(
        f"{IS_SUPPORT} AND {IS_VALID_CHUNK} AND first_ms IS NOT NULL AND {is_finite('first_value')}"
    )
    return aggregate(
        valid, keys, baseline="min(struct(first_ms, chunk_id, first_value)).first_value"
    )


def with_support_baseline(
    chunks: DataFrame, keys: Sequence[str], application: Application
) -> DataFrame:
    """Return the application container's chunks with their group's ``baseline``, which is null if there is none."""
    return lookup_join(
        chunks.where(application.is_container),
        support_baseline(chunks, keys),
        keys,
        "left",
    )


def pod_baselines(chunks: DataFrame, application: Application) -> DataFrame:
    """Return the sandbox's first and minimum value for each metric and pod that has application samples.

    ``mean_with_baseline`` is the application's mean plus the sandbox's first value.
    """
    selected = chunks.where(
        Selection(level=APP_PLUS_SUPPORT, application=application).condition
    )
    app_and_support = selected.withColumn("is_app", application.is_container).where(
        expr(f"is_app OR ({IS_SUPPORT})")
    )
    pod_stats = aggregate(
        finite_samples(unpack(app_and_support)),
        ["metric", "pod"],
        n_app="count_if(is_app)",
        first_baseline=f"min({value_if(IS_SUPPORT, 'struct(ts_ms, value)')}).value",
        min_baseline=f"min({value_if(IS_SUPPORT, 'value')})",
        app_mean=f"avg({value_if('is_app', 'value')})",
    )
    app_pods = pod_stats.where("n_app > 0")
    return with_columns(
        app_pods, mean_with_baseline="app_mean + coalesce(first_baseline, 0D)"
    ).drop("app_mean")
