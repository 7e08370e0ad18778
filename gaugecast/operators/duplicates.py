"""Duplicate timestamps: seconds with more than one sample, which collide when series are merged on time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gaugecast.frames import aggregate, with_columns
from gaugecast.functions.aggregates import value_if
from gaugecast.functions.times import millis_to_timestamp
from gaugecast.functions.values import is_finite, finite_or_null
from gaugecast.operators.chunks import IS_VALID_CHUNK, unpack
from gaugecast.operators.joins import null_safe_join, lookup_join
from gaugecast.operators.ordering import (
    apply_to_part,
    collect_sorted,
    collect_sorted_parts,
    split_by_skew,
    union_parts,
)
from gaugecast.session import rows_per_task


def duplicated_seconds(chunks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's seconds ``ts`` that have multiple samples. ``extra`` counts the samples beyond the first."""
    return aggregate(unpack(chunks), [*keys, "ts"], extra="count(*) - 1").where(
        "extra > 0"
    )


def duplicate_origins(chunks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `duplicated_seconds` with the number of source chunks, cgroups and files.

    Each sample is counted once under its file and once under its cgroup, which spreads a skewed second across tasks.
    The long file and cgroup names are hashed once per chunk, before the samples are exploded.
    """
    origins = "inline(array((true, unhex(md5(file_name))), (false, unhex(md5(cgroup))))) AS (is_file, origin)"
    seconds = f"sort_array(transform(timestamps, ms -> {millis_to_timestamp('ms')})) AS seconds"
    packed = (
        chunks.where(IS_VALID_CHUNK)
        .selectExpr(*keys, "file_name", "cgroup", seconds)
        .selectExpr("*", origins)
    )
    # A chunk's duplicate timestamps are adjacent after sorting, so chunks can be counted without a distinct.
    lag_pairs = (
        "inline(arrays_zip(seconds, array_prepend(seconds, NULL))) AS (ts, ts_before)"
    )
    per_origin = aggregate(
        packed.where("origin IS NOT NULL")
        .selectExpr("*", lag_pairs)
        .where("ts IS NOT NULL"),
        [*keys, "ts", "is_file", "origin"],
        n="count(*)",
        n_chunks="count_if(NOT ts <=> ts_before)",
    )
    return aggregate(
        per_origin,
        [*keys, "ts"],
        extra=f"sum({value_if('is_file', 'n')}) - 1",
        n_chunks=f"sum({value_if('is_file', 'n_chunks')})",
        n_cgroups="count_if(NOT is_file)",
        n_files="count_if(is_file)",
    ).where("extra > 0")


def values_by_second(chunks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the sample count and the finite values in ascending order for each group and second.

    Only finite values are shuffled, and skewed seconds use a distributed sort. Use `value_parts` if a second has too
    many values to fit in one row.
    """
    group_keys = [*keys, "ts"]

    def aggregate_regular(samples: DataFrame) -> DataFrame:
        values = f"sort_array(collect_list({finite_or_null('value')}))"
        return aggregate(samples, group_keys, n="count(*)", finite_values=values)

    def aggregate_skewed(samples: DataFrame) -> DataFrame:
        values = collect_sorted(
            samples.where(is_finite("value")), group_keys, ["value"]
        )
        joined = null_safe_join(
            aggregate(samples, group_keys, n="count(*)"), values, group_keys, "left"
        )
        return joined.selectExpr(
            *group_keys, "n", "nvl(items.value, array()) AS finite_values"
        )

    regular, skewed = split_by_skew(
        unpack(chunks).select(*group_keys, "value"),
        group_keys,
        rows_per_task(chunks.sparkSession),
    )
    return union_parts(
        apply_to_part(regular, aggregate_regular),
        apply_to_part(skewed, aggregate_skewed),
    )


def value_parts(chunks: DataFrame, keys: Sequence[str], part_size: int) -> DataFrame:
    """Return the ``finite_values`` of `values_by_second`, split into numbered parts of at most ``part_size`` values."""
    parts = collect_sorted_parts(
        unpack(chunks).where(is_finite("value")), [*keys, "ts"], ["value"], part_size
    )
    return parts.selectExpr(*keys, "ts", "part", "items.value AS finite_values")


def draw_duplicate(chunks: DataFrame, keys: Sequence[str], seed: int = 0) -> DataFrame:
    """Sample one duplicated second per group, with probability proportional to its ``extra`` count.

    Uses weighted random sampling (Efraimidis and Spirakis, 2006): each second gets an exponential variate whose rate is
    its weight, and the smallest is selected. The variates come from a hash, so the result does not depend on row order
    or task retries.
    """
    uniform = f"(shiftrightunsigned(xxhash64({int(seed)}L, {', '.join(keys)}, ts), 12) + 0.5D) / {2**52}D"
    candidates = with_columns(
        duplicated_seconds(chunks, keys), wait=f"-ln({uniform}) / extra"
    )
    sampled = aggregate(
        candidates,
        keys,
        total_extra="sum(extra)",
        winner="min(struct(wait, ts, extra))",
    )
    return sampled.select(*keys, "total_extra", "winner.ts", "winner.extra")


def busiest_second(chunks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most duplicated second of each group that has duplicates, breaking ties by earliest timestamp."""
    return aggregate(
        duplicated_seconds(chunks, keys), keys, ts="min(struct(-extra AS rank, ts)).ts"
    )


def find_chunks_at_seconds(
    chunks: DataFrame, seconds: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the chunks that have samples in their group's second ``ts``.

    Adds ``n_samples`` and ``finite_values`` for that second. The chunks are searched without exploding their arrays.
    """
    joined = lookup_join(
        chunks.where(IS_VALID_CHUNK), seconds.select(*keys, "ts"), keys
    )
    points = f"filter(arrays_zip(timestamps, sample_values), point -> {millis_to_timestamp('point.timestamps')} = ts)"
    matched = joined.where(
        f"exists(timestamps, ms -> {millis_to_timestamp('ms')} = ts)"
    )
    with_values = with_columns(matched, found=f"{points}.sample_values")
    finite_values = f"sort_array(filter(found, value -> {is_finite('value')}))"
    return with_columns(
        with_values, n_samples="bigint(size(found))", finite_values=finite_values
    ).drop("found")


def with_formatted_labels(chunks: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Add ``labels``, an array with a 'name=value' string for each given label that is not null."""
    label_exprs = ", ".join(f"concat('{label}=', {label})" for label in labels)
    return with_columns(chunks, labels=f"array_compact(array({label_exprs}))")
