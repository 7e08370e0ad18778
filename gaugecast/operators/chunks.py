"""Packed time series. A chunk is a row of labels with the parallel arrays ``timestamps`` and ``sample_values``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gaugecast.frames import aggregate, with_columns, with_scalars
from gaugecast.functions.times import (
    parse_dump_name,
    format_dump_name,
    floor_div,
    utc_day_of_millis,
    format_utc_millis,
    millis_to_timestamp,
)

IS_VALID_CHUNK = "coalesce(array_size(timestamps) = array_size(sample_values), false)"
BLOCK_MILLIS = 2 * 3600 * 1000


def filter_malformed_chunks(chunks: DataFrame) -> DataFrame:
    """Return the chunks whose timestamp or value array is null, or whose arrays differ in length."""
    return chunks.where(f"NOT {IS_VALID_CHUNK}")


def unpack(chunks: DataFrame) -> DataFrame:
    """Explode valid chunks into one row per sample, with ``ts_ms``, ``ts`` at second precision and ``value``."""
    samples = chunks.where(IS_VALID_CHUNK).selectExpr(
        "*", "inline(arrays_zip(timestamps, sample_values)) AS (ts_ms, value)"
    )
    timestamped = samples.drop("timestamps", "sample_values").where("ts_ms IS NOT NULL")
    return with_columns(timestamped, ts=millis_to_timestamp("ts_ms"))


def split_by_day(chunks: DataFrame) -> DataFrame:
    """Split valid chunks by UTC ``day``. Most already fall within a single day and are kept whole."""
    first_day, last_day = (
        utc_day_of_millis(f"{func}(timestamps)") for func in ("array_min", "array_max")
    )
    days = f"array_distinct(transform(array_compact(timestamps), ms -> {utc_day_of_millis('ms')}))"
    points = f"filter(arrays_zip(timestamps, sample_values), point -> {utc_day_of_millis('point.timestamps')} = day)"
    split_expr = f"transform({days}, day -> struct(day, {points}.timestamps, {points}.sample_values))"
    by_day = f"IF({first_day} = {last_day}, array(struct({first_day} AS day, timestamps, sample_values)), {split_expr})"
    other_cols = chunks.drop("timestamps", "sample_values").columns
    return chunks.where(IS_VALID_CHUNK).selectExpr(
        *other_cols, f"inline({by_day}) AS (day, timestamps, sample_values)"
    )


def pack_blocks(
    samples: DataFrame,
    keys: Sequence[str],
    labels: Sequence[str],
    block_millis: int = BLOCK_MILLIS,
) -> DataFrame:
    """Pack samples into one chunk per series and time block, with the ``file_name`` of that block's dump.

    This is the inverse of `unpack`. If a label has conflicting values within a chunk, the smallest string is used.
    """
    packed = aggregate(
        samples,
        [
            *keys,
            f"{floor_div('unix_millis(ts)', block_millis)} * {block_millis} AS block_start",
        ],
        points="sort_array(collect_list(struct(unix_millis(ts) AS ts_ms, value)))",
        **{label: f"min({label})" for label in labels},
    )
    return packed.selectExpr(
        f"{format_dump_name('block_start', f'block_start + {block_millis}')} AS file_name",
        *keys,
        *labels,
        "points.ts_ms AS timestamps",
        "points.value AS sample_values",
    )


def with_formatted_times(chunks: DataFrame) -> DataFrame:
    """Add ``times``, the timestamps formatted as UTC strings."""
    return with_columns(
        chunks, times=f"transform(timestamps, ms -> {format_utc_millis('ms')})"
    )


def folder_range(files: DataFrame) -> DataFrame:
    """Return one row with the earliest start and latest end parsed from the ``file_name`` values."""
    bounds = (
        files.select("file_name")
        .distinct()
        .selectExpr(f"{parse_dump_name('file_name')} AS bounds")
    )
    return aggregate(
        bounds, [], folder_start="min(bounds.start)", folder_end="max(bounds.end)"
    )


def folder_range_millis(files: DataFrame) -> tuple[int | None, int | None]:
    """Return the `folder_range` in epoch milliseconds, or ``(None, None)`` if there is no ``file_name`` column."""
    if "file_name" not in files.columns:
        return None, None
    return tuple(
        folder_range(files)
        .selectExpr("unix_millis(folder_start)", "unix_millis(folder_end)")
        .first()
    )


def file_ranges(chunks: DataFrame) -> DataFrame:
    """Return each dump's time range, parsed from its file name, with its chunk count and the folder's overall range."""
    files = with_columns(
        aggregate(chunks, ["file_name"], n_chunks="count(*)"),
        bounds=parse_dump_name("file_name"),
    )
    ranges = files.selectExpr(
        "file_name", "bounds.start AS file_start", "bounds.end AS file_end", "n_chunks"
    )
    return with_scalars(ranges, folder_range(chunks))
