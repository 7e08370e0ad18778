"""Storage block catalog: time bounds, coverage and block selection by time range."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from gaugecast.frames import (
    aggregate,
    with_columns,
    with_expensive_column,
    with_scalars,
)
from gaugecast.functions.aggregates import value_if
from gaugecast.functions.text import json_object
from gaugecast.functions.times import (
    SECONDS_PER_DAY,
    format_dump_name,
    parse_utc_text,
    format_utc_millis,
)
from gaugecast.operators.ordering import order_series

NOTEBOOK_CHECKPOINTS = ".ipynb_checkpoints"

# Predicates comparing a block's bounds with a time range.
_OVERLAPS = "min_ms < to_ms AND max_ms > from_ms"
_INSIDE = "min_ms >= from_ms AND max_ms <= to_ms"

_MAX_TIME_BUCKETS = 4096


def block_catalog(entries: DataFrame) -> DataFrame:
    """Return one row per block folder in a listing of ``entry_name``, ``is_dir`` and ``meta_json``.

    A block is ``readable`` if its metadata has both time bounds; otherwise its other columns are null.
    """
    folders = entries.where(f"is_dir AND entry_name != '{NOTEBOOK_CHECKPOINTS}'")
    parsed = with_expensive_column(
        folders, "meta", json_object("meta_json", "minTime: long, maxTime: long")
    )
    is_readable = "meta.minTime IS NOT NULL AND meta.maxTime IS NOT NULL"
    bounds = parsed.selectExpr(
        "entry_name AS block_id",
        f"{is_readable} AS readable",
        f"{value_if(is_readable, 'meta.minTime')} AS min_ms",
        f"{value_if(is_readable, 'meta.maxTime')} AS max_ms",
    )
    return with_columns(
        bounds,
        min_time="timestamp_millis(min_ms)",
        max_time="timestamp_millis(max_ms)",
        file_name=format_dump_name("min_ms", "max_ms"),
    )


def readable_blocks(entries: DataFrame) -> DataFrame:
    return block_catalog(entries).where("readable").drop("readable")


def coverage(blocks: DataFrame) -> DataFrame:
    """Return one row with the overall time range of the blocks. Gaps are ignored; see `gaps_and_overlaps`."""
    return aggregate(
        blocks, [], available_from="min(min_time)", available_to="max(max_time)"
    )


def parse_ranges(requests: DataFrame) -> DataFrame:
    """Add ``start_ts`` and ``end_ts``, parsed from ``start_text`` and ``end_text``."""
    return with_columns(
        requests,
        start_ts=parse_utc_text("start_text"),
        end_ts=parse_utc_text("end_text"),
    )


def check_ranges(requests: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add the parsed range, the `coverage`, and ``range_status``: 'missing', 'malformed', 'uncovered' or 'ok'."""
    return _with_range_status(with_scalars(requests, coverage(blocks)))


def _with_range_status(requests_with_coverage: DataFrame) -> DataFrame:
    status = """CASE WHEN coalesce(start_text, '') = '' OR coalesce(end_text, '') = '' THEN 'missing'
                     WHEN start_ts IS NULL OR end_ts IS NULL THEN 'malformed'
                     WHEN start_ts >= available_from AND end_ts <= available_to THEN 'ok'
                     ELSE 'uncovered' END"""
    return with_columns(parse_ranges(requests_with_coverage), range_status=status)


def inside_range(blocks: DataFrame, start: str, end: str) -> Column:
    """Return a predicate for blocks fully contained in a range. Raises if the range is malformed or not covered."""
    request = {
        "start_text": lit(start).cast("string"),
        "end_text": lit(end).cast("string"),
    }
    validation = _with_range_status(coverage(blocks).withColumns(request)).selectExpr(
        "range_status",
        "unix_millis(start_ts)",
        "unix_millis(end_ts)",
        format_utc_millis("unix_millis(available_from)"),
        format_utc_millis("unix_millis(available_to)"),
    )
    status, from_ms, to_ms, earliest, latest = validation.first()
    if status != "ok":
        raise ValueError(
            f"the range {start!r} to {end!r} is {status}; blocks span {earliest} to {latest}"
        )
    return expr(f"min_ms >= {from_ms} AND max_ms <= {to_ms}")


def join_contained_blocks(requests: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join parsed ranges to the blocks they fully contain."""
    return _join_on_time_buckets(_with_range_millis(requests), blocks).where(_INSIDE)


def join_overlapping_blocks(requests: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join parsed ranges to the blocks they overlap. Fully contained blocks are flagged as ``selected``."""
    joined = _join_on_time_buckets(
        _with_range_millis(requests.where("start_ts < end_ts")), blocks
    ).where(_OVERLAPS)
    return with_columns(joined, selected=_INSIDE)


def gaps_and_overlaps(blocks: DataFrame) -> DataFrame:
    """Return the intervals between consecutive block boundaries that are covered by no block or by multiple blocks."""
    nonempty_blocks = blocks.where("max_ms > min_ms").select(
        "block_id", "min_ms", "max_ms"
    )
    boundaries = nonempty_blocks.selectExpr(
        "explode(array(min_ms, max_ms)) AS from_ms"
    ).distinct()
    with_next_boundary = (
        order_series(boundaries, [], ["from_ms"]).with_lags(to_ms=("from_ms", -1)).rows
    )
    intervals = with_next_boundary.where("to_ms IS NOT NULL").select("from_ms", "to_ms")
    matches = (
        _join_on_time_buckets(intervals, nonempty_blocks)
        .where(_OVERLAPS)
        .select("from_ms", "to_ms", "block_id")
    )
    block_counts = aggregate(
        matches.unionByName(intervals, allowMissingColumns=True),
        ["from_ms", "to_ms"],
        kind="IF(count(block_id) = 0, 'gap', 'overlap')",
        n_blocks="count(block_id)",
        block_ids="sort_array(collect_list(block_id))",
    )
    return block_counts.where("n_blocks != 1")


def _with_range_millis(requests: DataFrame) -> DataFrame:
    return with_columns(
        requests, from_ms="unix_millis(start_ts)", to_ms="unix_millis(end_ts)"
    )


def _join_on_time_buckets(ranges: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join each range from ``from_ms`` to ``to_ms`` to the blocks that may overlap it.

    Time buckets of at least a day turn the range join into an equi-join. Each pair is kept only in its first shared
    bucket to avoid duplicates.
    """
    block_start = "least(min_ms, max_ms)"
    block_end = "greatest(min_ms, max_ms)"
    lo, hi = blocks.selectExpr(
        f"nvl(min({block_start}), 0)", f"nvl(max({block_end}), 0)"
    ).first()
    bucket_millis = max(SECONDS_PER_DAY * 1000, (hi - lo) // _MAX_TIME_BUCKETS)

    def bucket_expr(ms: str) -> str:
        return f"(least(greatest({ms}, {lo}L), {hi}L) - {lo}L) div {bucket_millis}"

    def explode_buckets(df: DataFrame, start: str, end: str) -> DataFrame:
        return with_columns(
            df, cell=f"explode(sequence({bucket_expr(start)}, {bucket_expr(end)}))"
        )

    joined = explode_buckets(ranges, "from_ms", "to_ms").join(
        explode_buckets(blocks, "min_ms", "max_ms"), "cell"
    )
    return joined.where(
        f"cell = {bucket_expr(f'greatest(least(from_ms, to_ms), {block_start})')}"
    ).drop("cell")
