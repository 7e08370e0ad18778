"""Jobs that inspect and process the block store."""

from pyspark.sql import DataFrame, SparkSession

from gaugecast.frames import aggregate
from gaugecast.operators import blocks
from gaugecast.plans import runs
from gaugecast.plans.common import (
    block_entries,
    decoder_lines,
    output_folder,
    run_requests,
)
from gaugecast.sources.block_store import read_entries
from gaugecast.sources.dumps import drop_preamble


def scan_block_catalog(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Download block metadata and return each block's time bounds and dump name, flagging unreadable blocks."""
    root = runs.download(
        block_entries(spark, data_dir), output_folder(spark, out, "catalog")
    )
    return blocks.block_catalog(read_entries(spark, root))


def check_request_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each requested time range is well formed and within the span of the stored blocks."""
    checked = blocks.check_ranges(
        _read_range_requests(spark, data_dir), _read_blocks(spark, data_dir)
    )
    range_columns = "start_ts", "end_ts", "available_from", "available_to"
    return checked.selectExpr("request_id", *range_columns, "range_status AS status")


def select_blocks_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blocks that overlap each requested range, with their line counts.

    Blocks that extend beyond the range are not ``selected``, so their data is excluded from processing.
    """
    overlaps = blocks.join_overlapping_blocks(
        blocks.parse_ranges(_read_range_requests(spark, data_dir)),
        _read_blocks(spark, data_dir),
    )
    line_counts = aggregate(
        drop_preamble(decoder_lines(spark, data_dir)), ["block_id"], n_lines="count(*)"
    )
    return (
        overlaps.join(line_counts, "block_id", "left")
        .select("request_id", "block_id", "selected", "n_lines")
        .fillna(0)
    )


def block_gaps_and_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and overlaps in the blocks' time coverage, neither of which range validation detects."""
    return blocks.gaps_and_overlaps(_read_blocks(spark, data_dir))


def process_blocks_to_dumps(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    start: str = runs.DEFAULT_START,
    end: str = runs.DEFAULT_END,
) -> DataFrame:
    """Write a JSON dump for each block within the range, replacing existing dumps, and return the dump sizes."""
    return runs.run(
        spark, data_dir, runs.Request(["process"], start, end), out
    ).dump_index


def _read_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.readable_blocks(block_entries(spark, data_dir))


def _read_range_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_requests(spark, data_dir).where("do_process")
