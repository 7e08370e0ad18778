"""Jobs that check dumps, load them into sample tables and write samples back as dumps."""

from itertools import accumulate
from operator import or_

from pyspark.sql import DataFrame, SparkSession

from gaugecast.frames import aggregate, with_columns
from gaugecast.functions.values import finite_or_null
from gaugecast.operators import chunks, labels
from gaugecast.operators.selection import finite_samples
from gaugecast.plans.common import (
    SERIES,
    decoder_lines,
    output_folder,
    read_saved_samples,
    series_chunks,
    successive_ranges,
)
from gaugecast.session import run_concurrently
from gaugecast.sources import dumps
from gaugecast.sources.extracts import (
    to_sample_rows,
    open_sample_table,
    quarantine_malformed_chunks,
)
from gaugecast.sources.loading import LatestValueTable, IncrementalOutputLoader
from gaugecast.sources.tables import Table
from gaugecast.workspace import stage


def dump_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dump's time range as its name states it, and the range of the whole folder."""
    return chunks.file_ranges(series_chunks(spark, data_dir))


def audit_dump_lines(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Account for every line of each decoder output, and keep the rejected ones in a quarantine with the reason."""
    verdicts = stage(
        dumps.select_audit_columns(
            dumps.parse_decoder_lines(decoder_lines(spark, data_dir))
        ),
        "verdicts",
    )
    Table(spark, f"{output_folder(spark, out, 'audit')}/quarantine").replace(
        dumps.select_rejected_lines(verdicts)
    )
    return dumps.summarize_parse_results(verdicts, ["output_id", "block_id"])


def flatten_labels(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Save the records with a column for every label that any of them has, and tell how each column is filled."""
    parsed = dumps.select_valid_records(
        dumps.parse_decoder_lines(decoder_lines(spark, data_dir))
    )
    records = stage(
        parsed.select("output_id", "line_no", "timestamps", "sample_values", "labels"),
        "records",
    )
    Table(spark, f"{output_folder(spark, out, 'flat-labels')}/records").replace(
        labels.flatten(records)
    )
    return labels.label_statistics(records)


def land_sample_table(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Unpack the whole dump folder into a sample table by metric and day, and summarize each partition."""
    out = output_folder(spark, out, "sample-table")
    packed = series_chunks(spark, data_dir)
    table = open_sample_table(spark, f"{out}/samples")
    run_concurrently(
        spark,
        lambda: quarantine_malformed_chunks(packed, f"{out}/quarantine"),
        lambda: table.replace(to_sample_rows(packed, ["chunk_id"])),
    )
    usable = finite_or_null("value")
    return aggregate(
        table.read(),
        ["metric_label AS metric", "day"],
        n_samples="count(*)",
        n_finite=f"count({usable})",
        n_chunks="count(DISTINCT chunk_id)",
        n_pods="count(DISTINCT pod)",
        first_ms="min(ts_ms)",
        last_ms="max(ts_ms)",
        min_value=f"min({usable})",
        max_value=f"max({usable})",
    )


def incremental_block_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None, runs: int = 3
) -> DataFrame:
    """Catch up on the decoder's outputs in several runs, each offered all outputs so far, and summarize the table."""
    lines = decoder_lines(spark, data_dir)
    loader = IncrementalOutputLoader(spark, output_folder(spark, out, "ingest"))
    for so_far in accumulate(successive_ranges(lines, "output_id", runs), or_):
        loader.load(lines.where(so_far))
    return aggregate(
        loader.samples.read(),
        ["block_id", "metric"],
        n_outputs="count(DISTINCT output_id)",
        n_samples="count(*)",
        first_ms="min(ts_ms)",
        last_ms="max(ts_ms)",
    )


def upsert_late_samples(
    spark: SparkSession, data_dir: str, out: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge the loads, batch by batch, into a table with the latest value of each series and time."""
    samples = read_saved_samples(spark, data_dir)
    table = LatestValueTable(spark, output_folder(spark, out, "latest-values"))
    for number, batch in enumerate(successive_ranges(samples, "loaded_at", batches), 1):
        table.merge(samples.where(batch), f"{number}-of-{batches}")
    return table.samples.read().drop("day")


def pack_samples_to_dumps(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the finite samples as one JSON dump per two-hour block, and return the records as they read back."""
    path = f"{output_folder(spark, out, 'packed')}/dumps"
    names = ["metric", "namespace", "pod", "container", "image", "name"]
    packed = chunks.pack_blocks(
        finite_samples(read_saved_samples(spark, data_dir)), SERIES, names
    )
    dumps.write_dumps(dumps.serialize_records(packed, [*names, *SERIES]), path)
    records = dumps.select_valid_records(
        dumps.parse_lines(dumps.read_dumps(spark, path))
    )
    identified = with_columns(records, series_id="bigint(labels['series_id'])")
    return identified.select(
        "file_name", "series_id", "metric", "pod", "timestamps", "sample_values"
    )
