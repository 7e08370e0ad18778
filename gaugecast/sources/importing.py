"""Build the input tables from raw files. Imports fail rather than overwrite an existing table."""

import logging

from pyspark.sql import DataFrame, SparkSession

from gaugecast.frames import with_columns
from gaugecast.functions.text import decode_path
from gaugecast.operators.chunks import unpack
from gaugecast.operators.ordering import order_series
from gaugecast.sources import dumps
from gaugecast.sources.block_store import read_entries
from gaugecast.sources.inputs import SCHEMAS, input_path
from gaugecast.sources.tables import Table
from gaugecast.workspace import stage

log = logging.getLogger(__name__)


def import_block_store(spark: SparkSession, root: str, data_dir: str) -> None:
    """Write ``block_entries`` from a folder tree with one ``meta.json`` per block."""
    _write_input(read_entries(spark, root), data_dir, "block_entries")


def import_decoder_outputs(spark: SparkSession, folder: str, data_dir: str) -> None:
    """Write ``decoder_lines`` from one text file per output. The block ID is the file name up to the first dot."""
    lines = spark.read.text(folder, lineSep="\n").selectExpr(
        "xxhash64(_metadata.file_name) AS output_id",
        f"substring_index({decode_path('_metadata.file_name')}, '.', 1) AS block_id",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS order_in_split",
        "value AS line_text",
    )
    numbered = order_series(
        lines, ["output_id"], ["split_start", "order_in_split"]
    ).with_columns(line_no="pos + 1")
    _write_input(numbered.rows, data_dir, "decoder_lines")


def import_dumps(spark: SparkSession, folder: str, data_dir: str) -> None:
    """Write ``series_chunks`` and ``metric_samples`` from JSON dumps. The series ID is a hash of the full label set."""
    lines = dumps.parse_lines(dumps.read_dumps(spark, folder))
    parsed = stage(
        with_columns(
            dumps.drop_valid_record_text(lines),
            chunk_id="monotonically_increasing_id()",
        ),
        "parsed",
    )
    other_labels = {
        name: f"labels['{name}']"
        for name in SCHEMAS["series_chunks"]
        if name not in parsed.columns
    }
    records = dumps.select_valid_records(parsed)
    chunks = with_columns(
        records,
        **other_labels,
        series_id=dumps.SERIES_ID,
        loaded_at="current_timestamp()",
    )
    _write_input(chunks, data_dir, "series_chunks")
    _write_input(unpack(chunks), data_dir, "metric_samples")
    n_rejected = Table(spark, f"{data_dir}/quarantine").append(
        dumps.select_rejected_lines(parsed)
    )
    log.info(
        "%d lines are not records and were set aside in %s/quarantine",
        n_rejected,
        data_dir,
    )


def _write_input(rows: DataFrame, data_dir: str, table_name: str) -> None:
    rows.select(*SCHEMAS[table_name]).write.parquet(
        input_path(data_dir, table_name), mode="errorifexists"
    )
