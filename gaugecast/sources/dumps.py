"""JSON dumps: one record per line, with a ``metric`` object of labels and the arrays ``values`` and ``timestamps``."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from gaugecast.frames import (
    aggregate,
    observe_metrics,
    with_columns,
    with_expensive_column,
)
from gaugecast.functions.aggregates import value_if
from gaugecast.functions.text import decode_path, is_json_object, json_object
from gaugecast.functions.values import parse_sample
from gaugecast.metrics import WORKING_LABELS
from gaugecast.session import DUMP_COMPRESSION
from gaugecast.sources.tables import Table

log = logging.getLogger(__name__)

# Number of header lines the block decoder prints before the first record.
PREAMBLE_LINES = 3
IS_PREAMBLE = f"line_no <= {PREAMBLE_LINES}"

REJECT_REASONS = ("not_json", "incomplete", "unequal")
IS_RECORD = "verdict = 'record'"
IS_REJECT = f"verdict IN {REJECT_REASONS}"

# A series is identified by a hash of its full label set. Labels outside WORKING_LABELS are preserved as JSON.
SERIES_ID = "xxhash64(sort_array(filter(map_entries(labels), label -> label.value IS NOT NULL)))"
OTHER_LABELS_JSON = f"to_json(map_filter(labels, (key, text) -> key NOT IN {tuple(WORKING_LABELS.values())}))"

# Numbers parse several times faster than strings, so the string schema is only a fallback for quoted values.
_NUMERIC_RECORD_SCHEMA = (
    "metric: map<string, string>, timestamps: array<long>, values: array<double>"
)
_QUOTED_RECORD_SCHEMA = (
    "metric: map<string, string>, timestamps: array<long>, values: array<string>"
)
_UNQUOTED_VALUES = f"transform(object.values, text -> {parse_sample('text')}) AS values"
_PARSED_RECORD = f"""coalesce(
    {json_object("line_text", _NUMERIC_RECORD_SCHEMA)},
    {json_object("line_text", _QUOTED_RECORD_SCHEMA, f"struct(object.metric, object.timestamps, {_UNQUOTED_VALUES})")})"""

_PARSE_STATUS = f"""CASE WHEN record IS NULL THEN IF({is_json_object("line_text")}, 'incomplete', 'not_json')
                    WHEN record.metric IS NULL OR record.values IS NULL OR record.timestamps IS NULL
                         OR exists(record.timestamps, ms -> ms IS NULL) THEN 'incomplete'
                    WHEN size(record.values) != size(record.timestamps) THEN 'unequal'
                    ELSE 'record' END"""


@dataclass(frozen=True)
class ParsedDump:
    """A dump's valid records as chunks, with the rejected line count and the chunks' min and max timestamps."""

    chunks: DataFrame
    n_rejected: int
    first_ms: int | None
    last_ms: int | None


def drop_preamble(decoder_lines: DataFrame) -> DataFrame:
    return decoder_lines.where(f"NOT {IS_PREAMBLE}")


def parse_lines(lines: DataFrame, skip: str = "false") -> DataFrame:
    """Parse ``line_text`` and add a ``verdict``: 'record', one of `REJECT_REASONS`, or 'preamble' if ``skip`` is true.

    Valid records also get the chunk columns: the working labels, the full ``labels`` map and both arrays.
    """
    parsed = with_expensive_column(
        lines, "record", value_if(f"NOT ({skip})", _PARSED_RECORD)
    )
    return with_columns(
        with_expensive_column(
            parsed, "verdict", f"IF({skip}, 'preamble', {_PARSE_STATUS})"
        ),
        chunk_id="xxhash64(line_text)",
        **{column: f"record.metric['{key}']" for column, key in WORKING_LABELS.items()},
        labels="record.metric",
        timestamps="record.timestamps",
        sample_values="record.values",
    ).drop("record")


def parse_decoder_lines(decoder_lines: DataFrame) -> DataFrame:
    """Parse decoder output with `parse_lines`, keeping the raw text only for rejected lines.

    A few compressed files can hold a lot of text, so the input is repartitioned first if it has fewer files than cores.
    """
    parallelism = decoder_lines.sparkSession.sparkContext.defaultParallelism
    if 0 < len(decoder_lines.inputFiles()) < parallelism:
        decoder_lines = decoder_lines.repartition(parallelism, "output_id", "line_no")
    return drop_valid_record_text(parse_lines(decoder_lines, skip=IS_PREAMBLE))


def drop_valid_record_text(parsed: DataFrame) -> DataFrame:
    """Null out ``line_text`` on all but rejected lines, to avoid storing text that duplicates the parsed columns."""
    return with_columns(parsed, line_text=value_if(IS_REJECT, "line_text"))


def select_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the valid records from `parse_lines` as chunks."""
    return parsed.where(IS_RECORD).drop("verdict", "line_text")


def select_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines with their lineage columns and rejection ``reason``."""
    lineage_cols = [
        column
        for column in ("file_name", "block_id", "output_id", "line_no")
        if column in parsed.columns
    ]
    return parsed.where(IS_REJECT).selectExpr(
        *lineage_cols, "verdict AS reason", "line_text"
    )


def select_audit_columns(parsed: DataFrame) -> DataFrame:
    """Project parsed decoder lines to the columns that `summarize_parse_results` and `select_rejected_lines` need."""
    n_samples_expr = f"IF({IS_RECORD}, size(timestamps), 0) AS n_samples"
    return parsed.selectExpr(
        "block_id", "output_id", "line_no", "verdict", "line_text", n_samples_expr
    )


def summarize_parse_results(audit_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group the output of `select_audit_columns` by ``keys``, counting lines per verdict and valid records' samples."""
    return aggregate(
        audit_df,
        keys,
        n_lines="count(*)",
        **{
            f"n_{status}": f"count_if(verdict = '{status}')"
            for status in ("preamble", *REJECT_REASONS)
        },
        n_records=f"count_if({IS_RECORD})",
        n_samples="sum(n_samples)",
    )


def parse_and_stage_dump(
    lines: DataFrame, path: str, record_filter: Column
) -> ParsedDump:
    """Parse the lines once and stage them partitioned by verdict, storing rejected lines separately with their text.

    Only valid records matching ``record_filter`` are stored, with their ``series_id``. Later passes read Parquet.
    """
    filtered = parse_lines(lines).where(expr(IS_REJECT) | record_filter)
    rows, observation = observe_metrics(
        with_columns(
            drop_valid_record_text(filtered),
            series_id=SERIES_ID,
            other_labels=OTHER_LABELS_JSON,
        ).drop("labels"),
        n_rejected=f"count({value_if(IS_REJECT, '1')})",
        first_ms=f"min({value_if(IS_RECORD, 'array_min(timestamps)')})",
        last_ms=f"max({value_if(IS_RECORD, 'array_max(timestamps)')})",
    )
    table = Table(lines.sparkSession, path, ["verdict"], gather=False)
    table.replace(rows)
    dump = ParsedDump(select_valid_records(table.read(["record"])), **observation.get)
    log.info("%d lines are not records and were set aside in %s", dump.n_rejected, path)
    return dump


def serialize_records(chunks: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Serialize chunks to ``file_name`` and JSON ``line_text``, omitting null labels. The inverse of `parse_lines`."""
    fields = ", ".join(
        f"'{WORKING_LABELS.get(label, label)}', string({label})" for label in labels
    )
    metric = f"to_json(named_struct({fields}), map('ignoreNullFields', 'true'))"
    values = """replace(replace(to_json(sample_values), '"Infinity"', '"+Inf"'), '"-Infinity"', '"-Inf"')"""
    line = f"""concat('{{"metric":', {metric}, ',"values":', {values}, ',"timestamps":', to_json(timestamps), '}}')"""
    return chunks.selectExpr("file_name", f"{line} AS line_text")


def write_dumps(lines: DataFrame, path: str) -> int:
    """Overwrite the dumps at ``path`` and return the number of lines written.

    The output is partitioned by ``file_name`` and then ``block_id``, where those columns are present. This keeps
    blocks with identical bounds separate and lets multiple tasks write a large block.
    """
    partition_cols = [
        column for column in ("file_name", "block_id") if column in lines.columns
    ]
    if "block_id" in partition_cols:
        lines = with_columns(lines, block_id="url_encode(block_id)")
    compression = lines.sparkSession.conf.get(DUMP_COMPRESSION, "none")
    table = Table(
        lines.sparkSession,
        path,
        partition_cols,
        format="text",
        lineSep="\n",
        compression=compression,
    )
    return table.replace(lines.select("line_text", *partition_cols))


def read_dumps(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_text`` and ``file_name`` from `write_dumps` output or from a plain folder of dump files."""
    table = Table(spark, path)
    if not table.exists:
        raw_lines = spark.read.text(path, lineSep="\n")
        return raw_lines.selectExpr(
            "value AS line_text", f"{decode_path('_metadata.file_name')} AS file_name"
        )
    lines = table.read()
    return (
        with_columns(lines, block_id="url_decode(nvl(block_id, ''))")
        if "block_id" in lines.columns
        else lines
    )
