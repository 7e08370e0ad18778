import json
from datetime import datetime

import pandas as pd
import pytest

from gaugecast.operators import chunks, labels
from gaugecast.operators.blocks import block_catalog
from gaugecast.plans import ingest
from gaugecast.session import DUMP_COMPRESSION
from gaugecast.sources import dumps
from gaugecast.sources.block_store import write_entries, read_entries
from gaugecast.sources.extracts import read_extract
from gaugecast.sources.inputs import read_input
from gaugecast.sources.tables import Table
from tests.support import (
    assert_same_rows,
    at,
    to_dicts,
    make_df,
    naive_utc_at,
    run_sql,
    settings,
    tuples,
)

INF = float("inf")
VALID_LINE = '{"metric": {"__name__": "up"}, "values": [1], "timestamps": [5]}'

# Synthetic lines, most of them deliberately malformed, mapped to their expected parse status.
EXPECTED_STATUSES = {
    VALID_LINE: "record",
    f"\t{VALID_LINE} \r": "record",
    '{"extra": [1], "timestamps": [], "values": [], "metric": {}}': "record",
    VALID_LINE.replace("[1]", "[1, 2]"): "unequal",
    VALID_LINE.replace("[5]", "[5.0]"): "incomplete",
    VALID_LINE.replace("[1]", '"1"'): "incomplete",
    VALID_LINE.replace('{"__name__": "up"}', "[]"): "incomplete",
    VALID_LINE.replace("[1]", "[NaN]"): "not_json",
    VALID_LINE.replace("[1]", "[+Inf]"): "not_json",
    VALID_LINE.replace("[1]", "[01]"): "not_json",
    VALID_LINE.replace("[1]", "[1,]"): "not_json",
    VALID_LINE.replace('"up"', "NaN"): "not_json",
    VALID_LINE.replace("up", r"\q"): "not_json",
    VALID_LINE.replace('"', "'"): "not_json",
    VALID_LINE[:-1]: "not_json",
    VALID_LINE[:-2]: "not_json",
    f"{VALID_LINE},{VALID_LINE}": "not_json",
    f"{VALID_LINE}]}}": "not_json",
    f'{VALID_LINE}],"seal":0}} junk': "not_json",
}


def test_lines_are_validated_as_strict_json(spark):
    parsed = dumps.parse_lines(
        make_df(spark, [(line,) for line in EXPECTED_STATUSES], "line_text string")
    )
    assert dict(tuples(parsed.select("line_text", "verdict"))) == EXPECTED_STATUSES


def test_sample_values_parse_identically_in_mixed_and_single_element_arrays(spark):
    raw_values = [
        1,
        "2.5",
        -1e-3,
        10**30,
        "+Inf",
        "-Inf",
        "NaN",
        None,
        "inf",
        "Infinity",
        "1d",
        "",
        True,
        [1],
    ]
    arrays = [raw_values, *([raw_value] for raw_value in raw_values)]
    lines = [
        (json.dumps({"metric": {}, "values": values, "timestamps": [0] * len(values)}),)
        for values in arrays
    ]
    mixed, *singles = to_dicts(
        dumps.select_valid_records(
            dumps.parse_lines(make_df(spark, lines, "line_text string"))
        )
    )
    assert mixed["sample_values"] == [1, 2.5, -1e-3, 1e30, INF, -INF, *[None] * 8]
    assert [record["sample_values"][0] for record in singles] == mixed["sample_values"]


def test_samples_round_trip_through_dumps(spark, tmp_path):
    values = [0.1 + 0.2, 1e-320, 1.7976931348623157e308, INF, -INF, None, 3.0, 3.0]
    rows = [
        (pod, at(3600 * (k // 2)), value)
        for pod in ('a"\\\n é', None)
        for k, value in enumerate(values)
    ]
    samples = make_df(spark, rows, "pod string, ts timestamp, value double")
    dumps.write_dumps(
        dumps.serialize_records(chunks.pack_blocks(samples, ["pod"], []), ["pod"]),
        tmp_path,
    )
    lines = dumps.read_dumps(spark, tmp_path)
    assert lines.where("startswith(line_text, '{\"metric\":{},')").count() == 2
    assert tuples(lines.select("file_name").distinct())[0] == (
        "20240304 000000-20240304 020000.json",
    )
    restored = chunks.unpack(dumps.select_valid_records(dumps.parse_lines(lines)))
    assert_same_rows(restored.select(*samples.columns), samples, tolerance=0)


def test_reads_plain_dump_directory_as_one_table(spark, tmp_path):
    for name in (
        "20240304 000000-20240304 020000.json",
        "20240304 020000-20240304 040000.json",
        "copy+1.json",
    ):
        (tmp_path / name).write_text(f"{VALID_LINE}\n{VALID_LINE}\n")
    records = dumps.select_valid_records(
        dumps.parse_lines(dumps.read_dumps(spark, str(tmp_path)))
    )
    assert tuples(chunks.file_ranges(records))[1:] == [
        (
            "20240304 020000-20240304 040000.json",
            naive_utc_at(7200),
            naive_utc_at(14400),
            2,
            naive_utc_at(0),
            naive_utc_at(14400),
        ),
        ("copy+1.json", None, None, 2, naive_utc_at(0), naive_utc_at(14400)),
    ]


def test_rejected_lines_are_quarantined_with_source_location(spark, odd, tmp_path):
    ingest.audit_dump_lines(spark, odd, tmp_path)
    sql = """SELECT block_id, output_id, line_no, verdict, line_text FROM {{lines}}
             WHERE verdict NOT IN ('record', 'preamble')"""
    assert_same_rows(Table(spark, tmp_path / "quarantine").read(), run_sql(odd, sql))


def test_flatten_creates_one_column_per_label(spark, tmp_path):
    records = make_df(
        spark,
        [({"pod": "a", "Pod": "b"},), ({"x.y": "c"},)],
        "labels map<string, string>",
    )
    flat = labels.flatten(records)
    Table(spark, tmp_path).replace(flat)
    assert flat.columns == ["metric_Pod", "metric_pod~2", "metric_x.y"]
    assert_same_rows(
        Table(spark, tmp_path).read(), [("b", "a", None), (None, None, "c")]
    )
    assert labels.drop_null_columns(flat.where("metric_Pod IS NULL")).columns == [
        "metric_x.y"
    ]
    assert labels.drop_null_columns(flat.limit(0)).columns == flat.columns


def test_flatten_labels_saves_all_labels_and_records(spark, odd, tmp_path):
    statistics = to_dicts(ingest.flatten_labels(spark, odd, tmp_path))
    flat = Table(spark, tmp_path / "records").read().toArrow()
    assert flat.column_names[:4] == [
        "output_id",
        "line_no",
        "timestamps",
        "sample_values",
    ]
    null_counts = {
        name.removesuffix("~2"): flat[name].null_count for name in flat.column_names[4:]
    }
    assert null_counts == {row["column_name"]: row["n_null"] for row in statistics}
    assert len(flat) == statistics[0]["n_filled"] + statistics[0]["n_null"]


def test_label_keys_are_not_truncated_at_high_cardinality(spark):
    records = spark.range(10_050).selectExpr(
        "map('pod', 'a', string(id), 'b') AS labels"
    )
    assert len(labels.label_keys(records)) == 10_051


def test_dumps_can_be_compressed(spark, tmp_path):
    with settings(spark, {DUMP_COMPRESSION: "gzip"}):
        dumps.write_dumps(make_df(spark, [(VALID_LINE,)], "line_text string"), tmp_path)
    assert list(tmp_path.rglob("*.gz")) and tuples(
        dumps.read_dumps(spark, tmp_path)
    ) == [(VALID_LINE,)]


def test_catalog_lists_block_store_directories(spark, tmp_path):
    for name in ("B[1]", ".ipynb_checkpoints"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "meta.json").write_text(
            '{\n"minTime": 1686060000999,\n"maxTime": 1686067200000\n}'
        )
    (tmp_path / "wal").mkdir()
    (tmp_path / "lock").touch()
    catalog = block_catalog(read_entries(spark, str(tmp_path))).select(
        "block_id", "readable", "file_name"
    )
    assert tuples(catalog) == [
        ("B[1]", True, "20230606 140000-20230606 160000.json"),
        ("wal", False, None),
    ]


def test_block_store_without_metadata_has_no_readable_blocks(spark, tmp_path):
    (tmp_path / "wal").mkdir()
    assert tuples(
        block_catalog(read_entries(spark, str(tmp_path))).select("block_id", "readable")
    ) == [("wal", False)]


def test_write_entries_only_writes_inside_target_directory(spark, odd, tmp_path):
    entries = read_input(spark, odd, "block_entries")
    write_entries(entries, str(tmp_path / "my copy"))
    assert [path.name for path in tmp_path.iterdir()] == ["my copy"]
    assert_same_rows(
        read_entries(spark, str(tmp_path / "my copy")).where("is_dir"),
        entries.where("is_dir"),
    )


@pytest.mark.parametrize("unit", ["ns", "us"])
def test_reads_extract_written_by_pandas(spark, tmp_path, unit):
    timestamp = datetime(2024, 3, 10, 2, 30)
    times = pd.Series([timestamp], dtype=f"datetime64[{unit}]")
    pd.DataFrame({"date_col": times, "values": [3], "container": ["abc"]}).to_parquet(
        tmp_path / "old.parquet"
    )
    with settings(spark, {"spark.sql.legacy.parquet.nanosAsLong": False}):
        rows = to_dicts(read_extract(spark, str(tmp_path / "old.parquet")))
        assert spark.conf.get("spark.sql.legacy.parquet.nanosAsLong").lower() == "false"
    assert rows == [{"short_name": "abc", "ts": timestamp, "value": 3.0}]
