import json

import pytest
from pyspark.errors import AnalysisException

from gaugecast.sources import importing
from gaugecast.sources.inputs import read_input
from gaugecast.sources.tables import Table
from tests.support import assert_same_rows, naive_utc_at, settings, tuples


def test_decoder_lines_are_numbered_across_file_splits(cramped, tmp_path):
    line_counts = {"B1.txt": 400, "B1.again.txt": 5, "B 2.txt": 1}
    (tmp_path / "outputs").mkdir()
    for name, n_lines in line_counts.items():
        (tmp_path / "outputs" / name).write_text(
            "".join(f"line {k}\n" for k in range(1, n_lines + 1))
        )
    with settings(cramped, {"spark.sql.files.maxPartitionBytes": 500}):
        importing.import_decoder_outputs(cramped, f"{tmp_path}/outputs", str(tmp_path))

    lines = read_input(cramped, str(tmp_path), "decoder_lines")
    expected = [
        (name.split(".")[0], k, f"line {k}")
        for name, n in line_counts.items()
        for k in range(1, n + 1)
    ]
    assert_same_rows(lines.drop("output_id"), expected)
    assert lines.select("output_id").distinct().count() == 3


def test_import_dumps_writes_chunks_and_samples(spark, tmp_path):
    label_sets = [
        {"__name__": "up", "device": "a"},
        {"device": "a", "__name__": "up"},
        {"__name__": "up", "id": "/b"},
    ]
    records = [
        json.dumps({"metric": labels, "values": [1], "timestamps": [1709510400500]})
        for labels in label_sets
    ]
    (tmp_path / "dump.json").write_text(
        "\n".join(["not a record", records[0], *records])
    )
    importing.import_dumps(spark, f"{tmp_path}/dump.json", str(tmp_path))

    chunks, samples = (
        read_input(spark, str(tmp_path), name)
        for name in ("series_chunks", "metric_samples")
    )
    assert_same_rows(
        chunks.select("metric", "device", "cgroup"),
        [("up", "a", None)] * 3 + [("up", None, "/b")],
    )
    assert chunks.select("chunk_id").distinct().count() == 4
    counts_per_series = (
        samples.groupBy("series_id", "ts", "value").count().drop("series_id")
    )
    assert tuples(counts_per_series) == [
        (naive_utc_at(0), 1.0, 1),
        (naive_utc_at(0), 1.0, 3),
    ]
    assert tuples(Table(spark, tmp_path / "quarantine").read()) == [
        ("dump.json", "not_json", "not a record")
    ]


def test_import_does_not_overwrite_existing_table(spark, tmp_path):
    (tmp_path / "store" / "B1").mkdir(parents=True)
    (tmp_path / "store" / "B1" / "meta.json").write_text("{}")
    importing.import_block_store(spark, f"{tmp_path}/store", str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        importing.import_block_store(spark, f"{tmp_path}/store", str(tmp_path))
    assert tuples(read_input(spark, str(tmp_path), "block_entries")) == [
        ("B1", True, "{}")
    ]
