from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from gaugecast.frames import aggregate
from gaugecast.sources import tables
from gaugecast.sources.tables import Table
from gaugecast.workspace import ScratchScope, get_shared_root, stage
from tests.support import make_df, tuples

TABLE_SCHEMA = "part string, n long"


def add_up(rows):
    return aggregate(rows, ["part"], n="sum(n)")


def content(table: Table) -> list[tuple]:
    return tuples(table.read().select("part", "n"))


def test_replace_hides_old_rows_from_all_readers_without_deleting_them(spark, tmp_path):
    table = Table(spark, tmp_path, ["part"])
    assert table.replace(make_df(spark, [("a", 1), ("b", 2)], TABLE_SCHEMA)) == 2
    Table(spark, tmp_path, ["part"]).replace(make_df(spark, [("007", 3)], TABLE_SCHEMA))
    assert content(Table(spark, tmp_path)) == [("007", 3)]
    for raw_table in (spark.read.parquet(str(tmp_path)), pq.read_table(tmp_path)):
        assert tuples(raw_table.select(["n"])) == [(3,)]
    assert table.superseded_folders() == sorted(
        map(str, tmp_path.glob("_retired/version=v1-*/part=*"))
    )
    assert spark.read.parquet(*table.superseded_folders()).count() == 2


def test_auto_compaction_limits_change_dirs_and_preserves_files_from_other_runs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "VERSIONS_PER_FOLD", 3)
    Table(spark, tmp_path / "merged", ["part"]).append(
        make_df(spark, [("a", 100)], TABLE_SCHEMA)
    )
    (other_run_file,) = tmp_path.glob("merged/_changes/*/*/*.parquet")
    merged, appended = (
        Table(spark, tmp_path / name, ["part"]) for name in ("merged", "appended")
    )
    appended.replace(make_df(spark, [("b", 0)], TABLE_SCHEMA))
    for batch_id in range(11):
        previous_df = merged.read()
        merged.merge(make_df(spark, [("a", 1)], TABLE_SCHEMA), add_up, batch_id)
        appended.append(make_df(spark, [("a", batch_id)], TABLE_SCHEMA), batch_id)
    assert content(merged) == [("a", 111)] and tuples(previous_df.select("n")) == [
        (110,)
    ]
    assert (
        set(content(appended)) == {("b", 0), *(("a", n) for n in range(11))}
        and appended.read().count() == 12
    )
    assert [
        len(list(tmp_path.glob(f"{name}/_changes/*")))
        for name in ("merged", "appended")
    ] == [4, 3]
    assert other_run_file.exists()


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.append(make_df(spark, [("a", 1)], TABLE_SCHEMA), batch=0)
    with pytest.raises(PySparkException):
        table.append(
            spark.range(9).selectExpr(
                "'b' AS part", "IF(id = 8, raise_error('lost'), id) AS n"
            ),
            batch=1,
        )
    assert (content(table), table.last_batch) == ([("a", 1)], 0)


def test_merge_skips_replayed_batches(spark, tmp_path):
    for batch_id in (0, 1, 1, 0, 2, 3, 4):
        Table(spark, tmp_path, ["part"]).merge(
            make_df(spark, [("a:b", 1)], TABLE_SCHEMA), add_up, batch_id
        )
    assert content(Table(spark, tmp_path)) == [("a:b", 5)]


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = Table(spark, tmp_path, ["part"])
    table.merge(make_df(spark, [("a", 1), ("b", 2)], TABLE_SCHEMA), add_up)
    original_files = table.read(["a"]).inputFiles()
    table.merge(make_df(spark, [("b", 5), ("c", 7)], TABLE_SCHEMA), add_up)
    assert content(table) == [("a", 1), ("b", 7), ("c", 7)]
    assert table.read(["a"]).inputFiles() == original_files
    assert [Path(folder).name for folder in table.superseded_folders()] == ["part=b"]


def test_compaction_preserves_rows_and_batch_id(spark, tmp_path):
    table = Table(spark, tmp_path, ["part"])
    for batch_id in range(3):
        table.append(make_df(spark, [("a", batch_id)], TABLE_SCHEMA), batch_id)
    table.compact()
    assert table.append(make_df(spark, [("a", 2)], TABLE_SCHEMA), batch=2) == 0
    assert content(table) == [("a", 0), ("a", 1), ("a", 2)]
    assert len(table.read().inputFiles()) == 1


def test_write_conflict_rejects_later_commit(spark, tmp_path):
    def simulate_concurrent_write(rows):
        Table(spark, tmp_path, ["part"]).append(
            make_df(spark, [("fast", 1)], TABLE_SCHEMA)
        )
        return rows

    with pytest.raises(FileExistsError):
        Table(spark, tmp_path, ["part"]).merge(
            make_df(spark, [("slow", 1)], TABLE_SCHEMA), simulate_concurrent_write
        )
    assert content(Table(spark, tmp_path)) == [("fast", 1)]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path).read()


def test_stage_writes_under_shared_root(spark):
    shared_root = get_shared_root(spark).rpartition(":")[2]
    assert all(
        shared_root in path for path in stage(spark.range(3), "numbers").inputFiles()
    )


def test_scratch_scope_deletes_intermediates_and_keeps_result(spark):
    with ScratchScope(spark) as outer:
        with ScratchScope(spark) as inner:
            staged_dfs = [stage(spark.range(3), "numbers")]
            staged_dfs.append(inner.keep(staged_dfs[-1], "numbers"))
        staged_dfs.append(outer.keep(staged_dfs[-1], "numbers"))
    assert [Path(urlparse(df.inputFiles()[0]).path).exists() for df in staged_dfs] == [
        False,
        False,
        True,
    ]
    assert staged_dfs[-1].count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_has_no_local_fallback_on_cluster(master):
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = master
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(mock_spark)
