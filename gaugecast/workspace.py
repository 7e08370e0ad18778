"""Staging and scratch folders on storage shared by all executors."""

import atexit
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import cache
from tempfile import TemporaryDirectory
from typing import Self
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from gaugecast.frames import observe_metrics
from gaugecast.sources.files import Folder

SHARED_FOLDER_KEY = "spark.checkpoint.dir"

# A staged row can hold megabytes of arrays, so row groups are kept small and their size is checked early.
_STAGING_OPTIONS = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "4",
}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)
_staging_folders: dict[str, str] = {}


def get_shared_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_KEY, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_KEY} to a folder that all executors can reach"
        )
    return f"file://{_get_local_temp_dir().name}"


def unique_folder_path(spark: SparkSession, label: str) -> str:
    """Return a path under the shared root that is unique across runs."""
    return f"{get_shared_root(spark)}/gaugecast/{unique_name(label)}"


def unique_name(label: str) -> str:
    return f"{label}-{uuid4().hex[:12]}"


def stage(rows: DataFrame, label: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame to shared storage and read it back, so the result survives executor loss.

    The files are deleted when the enclosing `ScratchScope` exits, or at process exit if there is none.
    """
    return _stage_to_folder(_scratch_folder.get(), rows, label, partition_by)


def stage_with_metrics(
    rows: DataFrame, label: str, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Like `stage`, but also return aggregate metrics computed in the same pass."""
    rows, observation = observe_metrics(rows, **aggregates)
    return stage(rows, label), observation.get


class ScratchScope:
    """Context manager that deletes the data staged within it on exit, except for data staged with `keep`.

    Within the scope, Spark deletes each query's shuffle files as soon as it ends, unless configured otherwise.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = f"{_get_staging_folder(spark)}/{unique_name('scratch')}"
        self._outer_folder = _scratch_folder.get()
        self._frees_shuffles = spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None

    def __enter__(self) -> Self:
        _scratch_folder.set(self._folder)
        if self._frees_shuffles:
            self._spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        return self

    def keep(self, rows: DataFrame, label: str) -> DataFrame:
        return _stage_to_folder(self._outer_folder, rows, label)

    def __exit__(self, *error) -> None:
        _scratch_folder.set(self._outer_folder)
        if self._frees_shuffles:
            self._spark.conf.unset(_SHUFFLE_CLEANUP_KEY)
        Folder(self._spark, self._folder).remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Lineage is preserved, so lost partitions can be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _stage_to_folder(
    folder: str | None, rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    spark = rows.sparkSession
    path = f"{folder or _get_staging_folder(spark)}/{unique_name(label)}"
    rows.write.options(**_STAGING_OPTIONS).parquet(
        path, partitionBy=list(partition_by) or None
    )
    return spark.read.schema(rows.schema).parquet(path)


def _get_staging_folder(spark: SparkSession) -> str:
    """Return this process's private staging folder under the shared root."""
    root = get_shared_root(spark)
    if root not in _staging_folders:
        _staging_folders[root] = path = unique_folder_path(spark, "staged")
        atexit.register(_remove_unless_disconnected, Folder(spark, path))
    return _staging_folders[root]


def _remove_unless_disconnected(folder: Folder) -> None:
    with suppress(Py4JError, ConnectionError):
        folder.remove()


@cache
def _get_local_temp_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="gaugecast-", ignore_cleanup_errors=True)
