"""Read a Parquet table as a stream and pass its micro-batches to a tracker."""

from math import ceil
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugecast.sources.files import Folder
from gaugecast.sources.tables import Table

MAX_FILES_PER_BATCH = 1000

_PARTS_PER_BATCH = 4
_FILE_NAME = "_metadata.file_name"


class Tracker(Protocol):
    def update(self, rows: DataFrame, batch: int, /) -> None:
        """Process one micro-batch. The last batch may be replayed after a restart."""

    def result(self) -> DataFrame:
        """Return the cumulative result of all batches processed so far."""


def read_table_stream(
    source_df: DataFrame, path: str, staging_dir: str, n_batches: int = 3
) -> DataFrame:
    """Stream the columns of ``source_df`` from ``path``, reading existing files in about ``n_batches`` micro-batches.

    A folder is monitored in place. A single file, or a folder with only one file on the first run, would yield just
    one batch, so its rows are copied unchanged into smaller files under ``staging_dir`` that are reused on restart.
    """
    spark = source_df.sparkSession
    is_folder = Folder(spark, path).exists
    is_restart = Folder(spark, staging_dir).exists
    Folder(spark, staging_dir).create()
    if (
        not Table(spark, staging_dir).exists
        and not (is_folder and is_restart)
        and len(source_df.inputFiles()) == 1
    ):
        rows_per_file = ceil(source_df.count() / (n_batches * _PARTS_PER_BATCH))
        Table(spark, staging_dir, maxRecordsPerFile=str(rows_per_file)).replace(
            source_df.withColumn("origin", col(_FILE_NAME))
        )
    if not Table(spark, staging_dir).exists:
        return _read_folder_stream(source_df, path, n_batches)

    staged_df = Table(spark, staging_dir).read()
    stream = _read_folder_stream(
        staged_df.drop("origin"),
        unquote(staged_df.inputFiles()[0].rpartition("/")[0]),
        n_batches,
    )
    if not is_folder:
        return stream
    copied_files = [name for (name,) in staged_df.select("origin").take(1)]
    return stream.union(
        _read_folder_stream(source_df, path, n_batches).where(
            ~col(_FILE_NAME).isin(copied_files)
        )
    )


def process_available_batches(
    stream: DataFrame, tracker: Tracker, checkpoint: str
) -> DataFrame:
    """Pass all micro-batches available since the checkpoint to the tracker, and return its result."""
    _build_stream_writer(stream, tracker, checkpoint).trigger(
        availableNow=True
    ).start().awaitTermination()
    return tracker.result()


def start_stream(
    stream: DataFrame, tracker: Tracker, checkpoint: str, every: str = "1 minute"
) -> StreamingQuery:
    """Start a query that passes micro-batches to the tracker at trigger interval ``every`` until it is stopped."""
    return (
        _build_stream_writer(stream, tracker, checkpoint)
        .trigger(processingTime=every)
        .start()
    )


def _read_folder_stream(source_df: DataFrame, folder: str, n_batches: int) -> DataFrame:
    files_per_batch = min(
        max(ceil(len(source_df.inputFiles()) / n_batches), 1), MAX_FILES_PER_BATCH
    )
    reader = source_df.sparkSession.readStream.schema(source_df.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder).select(*source_df.columns)


def _build_stream_writer(
    stream: DataFrame, tracker: Tracker, checkpoint: str
) -> DataStreamWriter:
    return stream.writeStream.foreachBatch(tracker.update).option(
        "checkpointLocation", checkpoint
    )
