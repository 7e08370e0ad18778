"""Read and write a block store as a directory tree: one directory per block, each with a ``meta.json``."""

import re
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from gaugecast.functions.text import decode_path
from gaugecast.sources.files import Folder

META_FILE = "meta.json"

_WILDCARD = re.compile(r"[*?\[\]{}\\]")

# Names come from input data, so URL-encode them. Empty or all-dot names also need a prefix to prevent path traversal.
_ESCAPED_ENTRY_NAME = """concat(IF(replace(entry_name, '.') = '', '%00', ''),
                       replace(replace(url_encode(entry_name), '+', '%20'), '*', '%2A'))"""


def read_entries(spark: SparkSession, root: str) -> DataFrame:
    """List a block store's entries as ``entry_name``, ``is_dir`` and raw ``meta_json`` (null if the file is missing).

    Names that were percent-encoded by `write_entries` are decoded.
    """
    folder = Folder(spark, root)
    if not folder.exists:
        raise FileNotFoundError(f"there is no block store at {root}")
    entries = folder.entries()
    meta_paths = folder.matches(f"*/{META_FILE}")
    meta_files = spark.read.text(
        [_WILDCARD.sub(r"\\\g<0>", path) for path in meta_paths], wholetext=True
    )
    # Track file existence separately, because reading an empty file produces no row.
    folders_with_meta = {path.split("/")[-2] for path in meta_paths}
    columns = {
        "folder": list(entries),
        "entry_name": [unquote(name).removeprefix("\0") for name in entries],
        "is_dir": list(entries.values()),
        "has_file": [name in folders_with_meta for name in entries],
    }
    schema = "folder string, entry_name string, is_dir boolean, has_file boolean"
    parent_folder = decode_path("element_at(split(_metadata.file_path, '/'), -2)")
    meta_contents = meta_files.selectExpr(f"{parent_folder} AS folder", "value")
    listing = spark.createDataFrame(pa.table(columns), schema).join(
        meta_contents, "folder", "left"
    )
    return listing.selectExpr(
        "entry_name", "is_dir", "IF(has_file, nvl(value, ''), NULL) AS meta_json"
    )


def write_entries(entries: DataFrame, root: str) -> None:
    """Write a listing as a directory tree under ``root``. Writes run on executors and are idempotent, so retries are safe."""
    folder = Folder(entries.sparkSession, root)
    folder.create()
    uri = folder.uri.replace("s3a://", "s3://", 1)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            for entry in batch.to_pylist():
                path = f"{base_path}/{entry['name']}"
                if entry["is_dir"]:
                    filesystem.create_dir(path)
                    if entry["meta_json"] is None:
                        continue
                    path = f"{path}/{META_FILE}"
                with filesystem.open_output_stream(path, compression=None) as file:
                    file.write((entry["meta_json"] or "").encode())
            yield batch.select(["name"])

    escaped_entries = entries.selectExpr(
        f"{_ESCAPED_ENTRY_NAME} AS name", "is_dir", "meta_json"
    )
    escaped_entries.mapInArrow(write_partition, "name string").write.save(
        format="noop", mode="append"
    )
