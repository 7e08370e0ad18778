"""Versioned tables: Parquet or text folders written by Spark, with a manifest that tracks the active ones."""

import json
import re
from collections import deque
from collections.abc import Callable, Collection, Sequence
from functools import reduce
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from gaugecast.frames import observe_metrics
from gaugecast.sources.files import Folder

CombineFn = Callable[[DataFrame], DataFrame]

# Number of versions in an append tier that triggers compaction into one version of the next tier.
VERSIONS_PER_FOLD = 16
# Number of subsequent commits for which a snapshot remains readable.
RETAINED_VERSIONS = 2

# Version folder prefixes: full overwrites, partial rewrites, and appends after 0, 1 and 2 compactions.
_CHANGES, _RETIRED = "_changes", "_retired"
_WHOLE = "version=v"
_REWRITTEN = f"{_CHANGES}/version=m"
_APPEND_TIER_PREFIXES = tuple(f"{_CHANGES}/version={tier}" for tier in "abc")
_VERSION_PATTERN = re.compile(rf"({_CHANGES}/)?version=[a-z]\d+-[0-9a-f]{{8}}")


class Table:
    """A file-based table with atomic commits.

    Each commit writes a new ``version=...`` folder and then publishes a small manifest listing the table's active
    folders. A job that fails before publishing the manifest leaves the table unchanged and can safely be rerun.
    Concurrent writers are not supported.

    After `replace`, any Parquet reader sees only the new rows at the path: the previous version is moved to
    ``_retired``, which readers ignore. Incremental changes are stored under ``_changes`` and require `read`. An
    instance deletes only the incremental changes that it has itself written and superseded.

    A commit may include a monotonically increasing ``batch`` ID. It is skipped if the table has already reached that
    ID, which makes replaying a streaming micro-batch idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        gather: bool = True,
        **options: str,
    ):
        """``options`` are passed to Spark's writer; ``format`` defaults to Parquet.

        With ``gather``, rows are rebalanced by partition column before writing. This produces fewer files while still
        splitting large partitions across tasks. Without it, every task writes its own file to each partition.
        """
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.partition_by = list(partition_by)
        self._gather = gather
        self._options = {"format": "parquet"} | options
        self._manifests = Folder(spark, f"{self.path}/_manifests")
        self._known = {"number": 0, "batch": -1, "folders": []}
        self._own_changes: set[str] = set()
        self._recent_states: deque[list[str]] = deque(maxlen=RETAINED_VERSIONS + 1)

    @property
    def exists(self) -> bool:
        return self._manifest()["number"] > 0

    @property
    def last_batch(self) -> int:
        """The highest committed batch ID, or -1 if there is none."""
        return self._manifest()["batch"]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the given values of the first partition column."""
        manifest = self._manifest()
        if not manifest["number"]:
            raise FileNotFoundError(f"nothing has been saved to {self.path}")
        return self._read(manifest, _list_manifest_folders(manifest, partitions))

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the entire table and return the number of rows written."""
        manifest = self._manifest()
        return self._commit(manifest, rows, _WHOLE, manifest["folders"])

    def replace_partition(self, rows: DataFrame, value: str) -> int:
        """Overwrite one partition and return the number of rows written."""
        manifest = self._manifest()
        partition_rows = rows.withColumn(self.partition_by[0], lit(value))
        return self._commit(
            manifest,
            partition_rows,
            _REWRITTEN,
            _list_manifest_folders(manifest, [value]),
        )

    def append(self, rows: DataFrame, batch: int | None = None) -> int:
        """Append the rows and return the number written. Small versions are periodically compacted into one."""
        manifest = self._manifest()
        if batch is not None and batch <= manifest["batch"]:
            return 0
        n_rows = self._commit(manifest, rows, _APPEND_TIER_PREFIXES[0], [], batch)
        for tier, next_tier in zip(
            _APPEND_TIER_PREFIXES, _APPEND_TIER_PREFIXES[1:], strict=False
        ):
            folders = [
                folder for folder in self._known["folders"] if folder.startswith(tier)
            ]
            if len(set(map(_extract_version, folders))) >= VERSIONS_PER_FOLD:
                self._commit(
                    self._known, self._read(self._known, folders), next_tier, folders
                )
        return n_rows

    def merge(
        self, updates: DataFrame, combine_fn: CombineFn, batch: int | None = None
    ) -> None:
        """Rewrite only the affected partitions, applying ``combine_fn`` to the union of their rows and the updates.

        The updates are scanned twice: once to find the affected partitions and once to write them.
        """
        manifest = self._manifest()
        if batch is not None and batch <= manifest["batch"]:
            return
        affected_folders = (
            _list_manifest_folders(manifest, self.partitions_of(updates))
            if manifest["folders"]
            else []
        )
        rows = (
            self._read(manifest, affected_folders).unionByName(updates)
            if affected_folders
            else updates
        )
        self._commit(manifest, combine_fn(rows), _REWRITTEN, affected_folders, batch)

    def compact(self, combine_fn: CombineFn = lambda rows: rows) -> None:
        """Compact the table into a single version. The batch ID is preserved, so replays are still detected."""
        manifest = self._manifest()
        self._commit(manifest, combine_fn(self.read()), _REWRITTEN, manifest["folders"])

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct values of the first partition column in ``rows``, one per folder. None may be null."""
        return {
            value
            for (value,) in rows.selectExpr(f"string({self.partition_by[0]})")
            .distinct()
            .collect()
        }

    def superseded_folders(self) -> list[str]:
        """List the folders the table no longer references. A retention job may delete them when no writer is active."""
        versions = [
            version
            for place in ("", f"{_CHANGES}/", f"{_RETIRED}/")
            for version in self._versions_in(place)
        ]
        all_folders = {
            folder
            for version in versions
            for folder in self._partition_folders(version) or [version]
        }
        return sorted(
            f"{self.path}/{folder}"
            for folder in all_folders - set(self._manifest()["folders"])
        )

    def _versions_in(self, place: str) -> list[str]:
        names = Folder(self.spark, f"{self.path}/{place}").entries()
        return [place + name for name in names if _VERSION_PATTERN.fullmatch(name)]

    def _partition_folders(self, version: str) -> list[str]:
        entries = Folder(self.spark, f"{self.path}/{version}").entries()
        return sorted(f"{version}/{name}" for name in entries if "=" in name)

    def _manifest(self) -> dict:
        """Return the latest manifest using exponential search, which relies on manifests being numbered without gaps."""
        number, stride = self._known["number"], 1
        while stride:
            found = self._manifests.contains(_manifest_name(number + stride))
            number, stride = (
                (number + stride, 2 * stride) if found else (number, stride // 2)
            )
        if number > self._known["number"]:
            self._known = json.loads(self._manifests.read_text(_manifest_name(number)))
        return self._known

    def _read(self, manifest: dict, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        if not folders:
            return self.spark.range(0).select(
                *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
            )
        paths_by_base: dict[str, list[str]] = {}
        for folder in folders:
            paths_by_base.setdefault(
                f"{self.path}/{folder.partition('version=')[0]}", []
            ).append(f"{self.path}/{folder}")
        options = {"schema": schema} | manifest["options"]
        dfs = (
            self.spark.read.load(paths, basePath=base, **options)
            for base, paths in paths_by_base.items()
        )
        return reduce(DataFrame.union, dfs).drop("version")

    def _commit(
        self,
        manifest: dict,
        rows: DataFrame,
        kind: str,
        superseded: list[str],
        batch: int | None = None,
    ) -> int:
        number = manifest["number"] + 1
        version = f"{kind}{number}-{uuid4().hex[:8]}"
        if self.partition_by and self._gather:
            rows = rows.hint("rebalance", *self.partition_by)
        rows, observation = observe_metrics(rows, n="count(*)")
        rows.write.save(
            f"{self.path}/{version}", partitionBy=self.partition_by, **self._options
        )

        added_folders = (
            self._partition_folders(version) if self.partition_by else [version]
        )
        new_manifest = {
            "number": number,
            "batch": manifest["batch"] if batch is None else batch,
            "folders": sorted(set(manifest["folders"]) - set(superseded))
            + added_folders,
            "options": self._options,
            "schema": rows.schema.jsonValue(),
        }
        self._manifests.publish_text(_manifest_name(number), json.dumps(new_manifest))
        self._known = new_manifest
        if kind == _WHOLE:
            self._retire_all_but(version)
        else:
            self._own_changes.update(added_folders or [version])
        self._remove_own_leftovers()
        return observation.get["n"]

    def _retire_all_but(self, current_version: str) -> None:
        """Move all other top-level versions to ``_retired``, including any orphaned by an interrupted job."""
        for version in set(self._versions_in("")) - {current_version}:
            Folder(self.spark, f"{self.path}/{version}").move_into(
                Folder(self.spark, f"{self.path}/{_RETIRED}")
            )

    def _remove_own_leftovers(self) -> None:
        self._recent_states.append(self._known["folders"])
        retained_folders = set().union(*self._recent_states)
        versions_in_use = set(map(_extract_version, retained_folders))
        for folder in self._own_changes - retained_folders:
            expired_folder = (
                folder
                if _extract_version(folder) in versions_in_use
                else _extract_version(folder)
            )
            Folder(self.spark, f"{self.path}/{expired_folder}").remove()
        self._own_changes &= retained_folders


def save(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options
) -> DataFrame:
    """Overwrite the `Table` at ``path`` and return a DataFrame that reads the saved rows."""
    table = Table(rows.sparkSession, path, partition_by, **options)
    table.replace(rows)
    return table.read()


def _manifest_name(number: int) -> str:
    return f"{number:010d}.json"


def _list_manifest_folders(
    manifest: dict, partitions: Collection[str] | None
) -> list[str]:
    folders = manifest["folders"]
    return [
        folder
        for folder in folders
        if partitions is None or unquote(folder.rpartition("=")[2]) in partitions
    ]


def _extract_version(folder: str) -> str:
    return _VERSION_PATTERN.match(folder)[0]
