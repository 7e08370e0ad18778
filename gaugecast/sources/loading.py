"""Incremental, idempotent sample loads that are safe to rerun or to resume after an interruption."""

import logging

from pyspark.sql import DataFrame, SparkSession

from gaugecast.frames import aggregate
from gaugecast.functions.times import utc_day
from gaugecast.functions.values import is_finite
from gaugecast.operators.joins import Lookup
from gaugecast.session import run_concurrently
from gaugecast.sources import dumps
from gaugecast.sources.extracts import to_sample_rows
from gaugecast.sources.tables import Table
from gaugecast.workspace import cached

log = logging.getLogger(__name__)


def append_lines(
    lines: DataFrame, samples: Table, quarantine: Table, batch: int
) -> None:
    """Parse decoder lines once, append rejected lines to ``quarantine``, then append sample rows to ``samples``."""
    with cached(dumps.parse_decoder_lines(lines)) as parsed:
        n_rejected = quarantine.append(dumps.select_rejected_lines(parsed), batch)
        rows = to_sample_rows(
            dumps.select_valid_records(parsed),
            ["block_id", "output_id"],
            gather=bool(samples.partition_by),
        )
        n_samples = samples.append(rows, batch)
    log.info(
        "batch %d: stored %d samples, set aside %d lines", batch, n_samples, n_rejected
    )


class IncrementalOutputLoader:
    """Loads each decoder output exactly once. An output must be complete when it first appears in the input.

    The ``ledger`` acts as a write-ahead log: each run records its new output IDs there before writing their data. If
    it fails in between, the next run completes the pending load with the same outputs before processing newer ones.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.ledger = Table(spark, f"{path}/ledger", ["run"], gather=False)
        self.samples = Table(spark, f"{path}/samples")
        self.quarantine = Table(spark, f"{path}/quarantine")

    def load(self, lines: DataFrame) -> int:
        """Given all decoder lines received so far, load the new outputs and return their count."""
        if self.ledger.last_batch > self.samples.last_batch:
            self._store(lines, self.ledger.last_batch)

        new_outputs = lines.select("output_id").distinct()
        if self.ledger.exists:
            new_outputs = new_outputs.join(self.ledger.read(), "output_id", "left_anti")
            if new_outputs.isEmpty():
                return 0
        run_id = self.ledger.last_batch + 1
        n_outputs = self.ledger.append(
            new_outputs.selectExpr("output_id", f"{run_id}L AS run"), run_id
        )
        self._store(lines, run_id)
        return n_outputs

    def _store(self, lines: DataFrame, run_id: int) -> None:
        pending = Lookup(self.ledger.read([str(run_id)]), ["output_id"])
        append_lines(
            pending.join(lines.where(pending.key_range), "left_semi"),
            self.samples,
            self.quarantine,
            run_id,
        )


class LatestValueTable:
    """A table holding the most recently loaded value per series and timestamp, with ties broken by the largest value.

    It is partitioned by day, and a merge rewrites only the affected partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.samples = Table(spark, f"{path}/samples", ["day"])
        self.quarantine = Table(spark, f"{path}/quarantine", ["load"], gather=False)

    def merge(self, rows: DataFrame, load_name: str) -> int:
        """Upsert one load and return the number of rows quarantined for a null or non-finite value.

        Quarantined rows are stored in the ``load_name`` partition, which is overwritten if the load is merged again.
        """
        is_valid = f"coalesce({is_finite('value')}, false)"
        updates = rows.where(is_valid).selectExpr(
            "series_id", "ts", "value", "loaded_at", f"{utc_day('ts')} AS day"
        )
        n_invalid, _ = run_concurrently(
            rows.sparkSession,
            lambda: self.quarantine.replace_partition(
                rows.where(f"NOT {is_valid}"), load_name
            ),
            lambda: self.samples.merge(updates, self._keep_latest),
        )
        log.info(
            "load %s: set aside %d rows without a finite value", load_name, n_invalid
        )
        return n_invalid

    @staticmethod
    def _keep_latest(rows: DataFrame) -> DataFrame:
        latest = aggregate(
            rows, ["series_id", "ts", "day"], winner="max(struct(loaded_at, value))"
        )
        return latest.select(
            "series_id", "ts", "winner.value", "winner.loaded_at", "day"
        )
