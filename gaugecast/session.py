"""SparkSession defaults, library configuration and concurrent execution of actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from math import ceil

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

APPLICATION = "spark.gaugecast.application"
ROWS_PER_TASK = "spark.gaugecast.rowsPerTask"
ROWS_PER_SORT = "spark.gaugecast.rowsPerSort"
BROADCAST_BYTES = "spark.gaugecast.broadcastBytes"
EXACT_REPORTS = "spark.gaugecast.exactReports"
DUMP_COMPRESSION = "spark.gaugecast.dumpCompression"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Samples compress to a few bytes each, so even small files and shuffles are worth partitioning across cores.
# Listing a local disk is faster than launching a listing job. The JVM is tuned for throughput over short GC pauses.
_LOCAL_DEFAULTS = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}


def rows_per_task(spark: SparkSession) -> int:
    """Return the number of rows per key that one task can safely process. Only keys above this threshold are split."""
    return int(spark.conf.get(ROWS_PER_TASK, "100000"))


def max_rows_per_sort_task(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows to sort in one task."""
    return int(spark.conf.get(ROWS_PER_SORT, "500000"))


def estimate_sort_partitions(spark: SparkSession, n_rows: int) -> int | None:
    """Return a partition count for sorting ``n_rows``, or None to let Spark choose if they fit in one task.

    The count is a multiple of the default parallelism, sized for at most `max_rows_per_sort_task` rows per task.
    Spark sizes tasks by compressed bytes, but samples need many times more memory once decompressed for sorting.
    """
    max_rows = max_rows_per_sort_task(spark)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        parallelism * ceil(n_rows / (max_rows * parallelism))
        if n_rows > max_rows
        else None
    )


def broadcast_threshold_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that can be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 << 20)))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def build_session(
    local_cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if ``local_cores`` is set and otherwise on the ``spark-submit`` master.

    The library works in any session; these defaults only improve performance.
    """
    options = dict(_DEFAULTS)
    if local_cores:
        options |= _LOCAL_DEFAULTS
        options |= {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
        }
    return (
        SparkSession.builder.appName("gaugecast")
        .config(map=options | (settings or {}))
        .getOrCreate()
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently to use otherwise idle cores, and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
