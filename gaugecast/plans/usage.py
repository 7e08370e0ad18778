"""Resource usage reports built from the saved samples."""

from pyspark.sql import DataFrame, SparkSession

from gaugecast.operators import usage
from gaugecast.plans.common import read_saved_samples


def hourly_cpu_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CPU seconds used per pod and hour, handling counter resets and duplicate samples."""
    return usage.hourly_cpu(read_saved_samples(spark, data_dir))


def cpu_user_system_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily user, system and total CPU time for each container instance."""
    return usage.daily_cpu_modes(read_saved_samples(spark, data_dir))


def reconcile_pod_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each pod's total memory against the usage of its containers and sandbox, per hour."""
    return usage.reconcile_memory(read_saved_samples(spark, data_dir))


def thread_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each thread count to the thread limit as of its timestamp."""
    return usage.thread_saturation(read_saved_samples(spark, data_dir))


def top_memory_pods(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top pods by peak memory for each namespace and day."""
    return usage.top_memory_pods(read_saved_samples(spark, data_dir), count)


def weekly_memory_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile memory usage by container type, weekday and hour, normalized to each series' own level."""
    return usage.weekly_memory_profile(read_saved_samples(spark, data_dir))
