"""Names of the metrics and labels that the container runtime exports."""

MEMORY = "container_memory_usage_bytes"
CPU_USAGE = "container_cpu_usage_seconds_total"
CPU_USER = "container_cpu_user_seconds_total"
CPU_SYSTEM = "container_cpu_system_seconds_total"
THREADS = "container_threads"
THREAD_LIMIT = "container_threads_max"
FILE_SYSTEM_READS = "container_fs_reads_bytes_total"

# Container CPU, process and thread metrics.
CPU_FAMILY = (
    "container_cpu_load_average_10s",
    CPU_SYSTEM,
    CPU_USER,
    CPU_USAGE,
    "container_spec_cpu_period",
    "container_spec_cpu_shares",
    "container_processes",
    THREADS,
    THREAD_LIMIT,
)

# Labels used during extraction, mapping each column name to its key in a dump record.
WORKING_LABELS = {
    "metric": "__name__",
    "namespace": "namespace",
    "pod": "pod",
    "container": "container",
    "name": "name",
    "image": "image",
    "cgroup": "id",
}

# Labels present on nearly every series; they rarely explain a collision between two series.
ROUTINE_LABELS = (
    "container",
    "endpoint",
    "cgroup",
    "image",
    "instance",
    "job",
    "name",
    "namespace",
    "node",
    "service",
)
