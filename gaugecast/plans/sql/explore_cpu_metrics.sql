SELECT metric, pod, short_name, ts::DATE AS day, count(*) AS n,
       list(ts ORDER BY ts, value) AS times, list(value ORDER BY ts, value) AS sample_values
FROM {{chunk_samples}}
WHERE starts_with(pod, 'net-access') AND isfinite(value) AND metric IN (
    'container_cpu_load_average_10s', 'container_cpu_system_seconds_total', 'container_cpu_user_seconds_total',
    'container_cpu_usage_seconds_total', 'container_spec_cpu_period', 'container_spec_cpu_shares',
    'container_processes', 'container_threads', 'container_threads_max'
)
GROUP BY ALL
