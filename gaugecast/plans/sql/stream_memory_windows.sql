SELECT pod, window_start, count(*) AS n, avg(value / 1048576) AS mean_mib, max(value / 1048576) AS max_mib
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(unnest([0, 5])) AS window_start
    FROM {{finite_samples}}
    WHERE metric = 'container_memory_usage_bytes' AND namespace = 'core' AND starts_with(pod, 'net-access')
      AND container = 'net-access'
)
GROUP BY ALL
