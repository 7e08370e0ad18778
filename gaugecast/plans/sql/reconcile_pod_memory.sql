WITH means AS (
    SELECT namespace, pod, date_trunc('hour', ts) AS hour_start, container_level, series_id,
           avg(value / 1048576) AS mean
    FROM {{finite_samples}}
    WHERE metric = 'container_memory_usage_bytes' AND pod IS NOT NULL
    GROUP BY ALL
)
SELECT namespace, pod, hour_start,
       sum(mean) FILTER (container_level = 'container') AS container_mib,
       sum(mean) FILTER (container_level = 'support') AS support_mib,
       sum(mean) FILTER (container_level = 'upperlimit') AS total_mib,
       (coalesce(container_mib, 0) + coalesce(support_mib, 0)) / nullif(total_mib, 0) AS explained
FROM means
GROUP BY namespace, pod, hour_start
