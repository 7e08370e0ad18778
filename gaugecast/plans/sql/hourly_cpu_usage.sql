WITH steps AS (
    SELECT namespace, pod, series_id, ts, max(value) AS counter,
           counter - lag(counter) OVER (PARTITION BY namespace, pod, series_id ORDER BY ts) AS difference
    FROM {{finite_samples}}
    WHERE metric = 'container_cpu_usage_seconds_total' AND pod IS NOT NULL AND container IS NOT NULL
    GROUP BY namespace, pod, series_id, ts
)
SELECT namespace, pod, date_trunc('hour', ts) AS hour_start,
       sum(if(difference < 0, counter, difference)) AS cpu_seconds,
       count(*) AS n_steps, count(*) FILTER (difference < 0) AS n_resets, count(DISTINCT series_id) AS n_series
FROM steps
WHERE difference IS NOT NULL
GROUP BY ALL
