SELECT series_id, row_number() OVER w - 1 AS pos, ts, value, epoch(ts - lag(ts) OVER w) AS time_diff,
       value - lag(value) OVER w AS usage_diff, usage_diff / nullif(time_diff, 0) * 100 AS cpu_rate
FROM {{finite_samples}}
WHERE metric = 'container_cpu_usage_seconds_total'
WINDOW w AS (PARTITION BY series_id ORDER BY ts, value)
