WITH times AS (
    SELECT series_id, ts, max(value) AS value
    FROM {{finite_samples}}
    WHERE metric = 'container_cpu_usage_seconds_total'
    GROUP BY ALL
),
steps AS (
    SELECT *, epoch(ts - lag(ts) OVER w) AS time_diff, value - lag(value) OVER w AS usage_diff
    FROM times WINDOW w AS (PARTITION BY series_id ORDER BY ts)
)
SELECT *, usage_diff / time_diff * 100 AS cpu_rate,
       coalesce((usage_diff - lag(usage_diff) OVER (PARTITION BY series_id ORDER BY ts)) / time_diff * 100,
           0) AS utilization
FROM steps
QUALIFY ts = max(ts) OVER (PARTITION BY series_id)
