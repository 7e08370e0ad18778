WITH numbered AS (
    SELECT series_id, ts, value, row_number() OVER (ORDER BY ts, series_id, value NULLS LAST) - 1 AS pos
    FROM {{samples}}
    WHERE metric = 'container_cpu_usage_seconds_total' AND namespace = 'core' AND starts_with(pod, 'net-access')
      AND container = 'net-access'
),
steps AS (
    SELECT *, epoch(ts - lag(ts) OVER w) AS seconds, value - lag(value) OVER w AS gain
    FROM numbered
    WINDOW w AS (ORDER BY pos)
),
changes AS (SELECT *, gain - lag(gain) OVER (ORDER BY pos) AS change FROM steps)
SELECT pos, series_id, ts, value, time_diff, usage_diff, utilization FROM {{filled_changes}}
