WITH numbered AS (
    SELECT cgroup, ts, value, row_number() OVER (PARTITION BY cgroup ORDER BY ts_ms, value NULLS LAST) - 1 AS pos
    FROM {{line_samples}}
    WHERE metric = 'container_cpu_usage_seconds_total' AND namespace = 'core' AND starts_with(pod, 'net-access')
      AND container = 'net-access'
),
steps AS (
    SELECT *, epoch(ts - lag(ts) OVER w) AS seconds, value - lag(value) OVER w AS gain
    FROM numbered WINDOW w AS (PARTITION BY cgroup ORDER BY pos)
),
changes AS (SELECT *, gain - lag(gain) OVER (PARTITION BY cgroup ORDER BY pos) AS change FROM steps)
SELECT cgroup, pos, ts, value, time_diff, usage_diff, utilization FROM {{filled_changes}}
