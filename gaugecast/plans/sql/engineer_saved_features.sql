WITH numbered AS (
    SELECT series_id, ts, value,
           CASE metric WHEN 'container_memory_usage_bytes' THEN 'memory'
                       WHEN 'container_cpu_usage_seconds_total' THEN 'cpu_utilization' ELSE 'cpu' END AS feature_type,
           row_number() OVER (PARTITION BY series_id, feature_type ORDER BY ts, value NULLS LAST) - 1 AS pos
    FROM {{samples}}
),
steps AS (
    SELECT *, epoch(ts - lag(ts) OVER w) AS seconds, value - lag(value) OVER w AS gain
    FROM numbered WHERE feature_type = 'cpu_utilization' WINDOW w AS (PARTITION BY series_id ORDER BY pos)
),
changes AS (SELECT *, gain - lag(gain) OVER (PARTITION BY series_id ORDER BY pos) AS change FROM steps)
SELECT series_id, feature_type, pos, ts, value, time_diff, usage_diff, utilization FROM {{filled_changes}}
UNION ALL
SELECT series_id, feature_type, pos, ts, if(feature_type = 'memory', value / 1048576, value), NULL, NULL, NULL
FROM numbered WHERE feature_type <> 'cpu_utilization'
