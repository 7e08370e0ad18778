WITH steps AS (
    SELECT series_id, value, row_number() OVER w AS pos,
           epoch(ts - lag(ts) OVER w) AS seconds, value - lag(value) OVER w AS gain
    FROM {{samples}}
    WHERE metric = 'container_cpu_usage_seconds_total' AND namespace = 'core' AND starts_with(pod, 'net-access')
      AND container = 'net-access'
    WINDOW w AS (PARTITION BY series_id ORDER BY ts, value NULLS LAST)
),
changes AS (SELECT *, gain - lag(gain) OVER (PARTITION BY series_id ORDER BY pos) AS change FROM steps),
cells AS (
    SELECT unnest(['value', 'time_diff', 'usage_diff', 'utilization']) AS column_name,
           unnest([value, time_diff, usage_diff, utilization]) AS x
    FROM {{filled_changes}}
)
SELECT column_name, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM cells
WHERE isfinite(x)
GROUP BY column_name
