WITH steps AS (
    SELECT pod, name, metric, ts, max(value) AS counter,
           counter - lag(counter) OVER (PARTITION BY pod, name, metric, series_id ORDER BY ts) AS difference,
           if(difference < 0, counter, difference) AS gain
    FROM {{finite_samples}}
    WHERE pod IS NOT NULL AND name IS NOT NULL
      AND metric IN ('container_cpu_user_seconds_total', 'container_cpu_system_seconds_total',
                     'container_cpu_usage_seconds_total')
    GROUP BY pod, name, metric, series_id, ts
)
SELECT pod, name, ts::DATE AS day,
       sum(gain) FILTER (metric = 'container_cpu_user_seconds_total') AS user_seconds,
       sum(gain) FILTER (metric = 'container_cpu_system_seconds_total') AS system_seconds,
       sum(gain) FILTER (metric = 'container_cpu_usage_seconds_total') AS usage_seconds,
       system_seconds / nullif(user_seconds + system_seconds, 0) AS system_share
FROM steps
WHERE gain IS NOT NULL
GROUP BY pod, name, day
