SELECT container, isodow(ts)::INT AS weekday, hour(ts)::INT AS hour_of_day, count(*) AS n,
       count(DISTINCT series_id) AS n_series,
       avg(ratio) AS mean_ratio, max(ratio) AS max_ratio
FROM (
    SELECT *, value / avg(value) OVER (PARTITION BY series_id) AS ratio
    FROM {{finite_samples}}
    WHERE metric = 'container_memory_usage_bytes' AND value > 0 AND container IS NOT NULL
)
GROUP BY ALL
