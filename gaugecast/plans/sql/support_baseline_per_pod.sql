WITH named AS (
    SELECT * FROM {{chunk_samples}}
    WHERE namespace = 'core' AND starts_with(pod, 'net-access') AND name IS NOT NULL AND isfinite(value)
),
support AS (
    SELECT metric, pod, first(value ORDER BY ts_ms, value) AS first_baseline, min(value) AS min_baseline
    FROM named WHERE container IS NULL AND image IS NOT NULL GROUP BY ALL
),
app AS (
    SELECT metric, pod, count(*) AS n_app, avg(value) AS mean FROM named WHERE container = 'net-access' GROUP BY ALL
)
SELECT metric, pod, n_app, first_baseline, min_baseline, mean + coalesce(first_baseline, 0) AS mean_with_baseline
FROM app LEFT JOIN support USING (metric, pod)
