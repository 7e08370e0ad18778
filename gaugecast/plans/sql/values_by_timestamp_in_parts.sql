WITH numbered AS (
    SELECT metric, ts, value, (row_number() OVER (PARTITION BY metric, ts ORDER BY value) - 1) // 1000 AS part
    FROM {{chunk_samples}}
    WHERE starts_with(pod, 'net-access') AND isfinite(value)
)
SELECT metric, ts, part, list(value ORDER BY value) AS finite_values
FROM numbered
GROUP BY ALL
