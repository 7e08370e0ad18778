WITH numbered AS (
    SELECT metric, cgroup, ts::DATE AS day, ts, value,
           (row_number() OVER (PARTITION BY metric, cgroup, ts::DATE ORDER BY ts, value) - 1) // 1000 AS part
    FROM {{chunk_samples}}
    WHERE isfinite(value)
)
SELECT metric, cgroup, day, part, list(ts ORDER BY ts, value) AS times, list(value ORDER BY ts, value) AS sample_values
FROM numbered
GROUP BY ALL
