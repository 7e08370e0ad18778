SELECT metric, cgroup, ts::DATE AS day, count(*) AS n, count(DISTINCT ts) AS n_seconds,
       list(ts ORDER BY ts, value) AS times, list(value ORDER BY ts, value) AS sample_values
FROM {{chunk_samples}}
WHERE isfinite(value)
GROUP BY ALL
