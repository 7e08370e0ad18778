SELECT metric, ts::DATE AS day, count(*) AS n_samples, count(*) FILTER (isfinite(value)) AS n_finite,
       count(DISTINCT chunk_id) AS n_chunks, count(DISTINCT pod) AS n_pods, min(ts_ms) AS first_ms,
       max(ts_ms) AS last_ms,
       min(value) FILTER (isfinite(value)) AS min_value, max(value) FILTER (isfinite(value)) AS max_value
FROM {{chunk_samples}}
GROUP BY ALL
