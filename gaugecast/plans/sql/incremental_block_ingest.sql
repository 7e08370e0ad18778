SELECT block_id, metric, count(DISTINCT output_id) AS n_outputs, count(*) AS n_samples,
       min(ts_ms) AS first_ms, max(ts_ms) AS last_ms
FROM {{line_samples}}
GROUP BY ALL
