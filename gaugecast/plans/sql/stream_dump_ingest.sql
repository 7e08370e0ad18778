SELECT metric, ts::DATE AS day, count(*) AS n_samples, count(*) FILTER (isfinite(value)) AS n_finite,
       count(DISTINCT pod) AS n_pods, max(value) FILTER (isfinite(value)) AS max_value
FROM {{line_samples}}
GROUP BY ALL
