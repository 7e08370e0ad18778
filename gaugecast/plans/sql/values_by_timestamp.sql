SELECT metric, ts, count(*) AS n, coalesce(list(value ORDER BY value) FILTER (isfinite(value)), []) AS finite_values
FROM {{chunk_samples}}
WHERE starts_with(pod, 'net-access')
GROUP BY metric, ts
