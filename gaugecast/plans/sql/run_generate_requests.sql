SELECT request_id, count(ts) AS n_samples, count(DISTINCT pod) AS n_pods, min(ts) AS first_ts, max(ts) AS last_ts,
       avg(value) FILTER (isfinite(value)) AS mean_raw
FROM run_requests r
LEFT JOIN (SELECT * FROM {{chunk_samples}} WHERE namespace = 'core' AND starts_with(pod, 'net-access')) s
  ON s.metric = r.metric AND (pod_prefix IS NULL OR starts_with(pod, pod_prefix))
 AND CASE container_level WHEN 'all' THEN true
                          WHEN 'app' THEN container = 'net-access'
                          WHEN 'support' THEN container IS NULL AND image IS NOT NULL
                          WHEN 'upperlimit' THEN container IS NULL AND image IS NULL
                          ELSE container = 'net-access' AND name IS NOT NULL END
WHERE do_generate AND r.metric <> '' AND container_level IN ('all', 'app', 'support', 'upperlimit', 'app+support')
GROUP BY request_id
