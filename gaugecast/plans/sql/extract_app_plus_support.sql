WITH opening AS (
    SELECT sample_values[1] AS baseline
    FROM series_chunks
    WHERE metric = 'container_memory_usage_bytes' AND namespace = 'core' AND starts_with(pod, 'net-access')
      AND name IS NOT NULL AND container IS NULL AND image IS NOT NULL
      AND len(timestamps) = len(sample_values) AND timestamps[1] IS NOT NULL AND isfinite(sample_values[1])
    ORDER BY timestamps[1], chunk_id
    LIMIT 1
)
SELECT chunk_id, pod, ts, baseline, if(isnan(value), NULL, value) + coalesce(baseline, 0) AS value
FROM (SELECT *, (SELECT baseline FROM opening) AS baseline FROM {{chunk_samples}})
WHERE metric = 'container_memory_usage_bytes' AND namespace = 'core' AND starts_with(pod, 'net-access')
  AND name IS NOT NULL AND container = 'net-access'
