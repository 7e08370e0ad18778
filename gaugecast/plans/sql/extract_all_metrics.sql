WITH openings AS (
    SELECT metric, first(sample_values[1] ORDER BY timestamps[1], chunk_id) AS baseline
    FROM series_chunks
    WHERE namespace = 'core' AND starts_with(pod, 'net-access')
      AND name IS NOT NULL AND container IS NULL AND image IS NOT NULL
      AND len(timestamps) = len(sample_values) AND timestamps[1] IS NOT NULL AND isfinite(sample_values[1])
    GROUP BY metric
)
SELECT chunk_id, metric, pod, short_name, ts, baseline, if(isnan(value), NULL, value) + coalesce(baseline, 0) AS value
FROM {{chunk_samples}} LEFT JOIN openings USING (metric)
WHERE namespace = 'core' AND starts_with(pod, 'net-access') AND name IS NOT NULL AND container = 'net-access'
