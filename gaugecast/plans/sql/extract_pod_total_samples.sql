WITH names AS (
    SELECT try_strptime(file_name[1:15], '%Y%m%d %H%M%S') AS lo, try_strptime(file_name[17:31], '%Y%m%d %H%M%S') AS hi
    FROM series_chunks
    WHERE file_name = strftime(lo, '%Y%m%d %H%M%S') || '-' || strftime(hi, '%Y%m%d %H%M%S') || '.json'
)
SELECT chunk_id, pod, short_name, ts, if(isnan(value), NULL, value) AS value, 'upperlimit' AS container_level,
       (SELECT min(lo) FROM names) AS range_start, (SELECT max(hi) FROM names) AS range_end
FROM {{chunk_samples}}
WHERE metric = 'container_cpu_usage_seconds_total' AND namespace = 'core' AND starts_with(pod, 'net-access')
  AND container IS NULL AND image IS NULL
