WITH app AS (SELECT * FROM series_chunks WHERE namespace = 'core' AND starts_with(pod, 'net-access'))
SELECT chunk_id, container_level, metric, namespace, pod, container, name, image, cgroup,
       [strftime(epoch_ms(ms), '%Y-%m-%d %H:%M:%S') FOR ms IN timestamps] AS times, len(sample_values)::INT AS n_values
FROM (
    SELECT *, 'all' AS container_level FROM app
    UNION ALL SELECT *, 'app' FROM app WHERE container = 'net-access'
    UNION ALL SELECT *, 'support' FROM app WHERE container IS NULL AND image IS NOT NULL
    UNION ALL SELECT *, 'upperlimit' FROM app WHERE container IS NULL AND image IS NULL
    UNION ALL SELECT *, 'app+support' FROM app WHERE name IS NOT NULL
)
