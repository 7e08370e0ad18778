SELECT pod, cgroup, CASE WHEN name IS NULL THEN 'None' WHEN length(name) > 7
    THEN name[1:7] || '..' ELSE name END AS short_name,
       ts, value / 1048576 AS value
FROM {{line_samples}}
WHERE metric = 'container_memory_usage_bytes' AND namespace = 'core' AND starts_with(pod, 'net-access')
  AND container = 'net-access'
