SELECT metric, column_name, count(*) AS n_rows, count(*) - count(text) AS n_null, count(text) = 0 AS all_null
FROM (SELECT * EXCLUDE (timestamps, sample_values) FROM series_chunks)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (
    namespace, pod, container, image, name, cgroup, endpoint, instance, job, node, service, cpu, device, interface,
    note, le
))
GROUP BY ALL
