SELECT metric, ts, count(*) - 1 AS extra, count(DISTINCT chunk_id) AS n_chunks, count(DISTINCT cgroup) AS n_cgroups,
       count(DISTINCT file_name) AS n_files
FROM {{chunk_samples}}
GROUP BY metric, ts
HAVING count(*) >= 2
