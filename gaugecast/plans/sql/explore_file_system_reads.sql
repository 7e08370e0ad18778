WITH pods AS (
    SELECT metric, pod, count(*) AS n_chunks, list_sort(list_distinct(list(device))) AS devices
    FROM series_chunks
    WHERE metric = 'container_fs_reads_bytes_total' AND starts_with(pod, 'net')
    GROUP BY metric, pod
),
times AS (
    SELECT metric, pod, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts FROM {{chunk_samples}} GROUP BY ALL
)
SELECT pod, n_chunks, devices, coalesce(n, 0) AS n_samples, first_ts, last_ts
FROM pods LEFT JOIN times USING (metric, pod)
