WITH peaks AS (
    SELECT namespace, ts::DATE AS day, pod, max(value) / 1048576 AS peak_mib,
           first(ts ORDER BY value DESC, ts) AS peak_ts
    FROM {{finite_samples}}
    WHERE metric = 'container_memory_usage_bytes' AND namespace IS NOT NULL AND pod IS NOT NULL
      AND container_level = 'upperlimit'
    GROUP BY ALL
)
SELECT namespace, day, row_number() OVER (PARTITION BY namespace, day ORDER BY peak_mib DESC, pod)::INT AS place, pod,
       peak_mib, peak_ts
FROM peaks
QUALIFY place <= 10
