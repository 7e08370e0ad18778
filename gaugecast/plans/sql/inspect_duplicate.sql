WITH samples AS (SELECT * FROM {{chunk_samples}} WHERE starts_with(pod, 'net-access')),
busiest AS (
    SELECT metric, ts FROM samples GROUP BY metric, ts HAVING count(*) >= 2
    QUALIFY row_number() OVER (PARTITION BY metric ORDER BY count(*) DESC, ts) = 1
)
SELECT chunk_id, metric, ts, count(*) AS n_samples,
       coalesce(list(value ORDER BY value) FILTER (isfinite(value)), []) AS finite_values,
       [text FOR text IN ['pod=' || pod, 'cpu=' || cpu, 'device=' || device, 'interface=' || interface,
                          'note=' || note, 'le=' || le]
        IF text IS NOT NULL] AS labels
FROM samples JOIN busiest USING (metric, ts)
GROUP BY chunk_id, metric, ts, pod, cpu, device, interface, note, le
