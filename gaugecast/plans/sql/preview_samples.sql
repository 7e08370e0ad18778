SELECT metric, container_level,
       (row_number() OVER (PARTITION BY metric, container_level ORDER BY ts, series_id,
           value NULLS LAST) - 1)::INT AS pos,
       series_id, ts, value
FROM {{samples}}
QUALIFY pos < 5
