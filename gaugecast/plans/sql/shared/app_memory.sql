SELECT series_id, ts, value / 1048576 AS y,
       row_number() OVER (PARTITION BY series_id ORDER BY ts, value) - 1 AS pos,
       count(*) OVER (PARTITION BY series_id) AS n,
       CASE WHEN pos < floor(n * (1 - 0.2::DOUBLE - 0.1::DOUBLE)) THEN 'train'
            WHEN pos < floor(n * (1 - 0.1::DOUBLE)) THEN 'valid' ELSE 'holdout' END AS split
FROM {{finite_samples}}
WHERE metric = 'container_memory_usage_bytes' AND container = 'net-access'
