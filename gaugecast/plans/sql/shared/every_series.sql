SELECT series_id, ts, value AS y,
       row_number() OVER (PARTITION BY series_id ORDER BY ts, value) - 1 AS pos,
       count(*) OVER (PARTITION BY series_id) AS n,
       CASE WHEN pos < floor(0.7::DOUBLE * n) THEN 'train'
            WHEN pos < floor(0.7::DOUBLE * n) + floor(0.2::DOUBLE * n) THEN 'valid' ELSE 'holdout' END AS split
FROM {{finite_samples}}
