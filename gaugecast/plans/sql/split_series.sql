SELECT series_id, pos, ts, y,
       CASE WHEN pos < floor(n * (1 - 0.2::DOUBLE - 0.1::DOUBLE)) THEN 'train'
            WHEN pos < floor(n * (1 - 0.1::DOUBLE)) THEN 'valid' ELSE 'holdout' END AS split_cumulative,
       split AS split_additive
FROM {{every_series}}
