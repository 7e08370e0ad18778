WITH targets AS (
    SELECT *, ntile(3) OVER (PARTITION BY series_id ORDER BY pos)::INT AS fold,
           count(*) OVER (PARTITION BY series_id) AS total
    FROM {{every_series}}
    WHERE split = 'train' AND pos >= 10
)
SELECT series_id, fold, count(*) AS n_windows, total - count(*) AS n_fit, min(pos) AS first_pos, max(pos) AS last_pos,
       avg(y) AS mean_target
FROM targets
WHERE total >= 3
GROUP BY series_id, fold, total
