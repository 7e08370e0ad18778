SELECT series_id, pos, split, ts, x, [y] AS y
FROM (
    SELECT *, list(y) OVER (PARTITION BY series_id, split ORDER BY pos ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS x
    FROM {{every_series}}
)
WHERE len(x) = 10
