WITH long_enough AS (SELECT * FROM {{app_memory}} WHERE n >= 30),
variants AS (
    SELECT series_id, 0 AS d, pos, y AS z FROM long_enough
    UNION ALL
    SELECT series_id, 1, pos, y - lag(y) OVER (PARTITION BY series_id ORDER BY pos) FROM long_enough QUALIFY pos > 0
),
centred AS (SELECT *, z - avg(z) OVER (PARTITION BY series_id, d) AS c FROM variants),
totals AS (
    SELECT series_id, d, count(*) AS n, if(min(z) < max(z), sum(c * c), NULL) AS squares
    FROM centred
    GROUP BY series_id, d
),
shifted AS (
    SELECT series_id, d, lag, pos + lag AS pos, c AS earlier
    FROM (SELECT *, unnest(range(1, 11))::INT AS lag FROM centred)
)
SELECT series_id, d, lag, n, sum(c * earlier) / squares AS acf
FROM centred JOIN shifted USING (series_id, d, pos) JOIN totals USING (series_id, d)
GROUP BY series_id, d, lag, n, squares
