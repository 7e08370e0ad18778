WITH timed AS (
    SELECT *, epoch(ts - min(ts) OVER (PARTITION BY series_id)) / 86400 AS t FROM {{app_memory}} WHERE n >= 30
),
cuts AS (SELECT *, unnest([5, 6, 7, 8, 9]) AS tenth FROM timed),
lines AS (
    SELECT series_id, tenth, count(*) AS n_train, avg(t) AS mean_t, avg(y) AS mean_y,
           if(min(t) = max(t) OR min(y) = max(y), 0, regr_slope(y, t)) AS slope_per_day
    FROM cuts WHERE pos < n * tenth // 10 GROUP BY series_id, tenth
)
SELECT series_id, tenth, n_train, count(*) AS n_test, slope_per_day,
       avg((y - mean_y - slope_per_day * (t - mean_t)) ** 2) AS mse
FROM cuts JOIN lines USING (series_id, tenth)
WHERE pos >= n_train AND pos < n * (tenth + 1) // 10
GROUP BY ALL
