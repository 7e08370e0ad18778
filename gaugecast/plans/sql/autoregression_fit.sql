WITH pairs AS (SELECT *, lag(y) OVER (PARTITION BY series_id ORDER BY pos) AS x FROM {{app_memory}} WHERE n >= 30),
fits AS (
    SELECT series_id, count(*) + 1 AS n_train, if(min(x) = max(x), 0, regr_slope(y, x)) AS phi,
           avg(y) - phi * avg(x) AS intercept
    FROM pairs WHERE split = 'train' AND pos > 0 GROUP BY series_id
)
SELECT series_id, n_train, intercept, phi,
       avg((y - intercept - phi * x) ** 2) FILTER (split = 'valid') AS valid_mse,
       avg((y - intercept - phi * x) ** 2) FILTER (split = 'holdout') AS holdout_mse
FROM pairs JOIN fits USING (series_id)
GROUP BY ALL
