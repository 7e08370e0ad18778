SELECT series_id, ts::DATE AS day, model_id, count(*) AS n_scored, avg((y - yhat) ** 2) AS mse,
       count(*) FILTER (y - yhat > 1.2816 * sigma) AS n_above, count(*) FILTER (y - yhat < -1.2816 * sigma) AS n_below
FROM {{additive_predictions}}
WHERE is_latest AND ts > trained_until
GROUP BY ALL
