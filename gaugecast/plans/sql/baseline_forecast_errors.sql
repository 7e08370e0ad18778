WITH numbered AS (SELECT *, lag(y) OVER (PARTITION BY series_id ORDER BY pos) AS previous FROM {{every_series}}),
train AS (
    SELECT series_id, avg(y) AS mean, arg_max(y, pos) AS final FROM numbered WHERE split = 'train' GROUP BY series_id
),
predictions AS (
    SELECT series_id, split, y, unnest(['train_mean', 'last_train', 'previous']) AS model,
           unnest([mean, final, previous]) AS yhat
    FROM numbered JOIN train USING (series_id)
    WHERE split <> 'train'
)
SELECT series_id, model, split, if(model = 'previous', 'one_step', 'multi_step') AS horizon_kind,
       count(*) AS n_scored, avg((y - yhat) ** 2) AS mse
FROM predictions
GROUP BY series_id, model, split
