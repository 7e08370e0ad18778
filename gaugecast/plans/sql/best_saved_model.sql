WITH rivals AS (
    SELECT series_id, max(trained_until) AS seen_until, count(*) AS n_candidates
    FROM {{usable_additive_models}}
    GROUP BY series_id
),
errors AS (
    SELECT series_id, model_id, n_candidates, count(*) AS n_scored, avg((y - yhat) ** 2) AS mse
    FROM {{additive_predictions}} JOIN rivals USING (series_id)
    WHERE ts > seen_until
    GROUP BY series_id, model_id, n_candidates
    QUALIFY mse <= min(mse) OVER (PARTITION BY series_id) * (1 + 1e-9)
)
SELECT * FROM errors QUALIFY model_id = min(model_id) OVER (PARTITION BY series_id)
