WITH versions AS (
    SELECT 'arima' AS kind, series_id, model_id, saved_at, trained_until,
           len(ar) || ',' || d || ',' || len(ma) AS params
    FROM arima_models
    UNION ALL SELECT 'additive', series_id, model_id, saved_at, trained_until, len(changepoints) || ',' || len(waves)
    FROM additive_models
    UNION ALL SELECT 'lstm', series_id, model_id, saved_at, trained_until, len(dense) || ',' || optimizer
    FROM lstm_models
)
SELECT kind, series_id, model_id, make_timestamp(epoch_us(saved_at)) AS saved_at,
       make_timestamp(epoch_us(trained_until)) AS trained_until, params,
       count(*) OVER (PARTITION BY kind, series_id) AS n_versions
FROM versions
QUALIFY row_number() OVER (PARTITION BY kind, series_id ORDER BY saved_at DESC, model_id DESC) = 1
