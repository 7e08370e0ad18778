WITH timed AS (
    SELECT *, (epoch_us(ts) - epoch_us(origin)) / 86400e6 AS t
    FROM {{app_memory}} LEFT JOIN (SELECT * FROM {{usable_additive_models}} WHERE is_latest) USING (series_id)
)
SELECT series_id, pos, ts, y, model_id, ts > trained_until AS is_future,
       intercept + slope * t
           + coalesce(list_sum([c.delta * greatest(0, t - c.at_day) FOR c IN changepoints]), 0) AS trend,
       coalesce(list_sum([w.a * sin(2 * pi() * t / w.period_days) + w.b * cos(2 * pi() * t / w.period_days)
                          FOR w IN waves]), if(model_id IS NULL, NULL, 0)) AS seasonal,
       trend + seasonal AS yhat, yhat - 1.2816 * sigma AS yhat_lower, yhat + 1.2816 * sigma AS yhat_upper
FROM timed
