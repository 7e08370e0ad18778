SELECT series_id, pos, ts, y / 1048576 AS y, model_id, is_latest, trained_until, sigma,
       intercept + slope * t
           + coalesce(list_sum([c.delta * greatest(0, t - c.at_day) FOR c IN changepoints]), 0) AS trend,
       coalesce(list_sum([w.a * sin(2 * pi() * t / w.period_days) + w.b * cos(2 * pi() * t / w.period_days)
                          FOR w IN waves]), 0) AS seasonal,
       trend + seasonal AS yhat
FROM (
    SELECT *, (epoch_us(ts) - epoch_us(origin)) / 86400e6 AS t
    FROM {{every_series}} JOIN {{usable_additive_models}} USING (series_id)
)
