SELECT * REPLACE (make_timestamp(epoch_us(trained_until)) AS trained_until),
       row_number() OVER (PARTITION BY series_id ORDER BY saved_at DESC, model_id DESC) = 1 AS is_latest
FROM additive_models
WHERE isfinite(intercept) AND isfinite(slope) AND isfinite(sigma)
  AND len(changepoints) = len([c FOR c IN changepoints IF isfinite(c.at_day) AND isfinite(c.delta)])
  AND len(waves) = len([w FOR w IN waves IF isfinite(w.period_days) AND w.period_days > 0 AND isfinite(w.a)
  AND isfinite(w.b)])
