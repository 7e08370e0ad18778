WITH RECURSIVE usable AS (
    SELECT *, ar || ma || recent_values || recent_errors AS numbers
    FROM arima_models
    WHERE d IN (0, 1) AND isfinite(center) AND len(recent_values) >= len(ar) + d AND len(recent_errors) >= len(ma)
      AND len(numbers) = len([x FOR x IN numbers IF isfinite(x)])
),
later AS (
    SELECT model_id, row_number() OVER (PARTITION BY model_id ORDER BY ts, value) AS step, series_id, ts,
           value / 1048576 AS y
    FROM usable JOIN {{finite_samples}} USING (series_id)
    WHERE epoch_us(ts) > epoch_us(trained_until)
),
path AS (
    SELECT model_id, d, center, ar, ma, steps, 0::BIGINT AS step,
           [if(d = 0, recent_values[i] - center, recent_values[i] - recent_values[i + 1])
               FOR i IN range(1, len(ar) + 1)] AS zs,
           recent_errors AS errors, recent_values[1] AS yhat
    FROM usable JOIN (SELECT model_id, count(*) AS steps FROM later GROUP BY model_id) USING (model_id)
    UNION ALL
    SELECT model_id, d, center, ar, ma, steps, step + 1, ([z] || zs)[1:len(ar)], ([0::DOUBLE] || errors)[1:len(ma)],
           if(d = 0, center, yhat) + z
    FROM (
        SELECT *, coalesce(list_sum([ar[i] * zs[i] FOR i IN range(1, len(ar) + 1)]), 0)
                  + coalesce(list_sum([ma[j] * errors[j] FOR j IN range(1, len(ma) + 1)]), 0) AS z
        FROM path WHERE step < steps
    )
)
SELECT model_id, step, series_id, ts, y, yhat FROM later JOIN path USING (model_id, step)
