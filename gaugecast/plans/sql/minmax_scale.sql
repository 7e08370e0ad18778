WITH numbered AS {{every_series}},
bounds AS (
    SELECT series_id, min(y) AS lo, coalesce(nullif(max(y) - min(y), 0), 1) AS span
    FROM numbered WHERE split = 'train' GROUP BY series_id
)
SELECT series_id, pos, split, y, lo, span, (y - lo) / span AS scaled, scaled * span + lo AS restored
FROM numbered JOIN bounds USING (series_id)
