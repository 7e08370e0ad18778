WITH steps AS (SELECT *, y - lag(y) OVER (PARTITION BY series_id ORDER BY pos) AS z FROM {{app_memory}} WHERE n >= 30),
fits AS (
    SELECT series_id, count(*) AS n_train, arg_max(y, pos) AS last_y, arg_max(z, pos) AS last_z,
           greatest(-0.999, least(0.999, coalesce(sum(z * z_1) / nullif(sum(z_1 * z_1), 0), 0))) AS phi
    FROM (SELECT *, lag(z) OVER (PARTITION BY series_id ORDER BY pos) AS z_1 FROM steps WHERE split = 'train')
    GROUP BY series_id
),
forecasts AS (
    SELECT series_id, pos, pos - n_train + 1 AS h,
           last_y + last_z * sum(phi ** h) OVER (PARTITION BY series_id ORDER BY pos) AS forecast
    FROM steps JOIN fits USING (series_id)
    WHERE split <> 'train'
),
placed AS (
    SELECT *, if(split = 'holdout', row_number() OVER (PARTITION BY series_id, split ORDER BY pos), NULL) AS h
    FROM steps
)
SELECT p.series_id, p.pos, ts, split, y, aligned.forecast AS yhat, shifted.forecast AS yhat_shifted
FROM placed p
LEFT JOIN forecasts aligned ON aligned.series_id = p.series_id AND aligned.pos = p.pos
LEFT JOIN forecasts shifted ON shifted.series_id = p.series_id AND shifted.h = p.h
