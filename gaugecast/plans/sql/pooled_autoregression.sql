WITH numbered AS (
    SELECT value / 1048576 AS y, row_number() OVER w - 1 AS pos, count(*) OVER () AS n, lag(y) OVER w AS a,
           lag(y, 2) OVER w AS b,
           CASE WHEN pos < floor(n * (1 - 0.2::DOUBLE - 0.1::DOUBLE)) THEN 'train'
                WHEN pos < floor(n * (1 - 0.1::DOUBLE)) THEN 'valid' ELSE 'holdout' END AS split
    FROM {{finite_samples}}
    WHERE metric = 'container_memory_usage_bytes' AND namespace = 'core' AND starts_with(pod, 'net-access')
      AND container = 'net-access'
    WINDOW w AS (ORDER BY ts, series_id, value)
    QUALIFY pos >= 2
),
fit AS (
    SELECT var_pop(a) * var_pop(b) - covar_pop(a, b) ** 2 AS raw,
           if(raw > 1e-13 * var_pop(a) * var_pop(b), raw, NULL) AS determinant,
           (covar_pop(y, a) * var_pop(b) - covar_pop(y, b) * covar_pop(a, b)) / determinant AS phi1,
           (covar_pop(y, b) * var_pop(a) - covar_pop(y, a) * covar_pop(a, b)) / determinant AS phi2,
           avg(y) - phi1 * avg(a) - phi2 * avg(b) AS intercept
    FROM numbered WHERE split = 'train'
)
SELECT split, count(*) AS n_scored, f.intercept, f.phi1, f.phi2,
       avg((y - f.intercept - f.phi1 * a - f.phi2 * b) ** 2) AS mse
FROM (SELECT *, (SELECT fit FROM fit) AS f FROM numbered)
GROUP BY ALL
