WITH features AS (
    SELECT data_path, series_id, ts, nullif(COLUMNS('^(value|time_diff|usage_diff|utilization)$'), 'NaN') AS "\0"
    FROM saved_features
),
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY data_path ORDER BY ts, series_id, value, time_diff, usage_diff, utilization) AS place
    FROM features
),
cells AS (
    SELECT data_path, place, unnest(['value', 'time_diff', 'usage_diff', 'utilization']) AS column_name,
           unnest([value, time_diff, usage_diff, utilization]) AS entry
    FROM numbered
)
SELECT data_path, column_name, count(*) - count(entry) AS n_null, count(entry) - count(x) AS n_infinite, count(x) AS n,
       avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
       quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value,
       list(entry ORDER BY place) FILTER (place <= 5) AS first_values
FROM (SELECT *, CASE WHEN isfinite(entry) THEN entry END AS x FROM cells)
GROUP BY data_path, column_name
HAVING count(entry) > 0
