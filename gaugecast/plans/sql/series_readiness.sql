WITH times AS (
    SELECT series_id, ts, count(DISTINCT value) AS n_values,
           epoch(ts - lag(ts) OVER (PARTITION BY series_id ORDER BY ts)) AS step
    FROM {{finite_samples}}
    GROUP BY series_id, ts
),
spacing AS (
    SELECT series_id, count(*) AS n_times, count(*) FILTER (n_values > 1) AS n_conflicts,
           min(ts) AS first_ts, max(ts) AS last_ts, median(step) AS median_step
    FROM times GROUP BY series_id
),
sizes AS (
    SELECT series_id, count(*) AS n_rows, count(*) FILTER (isfinite(value)) AS n_finite,
           count(DISTINCT value) FILTER (isfinite(value)) = 1 AS is_constant
    FROM metric_samples GROUP BY series_id
)
SELECT series_id, n_rows, n_finite, coalesce(n_times, 0) AS n_times, coalesce(n_conflicts, 0) AS n_conflicts,
       first_ts, last_ts, median_step, is_constant, n_finite >= 101 AS lstm_ready
FROM sizes LEFT JOIN spacing USING (series_id)
