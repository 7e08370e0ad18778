WITH steps AS (
    SELECT series_id, lag(ts) OVER (PARTITION BY series_id ORDER BY ts) AS gap_start, ts AS gap_end,
           epoch(gap_end - gap_start) AS gap_seconds
    FROM (SELECT DISTINCT series_id, ts FROM {{finite_samples}})
)
SELECT *, median(gap_seconds) OVER (PARTITION BY series_id) AS usual_step
FROM steps
QUALIFY gap_seconds > 1.5 * usual_step
