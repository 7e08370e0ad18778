SELECT strftime(block, '%Y%m%d %H%M%S') || '-' || strftime(block + INTERVAL 2 HOUR,
           '%Y%m%d %H%M%S') || '.json' AS file_name,
       series_id, min(metric) AS metric, min(pod) AS pod,
       list(epoch_ms(ts) ORDER BY ts, value) AS timestamps, list(value ORDER BY ts, value) AS sample_values
FROM (SELECT *, time_bucket(INTERVAL 2 HOUR, ts) AS block FROM {{finite_samples}})
GROUP BY block, series_id
