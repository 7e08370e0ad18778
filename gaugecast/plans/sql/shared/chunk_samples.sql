SELECT *, date_trunc('second', epoch_ms(ts_ms)) AS ts,
       CASE WHEN name IS NULL THEN 'None' WHEN length(name) > 7 THEN name[1:7] || '..' ELSE name END AS short_name
FROM (
    SELECT * EXCLUDE (timestamps, sample_values), unnest(timestamps) AS ts_ms, unnest(sample_values) AS value
    FROM series_chunks
    WHERE len(timestamps) = len(sample_values)
)
WHERE ts_ms IS NOT NULL
