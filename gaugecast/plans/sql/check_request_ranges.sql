WITH spanned AS (
    SELECT *, (SELECT epoch_ms(min(min_ms)) FROM {{catalog}}) AS available_from,
              (SELECT epoch_ms(max(max_ms)) FROM {{catalog}}) AS available_to
    FROM {{ranges}}
)
SELECT request_id, start_ts, end_ts, available_from, available_to,
       CASE WHEN start_text IS NULL OR end_text IS NULL OR start_text = '' OR end_text = '' THEN 'missing'
            WHEN start_ts IS NULL OR end_ts IS NULL THEN 'malformed'
            WHEN available_from IS NULL OR start_ts < available_from OR end_ts > available_to THEN 'uncovered'
            ELSE 'ok' END AS status
FROM spanned
