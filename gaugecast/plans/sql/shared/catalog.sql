SELECT block_id, readable, if(readable, lo, NULL) AS min_ms, if(readable, hi, NULL) AS max_ms,
       strftime(epoch_ms(lo), '%Y%m%d %H%M%S') || '-' || strftime(epoch_ms(hi), '%Y%m%d %H%M%S') || '.json' AS file_name
FROM (
    SELECT entry_name AS block_id,
           if(json_valid(meta_json), meta_json, NULL) AS meta,
           if(json_type(meta, '$.minTime') IN ('BIGINT', 'UBIGINT'),
               try_cast(meta ->> '$.minTime' AS BIGINT), NULL) AS lo,
           if(json_type(meta, '$.maxTime') IN ('BIGINT', 'UBIGINT'),
               try_cast(meta ->> '$.maxTime' AS BIGINT), NULL) AS hi,
           lo IS NOT NULL AND hi IS NOT NULL AS readable
    FROM block_entries
    WHERE is_dir AND entry_name <> '.ipynb_checkpoints'
)
