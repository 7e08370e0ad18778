SELECT block_id, readable, min_ms, max_ms, epoch_ms(min_ms) AS min_time, epoch_ms(max_ms) AS max_time, file_name
FROM {{catalog}}
