SELECT block_id, file_name, count(DISTINCT output_id) AS n_outputs, count(*) FILTER (line_no > 3) AS n_lines,
       coalesce(sum(length(line_text)) FILTER (line_no > 3), 0)::BIGINT AS n_chars
FROM {{catalog}} LEFT JOIN decoder_lines USING (block_id)
WHERE epoch_ms(min_ms) >= TIMESTAMP '2024-03-05 01:00:00' AND epoch_ms(max_ms) <= TIMESTAMP '2024-03-30 16:00:00'
GROUP BY block_id, file_name
