SELECT request_id, block_id, min_ms >= epoch_ms(start_ts) AND max_ms <= epoch_ms(end_ts) AS selected,
       (SELECT count(*) FROM decoder_lines l WHERE l.block_id = b.block_id AND line_no > 3) AS n_lines
FROM {{ranges}} r JOIN {{catalog}} b ON min_ms < epoch_ms(end_ts) AND max_ms > epoch_ms(start_ts)
WHERE start_ts < end_ts
