SELECT output_id, block_id, count(*) AS n_lines,
       count(*) FILTER (verdict = 'preamble') AS n_preamble,
       count(*) FILTER (verdict = 'not_json') AS n_not_json,
       count(*) FILTER (verdict = 'incomplete') AS n_incomplete,
       count(*) FILTER (verdict = 'unequal') AS n_unequal,
       count(*) FILTER (verdict = 'record') AS n_records,
       coalesce(sum(json_array_length(doc, '$.values')) FILTER (verdict = 'record'), 0)::BIGINT AS n_samples
FROM {{lines}}
GROUP BY output_id, block_id
