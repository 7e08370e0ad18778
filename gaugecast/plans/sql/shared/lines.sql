SELECT *, CASE WHEN line_no <= 3 THEN 'preamble'
               WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
               WHEN json_type(doc, '$.metric') IS DISTINCT FROM 'OBJECT'
                    OR json_type(doc, '$.values') IS DISTINCT FROM 'ARRAY'
                    OR json_type(doc, '$.timestamps') IS DISTINCT FROM 'ARRAY'
                    OR NOT list_has_all(['BIGINT', 'UBIGINT'], json_type(doc, '$.timestamps[*]')) THEN 'incomplete'
               WHEN json_array_length(doc, '$.values') <> json_array_length(doc, '$.timestamps') THEN 'unequal'
               ELSE 'record' END AS verdict
FROM (SELECT *, if(json_valid(line_text), line_text, NULL) AS doc FROM decoder_lines)
