WITH records AS (SELECT (doc -> '$.metric')::MAP(VARCHAR, VARCHAR) AS labels FROM {{lines}} WHERE verdict = 'record')
SELECT 'metric_' || key AS column_name, count(text) AS n_filled, (SELECT count(*) FROM records) - count(text) AS n_null,
       count(DISTINCT text) AS n_distinct, min(text) AS min_text, max(length(text))::INT AS max_length
FROM (SELECT unnest(map_keys(labels)) AS key, unnest(map_values(labels)) AS text FROM records)
GROUP BY key
