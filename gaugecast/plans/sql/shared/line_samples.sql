SELECT * EXCLUDE (text), date_trunc('second', epoch_ms(ts_ms)) AS ts,
       CASE WHEN text = '+Inf' THEN 'inf'::DOUBLE
            WHEN text = '-Inf' THEN '-inf'::DOUBLE
            WHEN regexp_full_match(text, '[-+]?[0-9]*\.?[0-9]+([eE][-+]?[0-9]+)?') THEN text::DOUBLE END AS value
FROM (
    SELECT output_id, block_id, doc ->> '$.metric.__name__' AS metric, doc ->> '$.metric.namespace' AS namespace,
           doc ->> '$.metric.pod' AS pod, doc ->> '$.metric.container' AS container, doc ->> '$.metric.name' AS name,
           doc ->> '$.metric.image' AS image, doc ->> '$.metric.id' AS cgroup,
           unnest(doc ->> '$.timestamps[*]')::BIGINT AS ts_ms, unnest(doc ->> '$.values[*]') AS text
    FROM {{lines}}
    WHERE verdict = 'record'
)
