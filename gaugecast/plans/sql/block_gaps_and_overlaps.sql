WITH blocks AS (SELECT * FROM {{catalog}} WHERE max_ms > min_ms),
pieces AS (
    SELECT bound AS from_ms, lead(bound) OVER (ORDER BY bound) AS to_ms
    FROM (SELECT min_ms AS bound FROM blocks UNION SELECT max_ms FROM blocks)
)
SELECT from_ms, to_ms, if(count(block_id) = 0, 'gap', 'overlap') AS kind, count(block_id) AS n_blocks,
       coalesce(list(block_id ORDER BY block_id) FILTER (block_id IS NOT NULL), []) AS block_ids
FROM pieces LEFT JOIN blocks ON min_ms <= from_ms AND max_ms >= to_ms
WHERE to_ms IS NOT NULL
GROUP BY from_ms, to_ms
HAVING count(block_id) <> 1
