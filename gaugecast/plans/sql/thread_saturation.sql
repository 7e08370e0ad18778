WITH named AS (SELECT * FROM {{finite_samples}} WHERE pod IS NOT NULL AND name IS NOT NULL),
limits AS (
    SELECT pod, name, ts, max(value) AS thread_limit FROM named WHERE metric = 'container_threads_max' GROUP BY ALL
)
SELECT pod, name, ts, value AS threads, thread_limit, value / if(thread_limit > 0, thread_limit, NULL) AS saturation
FROM (SELECT * FROM named WHERE metric = 'container_threads') ASOF LEFT JOIN limits USING (pod, name, ts)
