WITH times AS (
    SELECT namespace, pod, ts, count(*) AS n,
           epoch(ts - lag(ts) OVER (PARTITION BY namespace, pod ORDER BY ts)) > 7200 AS resumes
    FROM {{samples}}
    WHERE pod IS NOT NULL
    GROUP BY namespace, pod, ts
)
SELECT namespace, pod, min(ts) AS first_ts, max(ts) AS last_ts, sum(n)::BIGINT AS n_samples
FROM (SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY namespace, pod ORDER BY ts) AS number FROM times)
GROUP BY namespace, pod, number
