WITH buckets AS (
    SELECT series_id, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket, count(*) AS size, avg(y) AS mib
    FROM {{app_memory}}
    GROUP BY ALL
),
grid AS (
    SELECT series_id, unnest(generate_series(min(bucket), max(bucket), INTERVAL 5 MINUTE)) AS bucket_start
    FROM buckets GROUP BY series_id
)
SELECT grid.series_id, bucket_start, if(bucket = bucket_start, size, 0) AS n, mib
FROM grid ASOF JOIN buckets ON grid.series_id = buckets.series_id AND bucket_start >= bucket
