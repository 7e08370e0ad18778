SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts, make_timestamp(epoch_us(loaded_at)) AS loaded_at,
                  if(isnan(value), NULL, value) AS value),
       CASE WHEN container IS NOT NULL THEN 'container'
            WHEN image IS NOT NULL THEN 'support'
            ELSE 'upperlimit' END AS container_level
FROM metric_samples
