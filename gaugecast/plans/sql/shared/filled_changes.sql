SELECT * EXCLUDE (value), coalesce(value, 0) AS value, coalesce(seconds, 0) AS time_diff,
       if(gain IS NULL OR isnan(gain), 0, gain) AS usage_diff,
       CASE WHEN change IS NULL OR isnan(change) OR change = 0 THEN 0
            WHEN seconds = 0 THEN sign(change) * 'inf'::DOUBLE
            ELSE change / seconds * 100 END AS utilization
FROM changes
