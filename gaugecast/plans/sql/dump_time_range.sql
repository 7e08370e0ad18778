WITH files AS (
    SELECT file_name, count(*) AS n_chunks,
           try_strptime(file_name[1:15], '%Y%m%d %H%M%S') AS lo, try_strptime(file_name[17:31], '%Y%m%d %H%M%S') AS hi,
           file_name = strftime(lo, '%Y%m%d %H%M%S') || '-' || strftime(hi, '%Y%m%d %H%M%S') || '.json' AS named
    FROM series_chunks
    GROUP BY file_name
)
SELECT file_name, if(named, lo, NULL) AS file_start, if(named, hi, NULL) AS file_end, n_chunks,
       min(file_start) OVER () AS folder_start, max(file_end) OVER () AS folder_end
FROM files
