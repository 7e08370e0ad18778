SELECT request_id, start_text, end_text,
       if(strftime(start_read, '%Y-%m-%d %H:%M:%S') = start_text, start_read, NULL) AS start_ts,
       if(strftime(end_read, '%Y-%m-%d %H:%M:%S') = end_text, end_read, NULL) AS end_ts
FROM (
    SELECT *, try_strptime(start_text, '%Y-%m-%d %H:%M:%S') AS start_read,
              try_strptime(end_text, '%Y-%m-%d %H:%M:%S') AS end_read
    FROM run_requests
    WHERE do_process
)
