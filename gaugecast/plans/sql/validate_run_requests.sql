SELECT request_id,
       CASE WHEN NOT do_download AND NOT do_process AND NOT do_generate AND NOT do_train THEN 'no_stage'
            WHEN do_process AND (start_text <> '' AND end_text <> '') IS NOT TRUE THEN 'process_arguments'
            WHEN do_generate AND (container_level <> '' AND feature_type <> '' AND metric <> '') IS NOT TRUE
                THEN 'generate_arguments'
            WHEN do_train AND (model_kind <> '' AND (data_path <> '' OR do_process AND do_generate)) IS NOT TRUE
                THEN 'train_arguments'
            WHEN do_generate AND container_level NOT IN ('all', 'app', 'support', 'upperlimit', 'app+support')
                THEN 'unknown_level'
            WHEN do_generate AND feature_type NOT IN ('memory', 'cpu', 'utilization', 'cpu_utilization')
                THEN 'unknown_type'
            WHEN do_train AND model_kind NOT IN ('ARIMA', 'ADDITIVE', 'LSTM') THEN 'unknown_model'
            ELSE 'ok' END AS status,
       if(status = 'ok',
           list_where(['download', 'process', 'generate', 'train'], [do_download, do_process, do_generate, do_train]),
           []) AS stages
FROM run_requests
