SELECT series_id, ts, value, loaded_at
FROM {{finite_samples}}
QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY loaded_at DESC, value DESC) = 1
