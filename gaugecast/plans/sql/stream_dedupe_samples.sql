SELECT DISTINCT series_id, ts, value FROM {{finite_samples}}
