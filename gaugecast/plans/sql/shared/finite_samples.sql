SELECT * FROM {{samples}} WHERE isfinite(value)
