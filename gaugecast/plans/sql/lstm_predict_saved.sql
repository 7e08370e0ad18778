WITH usable AS (
    SELECT *, coalesce(nullif(hi - lo, 0), 1) AS span, input_gate || cell_gate || output_gate AS gates,
           flatten(gates) || dense || [lo, hi, bias] AS numbers
    FROM lstm_models
    WHERE len(dense) > 0 AND len(input_gate) = len(dense) AND len(cell_gate) = len(dense)
      AND len(output_gate) = len(dense)
      AND len(gates) = len([unit FOR unit IN gates IF len(unit) = 11])
      AND len(numbers) = len([w FOR w IN numbers IF isfinite(w)])
),
units AS (
    SELECT model_id, unnest(input_gate) AS i, unnest(cell_gate) AS c, unnest(output_gate) AS o, unnest(dense) AS weight
    FROM usable
),
windows AS (
    SELECT model_id, pos, series_id, ts, y / 1048576 AS y, lo, span, bias,
           [(v / 1048576 - lo) / span FOR v IN history] || [1::DOUBLE] AS x
    FROM usable JOIN (
        SELECT *,
               list(y) OVER (PARTITION BY series_id ORDER BY pos ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS history
        FROM {{every_series}}
    ) USING (series_id)
    WHERE pos >= 10 AND epoch_us(ts) > epoch_us(trained_until)
)
SELECT model_id, pos, series_id, ts, y,
       (bias + sum(weight * tanh(tanh(list_dot_product(x, c)) / (1 + exp(-list_dot_product(x, i))))
                          / (1 + exp(-list_dot_product(x, o))))) * span + lo AS yhat
FROM windows JOIN units USING (model_id)
GROUP BY model_id, pos, series_id, ts, y, bias, span, lo
