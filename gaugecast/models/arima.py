"""Per-series ARIMA: grid search over orders, select the best model, and forecast from the saved model row alone.

A model row contains ``d``, ``center``, the ``ar`` and ``ma`` coefficients, and ``recent_values`` and
``recent_errors``, both newest first. Lags and forecast steps are measured in rows, not elapsed time.
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyarrow import Array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from gaugecast.frames import aggregate, with_columns
from gaugecast.functions.aggregates import collect_ordered, value_if
from gaugecast.functions.values import all_finite, array_sum, is_finite
from gaugecast.models.evaluation import flag_best_model
from gaugecast.models.kernels import arma, arma_search, batches
from gaugecast.models.segments import (
    Segments,
    pad_to_owned,
    slice_positions,
    slice_owned,
    count_owned_until,
    unpack_owned,
)
from gaugecast.operators.joins import Lookup
from gaugecast.operators.preparation import SplitRule
from gaugecast.workspace import ScratchScope, stage

Order = tuple[int, int, int]

# The (p, d, q) orders searched during tuning. Ties are broken by position in the grid.
GRID = tuple(product((1, 2), (0, 1), (0, 1, 2)))

PARAMETERS = ("d", "center", "ar", "ma", "recent_values", "recent_errors")
DESCRIPTION = "concat(array_size(ar), ',', d, ',', array_size(ma))"
IS_USABLE = f"""coalesce(d IN (0, 1) AND {is_finite("center")} AND {" AND ".join(map(all_finite, PARAMETERS[2:]))}
                         AND size(recent_values) >= size(ar) + d AND size(recent_errors) >= size(ma), false)"""

_ORDER_COLUMNS = ("grid_pos", "p", "d", "q")
_FIT_COLUMNS = (
    "n_train",
    "trained_until",
    "center",
    "ar",
    "ma",
    "recent_values",
    "recent_errors",
    "mse",
)

# State at the end of the training split, read from the last training segment.
_TRAIN_END = {
    "trained_until": "ts[int(least(own_to, n_train) - start) - 1]",
    "recent_values": f"reverse({slice_positions('y', 'n_train - p - d', 'n_train')})",
}

# Maximum number of array elements per vectorized batch.
_STACK_CELLS = 1 << 16


def fit(segments: Segments, rule: SplitRule, orders: Sequence[Order]) -> DataFrame:
    """Fit one model per series and order on the training split, using conditional least squares.

    Each model includes its one-step ``mse``. A mean is fitted only when d is 0. Failed fits have null coefficients.
    """
    models = _with_fitted_models(segments, rule, orders).where("segment = 0")
    return models.select(*segments.keys, *_ORDER_COLUMNS, *_FIT_COLUMNS)


def score_orders(
    segments: Segments, rule: SplitRule, orders: Sequence[Order] = GRID
) -> DataFrame:
    """Fit models as in `fit`, adding each model's validation forecast, ``valid_mse`` and ``is_best`` flag."""
    first, end = rule.train_end, rule.valid_end
    validation_df = _with_fitted_models(segments, rule, orders).where(
        f"own_to > {first} AND own_from < {end}"
    )
    segment_scores = with_columns(
        validation_df.withColumn("yhat", _forecast(first, end)),
        sse=array_sum(
            f"zip_with({slice_owned('y', first, end)}, yhat, (a, b) -> (a - b) * (a - b))"
        ),
    )
    # When no series is split across segments, scoring and model selection share a single shuffle.
    scored = aggregate(
        (
            segment_scores
            if segments.any_split
            else segment_scores.repartition(*segments.keys)
        ),
        [*segments.keys, *_ORDER_COLUMNS],
        model=f"first(struct({', '.join(_FIT_COLUMNS)}))",
        valid_yhat=f"flatten({collect_ordered('segment', 'yhat')})",
        valid_mse="try_divide(sum(sse), sum(array_size(yhat)))",
    )
    null_if_failed = {
        name: value_if(is_finite("valid_mse"), name)
        for name in ("model", "valid_yhat", "valid_mse")
    }
    candidates = (
        with_columns(scored, **null_if_failed).select("*", "model.*").drop("model")
    )
    return flag_best_model(candidates, segments.keys, "valid_mse", "grid_pos")


def tune(
    segments: Segments, rule: SplitRule, orders: Sequence[Order] = GRID
) -> DataFrame:
    """Return the best model for each series, omitting series for which every order fails."""
    best_models = score_orders(segments, rule, orders).where("is_best")
    return best_models.select(*segments.keys, "trained_until", "p", "q", *PARAMETERS)


def forecast(modelled: Segments, rule: SplitRule) -> DataFrame:
    """Add a ``yhat`` array of forecasts beyond the training split to segments already joined to their models.

    ``yhat_shifted`` forecasts the holdout split as if it immediately followed the training split.
    """
    forecast_cols = {
        "yhat": _forecast(rule.train_end, "n"),
        "yhat_shifted": _forecast(rule.valid_end, "n"),
    }
    return with_columns(
        modelled.rows.withColumns(forecast_cols),
        **{name: pad_to_owned(name) for name in forecast_cols},
    )


def predict(segments: Segments, models: DataFrame, rule: SplitRule) -> DataFrame:
    """Return the output of `forecast` as one row per position after the training split."""
    forecasts = forecast(
        segments.join(models.select(*segments.keys, *PARAMETERS)), rule
    )
    rows = unpack_owned(
        forecasts, [*segments.keys, "n"], beside=["yhat", "yhat_shifted"]
    )
    return rows.where(f"pos >= {rule.train_end}")


def predict_saved(segments: Segments, models: DataFrame) -> DataFrame:
    """For each usable ``model_id``, return the samples after ``trained_until`` with their ``step`` and forecast."""
    with_models = segments.join_many(models, "model_id").where(IS_USABLE)
    with_counts = with_models.with_totals(
        n_seen=("sum({})", count_owned_until("trained_until"))
    )
    forecasts = with_counts.rows.where("own_to > n_seen").withColumn(
        "yhat", _forecast("n_seen", "n")
    )
    out_of_sample = unpack_owned(
        forecasts, [*with_models.keys, "n_seen"], "n_seen", ["yhat"]
    )
    return with_columns(out_of_sample, step="pos - n_seen + 1").drop("n_seen")


def _with_fitted_models(
    segments: Segments, rule: SplitRule, orders: Sequence[Order]
) -> DataFrame:
    """Return one row per segment and order with the series' fitted model. Single-segment series need no join."""
    if not orders or any(len(order) != 3 or min(order) < 0 for order in orders):
        raise ValueError("an ARIMA order is three numbers (p, d, q), none negative")
    grid = [
        dict(zip(_ORDER_COLUMNS, (grid_pos, *order), strict=True))
        for grid_pos, order in enumerate(orders)
    ]
    trainable = segments.with_columns(n_train=rule.train_end).where("n_train > 0")
    rows = _fit_whole_series(trainable.whole.fan_out(grid))
    if segments.any_split:
        rows = rows.unionByName(
            trainable.split.join(_fit_split_series(trainable.split, grid)).rows
        )
    return with_columns(
        rows,
        center="coefficients[0]",
        ar="slice(coefficients, 2, p)",
        ma="slice(coefficients, 2 + p, q)",
        mse="try_divide(sse, n_train - d - p)",
    )


def _fit_whole_series(rows: DataFrame) -> DataFrame:
    """Fit each single-segment series, adding its ``coefficients``, training ``sse`` and initial forecast state."""

    @arrow_udf("coefficients array<double>, recent_errors array<double>, sse double")
    def fit_arima(y: Array, ps: Array, ds: Array, qs: Array) -> Array:
        d = ds.to_numpy()
        differenced = [
            np.diff(values, n_diffs)
            for values, n_diffs in zip(batches.split_lists(y), d, strict=True)
        ]
        lengths = np.array([len(series) for series in differenced])
        coefficients, recent_errors, sse_values = (
            [None] * len(differenced) for _ in range(3)
        )
        widths = map(batches.padded_width, lengths.tolist())
        for (width, p, q), indices in batches.group_rows_by_shape(
            widths, ps.tolist(), qs.tolist(), cells=_STACK_CELLS
        ):
            stacked = batches.to_padded_matrix(differenced, indices, width + p)
            with np.errstate(all="ignore"):
                models = arma.estimate(
                    stacked, lengths[indices], p, q, with_mean=d[indices] == 0
                )
                for i, model, padded_errors in zip(
                    indices,
                    models,
                    arma.one_step_errors(stacked, models, p),
                    strict=True,
                ):
                    errors = padded_errors[: lengths[i]]
                    sse = np.square(errors).sum()
                    if lengths[i] > p + q and np.isfinite(sse):
                        coefficients[i], recent_errors[i], sse_values[i] = (
                            model,
                            errors[::-1][:q].copy(),
                            sse,
                        )
        return batches.to_struct_array(
            coefficients=batches.to_list_array(coefficients),
            recent_errors=batches.to_list_array(recent_errors),
            sse=pa.array(sse_values, pa.float64()),
        )

    fitted = rows.withColumn(
        "fit",
        fit_arima.asNondeterministic()(
            F.expr(slice_positions("y", "0", "n_train")), "p", "d", "q"
        ),
    )
    return with_columns(fitted.select("*", "fit.*").drop("fit"), **_TRAIN_END)


def _fit_split_series(segments: Segments, grid: Sequence[dict]) -> DataFrame:
    """Fit multi-segment series, making one pass over the segments per optimizer iteration. See `arma_search`.

    The optimization is the same as for single-segment series, and all series and orders iterate together. Each
    iteration is staged, so losing an executor requires recomputing at most one iteration.
    """
    candidate_keys = [*segments.keys, *_ORDER_COLUMNS]
    with ScratchScope(segments.rows.sparkSession) as scratch:
        train = replace(
            segments, rows=stage(segments.where("own_from < n_train").spread(), "train")
        )
        search_states = _initial_trials(train, grid)
        while (
            lookup := Lookup(search_states, train.keys, n_open="count(trial)")
        ).measures["n_open"]:
            joined = (
                lookup.join(train.rows)
                if lookup.is_small
                else train.join(lookup.table).rows
            )
            summarized = joined.where("trial IS NOT NULL").withColumn(
                "summary", _segment_summary()
            )
            summaries = summarized.selectExpr(
                *search_states.columns,
                "segment",
                "own_to >= n_train AS is_last",
                "summary",
            )
            sorted_summaries = summaries.repartition(
                *candidate_keys
            ).sortWithinPartitions(*candidate_keys, "segment")
            updated_states = sorted_summaries.drop("segment").mapInArrow(
                arma_search.take_steps, lookup.table.schema
            )
            search_states = updated_states.union(lookup.table.where("trial IS NULL"))
        return scratch.keep(
            lookup.table.select(
                *candidate_keys, *_TRAIN_END, *arma_search.RESULT_FIELDS
            ),
            "models",
        )


def _initial_trials(train: Segments, grid: Sequence[dict]) -> DataFrame:
    """Build the initial search state per series and order, with the differenced series' ``shift`` and ``scale``."""
    diff_lambda = "(z, once) -> zip_with(slice(z, 2, size(z)), slice(z, 1, size(z) - 1), (now, before) -> now - before)"
    differenced = f"aggregate(array_repeat(0, d), {slice_positions('y', 'own_from - d', 'n_train')}, {diff_lambda})"
    series_stats = aggregate(
        with_columns(train.fan_out(grid), z=differenced),
        [*train.keys, *_ORDER_COLUMNS],
        **{name: f"max_by({expr}, segment)" for name, expr in _TRAIN_END.items()},
        mean=f"try_divide(sum({array_sum('z')}), sum(size(z)))",
        lo="min(array_min(z))",
        hi="max(array_max(z))",
    )
    with_shift = with_columns(
        series_stats, shift="IF(d = 0, least(greatest(mean, lo), hi), 0D)"
    )
    null_cols = {
        name: f"CAST(NULL AS {dtype})"
        for name, dtype in (
            arma_search.STATE_FIELDS | arma_search.RESULT_FIELDS
        ).items()
    }
    initial_cols = {
        "scale": "nvl(nullif(greatest(hi - shift, shift - lo), 0D), 1D)",
        "trial": "array_repeat(0D, 1 + p)",
    }
    return with_columns(with_shift, **null_cols | initial_cols).drop("mean", "lo", "hi")


def _segment_summary() -> Column:
    @arrow_udf("array<double>")
    def summarize_arima(
        y: Array, trials: Array, ps: Array, ds: Array, shifts: Array, scales: Array
    ) -> Array:
        arguments = *map(batches.split_lists, (y, trials)), *(
            column.tolist() for column in (ps, ds, shifts, scales)
        )
        with np.errstate(all="ignore"):
            return batches.to_list_array(list(map(arma_search.summarize, *arguments)))

    train_values = F.expr(slice_positions("y", "own_from - p - d", "n_train"))
    return summarize_arima.asNondeterministic()(
        train_values, "trial", "p", "d", "shift", "scale"
    )


def _forecast(first: str, end: str) -> Column:
    """Forecast a segment's owned positions in ``[first, end)``, where ``first`` is forecast step 1."""

    @arrow_udf("array<double>")
    def forecast_arima(
        ars: Array,
        ds: Array,
        mas: Array,
        states: Array,
        levels: Array,
        skips: Array,
        counts: Array,
    ) -> Array:
        ar, ma, state = map(batches.split_lists, (ars, mas, states))
        level, count = levels.tolist(), counts.tolist()
        forecasts = [None] * len(count)
        shapes = (
            map(batches.padded_width, count),
            map(len, ar),
            ds.tolist(),
            map(len, ma),
            skips.tolist(),
        )
        for (width, p, d, q, skip), indices in batches.group_rows_by_shape(
            *shapes, cells=_STACK_CELLS
        ):
            model = (
                batches.to_padded_matrix(ar, indices, p),
                d,
                batches.to_padded_matrix(ma, indices, q),
            )
            with np.errstate(all="ignore"):
                paths = arma.forecast_steps(
                    *model,
                    batches.to_padded_matrix(state, indices, p + d + q),
                    skip,
                    width,
                )
                for i, path in zip(indices, paths, strict=True):
                    forecasts[i] = (
                        None if level[i] is None else level[i] + path[: count[i]]
                    )
        return batches.to_list_array(forecasts)

    # A differenced model is level-invariant, so any level works; the last value minimizes precision loss.
    level = value_if("ar IS NOT NULL", "IF(d = 0, center, get(recent_values, 0))")
    deviations = f"transform(slice(recent_values, 1, array_size(ar) + d), value -> value - {level})"
    state = f"concat({deviations}, slice(recent_errors, 1, array_size(ma)))"
    start_pos = f"greatest({first}, own_from)"
    skip = f"{start_pos} - {first}"
    count = f"greatest(least({end}, own_to) - {start_pos}, 0)"
    return forecast_arima.asNondeterministic()(
        *map(F.expr, ("ar", "d", "ma", state, level, skip, count))
    )
