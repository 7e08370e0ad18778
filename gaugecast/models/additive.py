"""Per-series additive models with a piecewise-linear trend and Fourier seasonality (Taylor and Letham, 2018).

A model row contains an ``origin`` from which time is measured in days, an ``intercept``, a ``slope``, trend
``changepoints``, Fourier terms (``waves``), and the noise standard deviation ``sigma``. Predictions use native Spark
expressions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from gaugecast.frames import aggregate, with_columns
from gaugecast.functions.aggregates import mean_squared_error, value_if
from gaugecast.functions.times import days_between
from gaugecast.functions.values import all_finite, array_sum, is_finite
from gaugecast.models.kernels import batches, trend
from gaugecast.models.segments import (
    Segments,
    slice_owned,
    count_owned_until,
    sum_vectors,
    unpack_owned,
)
from gaugecast.operators.joins import null_safe_join, skew_join
from gaugecast.operators.preparation import SplitRule
from gaugecast.workspace import stage


@dataclass(frozen=True)
class Seasonality:
    period_days: float
    harmonics: int
    min_span_days: float

    @property
    def periods(self) -> list[float]:
        return [self.period_days / k for k in range(1, self.harmonics + 1)]


# Daily, weekly and yearly seasonalities, each with its number of harmonics and minimum required history.
DAILY, WEEKLY, YEARLY = CYCLES = (
    Seasonality(1, 4, 2),
    Seasonality(7, 3, 14),
    Seasonality(365.25, 10, 730),
)

# Maximum number of candidate changepoints, and the leading fraction of training rows they are evenly spaced over.
MAX_CHANGEPOINTS = 25
CHANGEPOINT_SHARE = 0.8

# Z-score for a two-sided 80% interval under normally distributed errors.
Z_80 = 1.2816

PARAMETERS = ("origin", "intercept", "slope", "changepoints", "waves", "sigma")
DESCRIPTION = "concat(array_size(changepoints), ',', array_size(waves))"
_NUMERIC_PARAMETERS = """concat(array(intercept, slope, sigma), changepoints.at_day, changepoints.delta,
                     waves.period_days, waves.a, waves.b)"""
IS_USABLE = f"({all_finite(_NUMERIC_PARAMETERS)} AND forall(waves.period_days, period -> period > 0))"

# The trend and seasonal components of a prediction ``t`` days after the model's origin.
_TREND = """intercept + slope * t
            + aggregate(changepoints, 0D, (total, change) -> total + change.delta * greatest(t - change.at_day, 0D))"""
_SEASONAL = """aggregate(waves, 0D, (total, wave) -> total + wave.a * sin(2 * pi() * t / wave.period_days)
                                                           + wave.b * cos(2 * pi() * t / wave.period_days))"""

# Maximum number of matrix elements per solver batch.
_MAX_BATCH_CELLS = 1 << 17


def fit(
    segments: Segments, rule: SplitRule, cycles: Sequence[Seasonality] = CYCLES
) -> DataFrame:
    """Fit one model for each series with at least two distinct training timestamps.

    Each segment is reduced to a Gram matrix, the matrices are summed per series, and a small system is solved. A
    series therefore gets exactly the same model whether or not it is split across segments.
    """
    train_df = _prepare_train_segments(segments, rule, cycles).spread()
    metadata_cols = [
        *segments.keys,
        "origin",
        "trained_until",
        "span",
        "lo",
        "scale",
        "knots",
        "periods",
    ]
    gram = _cross_products(
        f"transform({slice_owned('ts', end='n_train')}, at -> {days_between('origin', 'at')} / span)",
        f"transform({slice_owned('y', end='n_train')}, value -> (value - lo) / scale)",
        "transform(knots, knot -> knot / span)",
        "transform(periods, period -> period / span)",
    )
    solutions = train_df.where(f"n_train <= {segments.size}").select(
        *metadata_cols, _solve(gram).alias("solution")
    )
    if segments.any_split:
        split_df = train_df.where(f"n_train > {segments.size}")
        gram_sums = sum_vectors(
            split_df.withColumn("part", gram), segments.keys, "part.products"
        )
        with_sums = null_safe_join(
            split_df.where("segment = 0"), gram_sums, segments.keys
        )
        total_gram = expr("struct(total AS products, size(knots) AS n_knots)")
        solutions = solutions.unionByName(
            with_sums.select(*metadata_cols, _solve(total_gram).alias("solution"))
        )
    return _unscale_solutions(solutions).select(
        *segments.keys, "trained_until", *PARAMETERS, "drift"
    )


def evaluate(df: DataFrame) -> DataFrame:
    """Add ``trend``, ``seasonal``, ``yhat`` and an 80% prediction interval to rows with ``ts`` and model columns.

    If the model has a ``drift`` column, the interval widens after ``trained_until``.
    """
    components = with_columns(
        with_columns(df, t=days_between("origin", "ts")),
        trend=_TREND,
        seasonal=_SEASONAL,
    )
    stddev = "sigma"
    if "drift" in df.columns:
        stddev = f"sqrt(sigma * sigma + drift * pow(greatest({days_between('trained_until', 'ts')}, 0D), 3))"
    return with_columns(
        components.drop("t"),
        yhat="trend + seasonal",
        yhat_lower=f"trend + seasonal - {Z_80}D * {stddev}",
        yhat_upper=f"trend + seasonal + {Z_80}D * {stddev}",
    )


def predict(segments: Segments, models: DataFrame, how: str = "inner") -> DataFrame:
    """Predict each sample using its series' model. A 'left' join keeps series that have no model."""
    return evaluate(
        unpack_owned(segments.join(models, how).spread(), [*models.columns, "n"])
    )


def forecast(modelled: Segments, _: SplitRule) -> DataFrame:
    """Add a ``yhat`` array, with one prediction per timestamp, to segments already joined to their models."""
    days = f"transform({slice_owned('ts')}, at -> {days_between('origin', 'at')})"
    return with_columns(
        modelled.spread(), yhat=f"transform({days}, t -> {_TREND} + {_SEASONAL})"
    )


def forecast_hours(models: DataFrame, hours: int) -> DataFrame:
    """Return each model's hourly forecasts from 1 to ``hours`` hours after ``trained_until``."""
    steps = with_columns(models, hours_ahead=f"explode(sequence(1, {hours}))")
    return evaluate(
        with_columns(
            steps,
            ts="timestamp_micros(unix_micros(trained_until) + hours_ahead * 3600000000L)",
        )
    )


def select_best_out_of_sample(
    segments: Segments, models: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Select each series' usable model with the lowest ``mse`` on samples after its candidates' latest training cutoff.

    Errors within the relative ``tolerance`` of the minimum are treated as ties, broken by the smallest ``model_id``.
    """
    keys = segments.keys
    cutoffs = aggregate(
        models.where(IS_USABLE),
        keys,
        seen_until="max(trained_until)",
        n_candidates="count(*)",
    )
    with_cutoffs = segments.join(cutoffs).with_columns(
        first_unseen=f"own_from + {count_owned_until('seen_until')}"
    )
    with_models = (
        with_cutoffs.where("first_unseen < own_to")
        .join_many(models, "model_id")
        .where(IS_USABLE)
    )
    candidate_keys = [*with_models.keys, "n_candidates"]
    predictions = evaluate(
        unpack_owned(
            with_models.spread(), [*candidate_keys, *PARAMETERS], "first_unseen"
        )
    )
    errors = stage(
        aggregate(
            predictions,
            candidate_keys,
            n_scored="count(*)",
            mse=mean_squared_error("y - yhat"),
        ),
        "errors",
    )

    with_min_mse = skew_join(errors, aggregate(errors, keys, lowest="min(mse)"), keys)
    tied_models = with_min_mse.where(f"mse <= lowest * (1 + {tolerance}D)")
    best_models = aggregate(
        tied_models, keys, winner="min(struct(model_id, n_candidates, n_scored, mse))"
    )
    return best_models.select(*keys, "winner.*")


def _prepare_train_segments(
    segments: Segments, rule: SplitRule, cycles: Sequence[Seasonality]
) -> Segments:
    """Return the training segments with their series-level scaling parameters, ``knots`` and ``periods``."""
    times = slice_owned("ts", end="n_train")
    values = slice_owned("y", end="n_train")
    with_bounds = (
        segments.with_columns(n_train=rule.train_end)
        .where("own_from < n_train")
        .with_totals(
            origin=("min({})", f"array_min({times})"),
            trained_until=("max({})", f"array_max({times})"),
            lo=("min({})", f"array_min({values})"),
            hi=("max({})", f"array_max({values})"),
        )
        .where(f"trained_until > origin AND {is_finite('hi - lo')}")
        .with_columns(
            span=days_between("origin", "trained_until"),
            scale="nvl(nullif(greatest(abs(lo), abs(hi)), 0D), 1D)",
            last_knot=f"floor(n_train * {CHANGEPOINT_SHARE}D) - 1",
        )
    )
    n_knots = f"greatest(least({MAX_CHANGEPOINTS}, last_knot), 1)"
    positions = f"transform(sequence(1, {n_knots}), k -> bigint(rint(k * last_knot / {n_knots})))"
    owned_positions = f"filter({positions}, pos -> pos >= own_from AND pos < own_to)"
    knots = f"transform({owned_positions}, pos -> {days_between('origin', 'ts[int(pos - start)]')})"
    periods = (
        value_if(f"span >= {cycle.min_span_days}", f"{period}D")
        for cycle in cycles
        for period in cycle.periods
    )
    return with_bounds.with_totals(
        knots=("flatten(collect_set({}))", knots)
    ).with_columns(
        knots="sort_array(array_distinct(filter(knots, knot -> knot > 0 AND knot < span)))",
        periods=f"array_compact(array({', '.join(['double(NULL)', *periods])}))",
    )


def _unscale_solutions(solutions: DataFrame) -> DataFrame:
    """Convert each ``solution`` from normalized time and target to a model in original units, dropping failed fits."""
    changepoints = "zip_with(knots, solution.changes, (knot, size) -> struct(knot AS at_day, size * scale / span AS delta))"
    fourier_term = "struct(period AS period_days, solution.waves[2 * k] * scale AS a, solution.waves[2 * k + 1] * scale AS b)"
    total_change = array_sum(
        "transform(solution.changes, size -> abs(size) * scale / span)"
    )
    return with_columns(
        solutions.where(is_finite("solution.sigma + solution.slope")),
        intercept="lo + solution.intercept * scale",
        slope="solution.slope * scale / span",
        changepoints=f"filter({changepoints}, change -> change.delta != 0)",
        waves=f"transform(periods, (period, k) -> {fourier_term})",
        sigma="solution.sigma * scale",
        # If slope changes continue at the same rate and magnitude, the trend variance after h days is drift * h^3.
        drift=f"2D / 3 * pow({total_change}, 2) / greatest(size(knots), 1) / span",
    )


def _cross_products(*arg_exprs: str) -> Column:
    """Compute a segment's flattened `trend.gram_matrix`, given that function's arguments as SQL expressions."""

    @arrow_udf("products array<double>, n_knots int")
    def compute_gram_matrices(
        t: pa.Array, y: pa.Array, knots: pa.Array, periods: pa.Array
    ) -> pa.Array:
        rows = zip(*map(batches.split_lists, (t, y, knots, periods)), strict=True)
        products = batches.to_list_array(
            [trend.gram_matrix(*row).ravel() for row in rows]
        )
        return batches.to_struct_array(products=products, n_knots=knots.value_lengths())

    return compute_gram_matrices.asNondeterministic()(*map(expr, arg_exprs))


def _solve(gram: Column) -> Column:
    """Compute the maximum a posteriori (MAP) estimate from a full series' `_cross_products`."""

    @arrow_udf(
        "intercept double, slope double, changes array<double>, waves array<double>, sigma double"
    )
    def solve_trend(systems: pa.Array) -> pa.Array:
        products = batches.split_lists(systems.field("products"))
        n_knots = systems.field("n_knots").tolist()
        intercept, slope, sigma = np.zeros((3, len(products)))
        slope_deltas = [None] * len(products)
        fourier_coefs = [None] * len(products)
        for (n_cells, k), indices in batches.group_rows_by_shape(
            map(len, products), n_knots, cells=_MAX_BATCH_CELLS
        ):
            gram_matrices = batches.to_padded_matrix(
                products, indices, n_cells
            ).reshape(len(indices), math.isqrt(n_cells), -1)
            weights, variance = trend.fit_map_estimate(gram_matrices, k)
            intercept[indices], slope[indices], sigma[indices] = (
                weights[:, 0],
                weights[:, 1],
                np.sqrt(variance),
            )
            for i, row_weights in zip(indices, weights, strict=True):
                slope_deltas[i], fourier_coefs[i] = (
                    row_weights[2 : 2 + k],
                    row_weights[2 + k :],
                )
        return batches.to_struct_array(
            intercept=pa.array(intercept),
            slope=pa.array(slope),
            changes=batches.to_list_array(slope_deltas),
            waves=batches.to_list_array(fourier_coefs),
            sigma=pa.array(sigma),
        )

    return solve_trend.asNondeterministic()(gram)
