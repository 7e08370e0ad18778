"""Simple closed-form forecasters, implemented as Spark aggregations over ordered series of ``ts`` and ``y``."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugecast.frames import aggregate, with_columns
from gaugecast.functions.aggregates import mean_squared_error, value_if
from gaugecast.functions.times import days_between
from gaugecast.models.additive import Seasonality
from gaugecast.models.evaluation import MULTI_STEP, ONE_STEP, split_mse
from gaugecast.models.kernels import arma, batches, trend
from gaugecast.models.segments import sum_vectors
from gaugecast.operators.ordering import Series
from gaugecast.operators.preparation import SplitRule, with_split

# Two predictors whose squared correlation is this close to 1 are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-13


def baseline_errors(series: Series, rule: SplitRule) -> DataFrame:
    """Return the MSE of the train-mean, last-train and previous-value baselines per series and non-train split."""
    horizons = {
        "train_mean": MULTI_STEP,
        "last_train": MULTI_STEP,
        "previous": ONE_STEP,
    }
    predictions = (
        with_split(series.where(f"{rule.train_end} > 0"), rule)
        .with_totals(
            train_mean=f"avg({value_if(f'pos < {rule.train_end}', 'y')})",
            last_train=f"max({value_if(f'pos = {rule.train_end} - 1', 'y')})",
        )
        .with_lags(previous=("y", 1))
    )
    mse_exprs = {model: mean_squared_error(f"y - {model}") for model in horizons}
    metrics_df = aggregate(
        predictions.rows.where("split != 'train'"),
        [*series.keys, "split"],
        n_scored="count(*)",
        **mse_exprs,
    )
    stack_args = ", ".join(
        f"'{model}', '{horizon}', {model}" for model, horizon in horizons.items()
    )
    return metrics_df.selectExpr(
        "*", f"stack({len(horizons)}, {stack_args}) AS (model, horizon_kind, mse)"
    ).drop(*horizons)


def first_order_autoregression(series: Series, rule: SplitRule) -> DataFrame:
    """Fit a least-squares AR(1) model to each series' train split and report its one-step MSE on the later splits."""
    lagged = (
        with_split(series, rule)
        .with_lags(previous=("y", 1))
        .with_columns(x=value_if("split = 'train'", "previous"))
    )
    moments = lagged.with_totals(
        slope="regr_slope(y, x)",
        mean_x="avg(x)",
        mean_y=f"avg({value_if('x IS NOT NULL', 'y')})",
    )
    fitted = moments.with_columns(phi="nvl(slope, 0D)").with_columns(
        intercept="mean_y - phi * mean_x"
    )
    return aggregate(
        fitted.with_columns(yhat="mean_y + phi * (previous - mean_x)").rows,
        series.keys,
        n_train="count_if(split = 'train')",
        intercept="max(intercept)",
        phi="max(phi)",
        valid_mse=split_mse("valid"),
        holdout_mse=split_mse("holdout"),
    )


def second_order_autoregression(series: Series, rule: SplitRule) -> DataFrame:
    """Return the one-step MSE of a least-squares AR(2) fit per series and split, or null if the fit is not unique."""
    lagged = (
        with_split(series, rule)
        .with_lags(y_1=("y", 1), y_2=("y", 2))
        .with_columns(y_0="y")
    )
    train_lags = [
        value_if("split = 'train' AND pos >= 2", f"y_{lag}") for lag in range(3)
    ]
    moments = lagged.with_totals(
        **{f"mean_{lag}": f"avg({train_lags[lag]})" for lag in range(3)},
        **{
            f"cov_{a}{b}": f"covar_pop({train_lags[a]}, {train_lags[b]})"
            for a, b in ((0, 1), (0, 2), (1, 1), (1, 2), (2, 2))
        },
    )
    determinant = "cov_11 * cov_22 - cov_12 * cov_12"
    is_full_rank = f"{determinant} > {_COLLINEARITY_TOLERANCE}D * cov_11 * cov_22"
    fitted = moments.with_columns(
        determinant=value_if(is_full_rank, determinant)
    ).with_columns(
        phi1="(cov_01 * cov_22 - cov_02 * cov_12) / determinant",
        phi2="(cov_02 * cov_11 - cov_01 * cov_12) / determinant",
    )
    return aggregate(
        fitted.rows.where("pos >= 2"),
        [*series.keys, "split"],
        n_scored="count(*)",
        intercept="max(mean_0 - phi1 * mean_1 - phi2 * mean_2)",
        phi1="max(phi1)",
        phi2="max(phi2)",
        mse=mean_squared_error(
            "(y - mean_0) - phi1 * (y_1 - mean_1) - phi2 * (y_2 - mean_2)"
        ),
    )


def arima_110_forecast(series: Series, rule: SplitRule) -> DataFrame:
    """Fit ARIMA(1,1,0) without drift. Return every row with its ``split`` and, after train, the forecast ``yhat``.

    Holdout rows also get ``yhat_shifted``: the forecast as if the holdout split immediately followed the train split.
    """
    differenced = (
        with_split(series, rule)
        .with_lags(y_1=("y", 1), y_2=("y", 2))
        .with_columns(z="y - y_1", z_1="y_1 - y_2")
    )
    is_train = "split = 'train'"
    is_last_train = f"pos = {rule.train_end} - 1"
    fitted = differenced.with_totals(
        products=f"sum({value_if(is_train, 'z * z_1')})",
        squares=f"sum({value_if(is_train, 'z_1 * z_1')})",
        last_y=f"max({value_if(is_last_train, 'y')})",
        last_z=f"max({value_if(is_last_train, 'z')})",
    ).with_columns(
        phi=f"least(greatest(nvl(try_divide(products, squares), 0D), -{arma.BOUND}D), {arma.BOUND}D)"
    )

    def forecast_expr(start: str) -> str:
        return value_if(
            f"pos >= {start}",
            f"last_y + last_z * phi * (1 - pow(phi, pos - {start} + 1)) / (1 - phi)",
        )

    return fitted.with_columns(
        yhat=forecast_expr(rule.train_end), yhat_shifted=forecast_expr(rule.valid_end)
    ).rows


def rolling_origin_errors(series: Series, tenths: Sequence[int]) -> DataFrame:
    """For each k in ``tenths``, fit a linear trend to the first k tenths of the series and evaluate it on the next."""
    with_time = series.with_totals(origin="min(ts)").with_columns(
        t=days_between("origin", "ts")
    )
    moments = {}
    for k in tenths:
        t, y = (value_if(f"pos < n * {k} div 10", column) for column in ("t", "y"))
        moments |= {
            f"slope_{k}": f"regr_slope({y}, {t})",
            f"t_{k}": f"avg({t})",
            f"y_{k}": f"avg({y})",
        }

    def fold_metrics_expr(k: int) -> str:
        is_test = f"pos >= n * {k} div 10 AND pos < n * {k + 1} div 10"
        mse = mean_squared_error(
            f"y - y_{k} - nvl(slope_{k}, 0D) * (t - t_{k})", is_test
        )
        return f"""struct({k} AS tenth, max(n) * {k} div 10 AS n_train, count_if({is_test}) AS n_test,
                          nvl(max(slope_{k}), 0D) AS slope_per_day, {mse} AS mse)"""

    fitted_df = with_time.with_totals(**moments).rows
    metrics_df = aggregate(
        fitted_df,
        series.keys,
        results=f"array({', '.join(map(fold_metrics_expr, tenths))})",
    )
    return metrics_df.selectExpr(*series.keys, "inline(results)")


def ridge_seasonal_trend(
    series: Series,
    rule: SplitRule,
    seasonalities: Sequence[Seasonality],
    penalty: float,
) -> DataFrame:
    """Fit a linear trend plus seasonality to a single series without keys, and add ``split`` and ``yhat`` columns.

    Each partition reduces its train rows to one small Gram matrix. The result is empty if there are no train rows.
    """
    periods = np.array(
        [period for seasonality in seasonalities for period in seasonality.periods]
    )
    df = (
        with_split(series.with_totals(origin="min(ts)"), rule)
        .with_columns(t=days_between("origin", "ts"))
        .rows
    )

    def compute_partial_gram(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        columns = (
            (batch["t"].to_numpy(), batch["y"].to_numpy()) for batch in record_batches
        )
        total = sum(trend.gram_matrix(t, y, np.zeros(0), periods) for t, y in columns)
        if np.ndim(total):
            yield pa.record_batch(
                [batches.to_list_array([total.ravel()])], ["products"]
            )

    partials_df = (
        df.where("split = 'train'")
        .select("t", "y")
        .mapInArrow(compute_partial_gram, "products array<double>")
    )
    products = np.array(sum_vectors(partials_df, [], "products").first()["total"])
    if not len(products):
        return with_columns(df, yhat="double(NULL)").limit(0)

    terms = [
        "1",
        "t",
        *(
            f"{func}(2 * pi() * t / {period}D)"
            for period in periods
            for func in ("sin", "cos")
        ),
    ]
    weights = trend.solve_ridge(products.reshape(len(terms) + 1, -1), penalty)
    weighted_terms = (
        f"double('{weight}') * {term}"
        for weight, term in zip(weights, terms, strict=True)
    )
    return with_columns(df, yhat=" + ".join(weighted_terms))
