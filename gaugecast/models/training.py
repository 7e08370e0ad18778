"""Common interface for training, saving and backtesting the three forecasters."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from gaugecast.frames import aggregate, with_columns
from gaugecast.functions.aggregates import collect_ordered, value_if
from gaugecast.functions.values import array_sum, finite_or_null
from gaugecast.models import additive, arima, lstm
from gaugecast.models.evaluation import MULTI_STEP, ONE_STEP, SPLITS
from gaugecast.models.segments import (
    Segments,
    slice_positions,
    slice_owned,
    unpack_owned,
)
from gaugecast.operators.preparation import ADDITIVE, CUMULATIVE, SplitRule
from gaugecast.session import run_concurrently
from gaugecast.sources.tables import save
from gaugecast.workspace import ScratchScope, stage

MIN_ROWS = 30
# Series of at least this length have at least one window in each of the three splits.
MIN_LSTM_ROWS = 101

ERRORS = tuple(f"{split}_mse" for split in SPLITS)


@dataclass(frozen=True)
class Forecaster:
    """A model family with its split rule and its train and forecast functions.

    ``description`` is a SQL expression over a model row. ``forecast`` takes segments joined with their model's columns
    and adds a ``yhat`` array with one element per owned position.
    """

    kind: str
    rule: SplitRule
    min_rows: int
    horizon_kind: str
    description: str
    train: Callable[[Segments, SplitRule], DataFrame]
    forecast: Callable[[Segments, SplitRule], DataFrame]
    needs_two_times: bool = False


FORECASTERS = {
    "ARIMA": Forecaster(
        "arima",
        CUMULATIVE,
        MIN_ROWS,
        MULTI_STEP,
        arima.DESCRIPTION,
        arima.tune,
        arima.forecast,
    ),
    "ADDITIVE": Forecaster(
        "additive",
        ADDITIVE,
        MIN_ROWS,
        MULTI_STEP,
        additive.DESCRIPTION,
        additive.fit,
        additive.forecast,
        True,
    ),
    "LSTM": Forecaster(
        "lstm",
        ADDITIVE,
        MIN_LSTM_ROWS,
        ONE_STEP,
        lstm.DESCRIPTION,
        lstm.tune,
        lstm.forecast,
    ),
}


@dataclass(frozen=True)
class Backtest:
    """Backtest result: the saved ``models``, and ``forecasts`` with each segment's model, predictions and errors.

    Predictions stay packed in arrays, with null at positions that have no prediction. For a series that is ineligible
    for training, ``obstacle`` holds the skip reason.
    """

    forecaster: Forecaster
    segments: Segments
    models: DataFrame
    forecasts: DataFrame

    def per_series(self, **extra_aggregates: str) -> DataFrame:
        """Return each series with ``n``, its model, the prediction count and MSE per split, and ``extra_aggregates``.

        ``status`` is 'ok' or the reason there is no usable model: 'too_short', 'one_time' if a trend model has only one
        distinct training timestamp, or 'failed' for an ``eligible`` series whose fit or errors are not finite.
        """
        keys = self.segments.keys
        series = aggregate(
            self.forecasts,
            [*keys, "n", "obstacle"],
            **{
                name: f"first({name})"
                for name in self.models.drop(*keys).columns
                if name in self.forecasts.columns
            },
            **{f"n_{split}": f"sum(errors.n_{split})" for split in SPLITS},
            **{
                f"{split}_mse": _mean(f"errors.sse_{split}", f"errors.n_{split}")
                for split in SPLITS
            },
            **extra_aggregates,
        )
        is_scored = " AND ".join(
            f"(n_{split} = 0 OR {split}_mse IS NOT NULL)" for split in SPLITS
        )
        status = f"nvl(obstacle, IF({is_scored}, 'ok', 'failed'))"
        return with_columns(series, eligible="obstacle IS NULL", status=status).drop(
            "obstacle"
        )

    def aligned(self, *model_columns: str) -> DataFrame:
        """Return each sample of the eligible series with its ``split``, ``model_columns`` and any predictions."""
        keys = self.segments.keys
        yhat_cols = [name for name in self.forecasts.columns if name.startswith("yhat")]
        samples = unpack_owned(
            self.forecasts.where("obstacle IS NULL"),
            [*keys, "n", *model_columns],
            beside=yhat_cols,
        )
        split = f"{self.forecaster.rule.name_at('pos')} AS split"
        return samples.selectExpr(
            *keys, "pos", "ts", split, "y", *model_columns, *yhat_cols
        )


def collect_predictions(start: str = "0") -> str:
    """Build a `Backtest.per_series` aggregate of the ordered predictions from ``start`` on, or null without a model."""
    segment_predictions = (
        f"array_compact({slice_positions('yhat', start, 'n', 'own_from')})"
    )
    return value_if(
        "count(yhat) > 0", f"flatten({collect_ordered('segment', segment_predictions)})"
    )


def mean_squared_error(predictions: str, start: str, end: str) -> str:
    """Build a `Backtest.per_series` aggregate for the MSE of a prediction array over a range of positions."""
    return _mean(*_squared_errors(predictions, start, end))


def save_models(models: DataFrame, forecaster: Forecaster, out: str) -> DataFrame:
    """Save models, tagged with their ``kind``, hyperparameters ``params`` and ``saved_at``, and read them back."""
    tags = {
        "kind": repr(forecaster.kind),
        "params": forecaster.description,
        "saved_at": "current_timestamp()",
    }
    return save(with_columns(models, **tags), f"{out}/models/{forecaster.kind}")


def backtest(segments: Segments, forecaster: Forecaster, out: str) -> Backtest:
    """Train and score a model for every eligible series, saving the models under ``out``.

    Predictions use the reloaded models, so the scores reflect exactly what was saved.
    """
    candidates = segments.where(f"n >= {forecaster.min_rows}")
    rule = forecaster.rule
    with ScratchScope(segments.rows.sparkSession):
        models = save_models(forecaster.train(candidates, rule), forecaster, out)

    split_bounds = ("0", rule.train_end, rule.valid_end, "n")
    split_errors = {
        split: _squared_errors("yhat", *split_bounds[i : i + 2])
        for i, split in enumerate(SPLITS)
    }
    errors = ", ".join(
        f"{sse} AS sse_{split}, {count} AS n_{split}"
        for split, (sse, count) in split_errors.items()
    )
    forecasts = with_columns(
        forecaster.forecast(candidates.join(models), rule), errors=f"struct({errors})"
    )
    skipped = _with_skip_reason(
        segments.join(models.select(*segments.keys), "left_anti"), forecaster
    )
    return Backtest(
        forecaster,
        segments,
        models,
        forecasts.unionByName(skipped, allowMissingColumns=True),
    )


def backtest_all(
    spark: SparkSession, runs: Iterable[tuple[Segments, Forecaster]], out: str
) -> list[Backtest]:
    """Run `backtest` concurrently for forecasters of different kinds, each on its own segments."""
    return run_concurrently(
        spark,
        *(
            partial(backtest, segments, forecaster, out)
            for segments, forecaster in runs
        ),
    )


def save_evaluation(
    backtests: Sequence[Backtest], out: str
) -> tuple[list[Backtest], DataFrame]:
    """Write a predictions table and a table of per-series status and scores for backtests with the same keys.

    Returns the backtests, with their forecasts staged and the models' array columns dropped from them, and the scores.
    """
    spark = backtests[0].models.sparkSession

    def stage_forecasts(run: Backtest) -> Backtest:
        array_cols = (
            name for name, dtype in run.models.dtypes if dtype.startswith("array")
        )
        return replace(
            run, forecasts=stage(run.forecasts.drop(*array_cols), "forecasts")
        )

    def id_exprs(run: Backtest) -> list[str]:
        kind = run.forecaster.kind
        horizon_kind = run.forecaster.horizon_kind
        return [
            *run.segments.keys,
            f"'{kind}' AS model",
            f"'{horizon_kind}' AS horizon_kind",
        ]

    def select_predictions(run: Backtest) -> DataFrame:
        return (
            run.aligned()
            .where("yhat IS NOT NULL")
            .selectExpr(*id_exprs(run), "pos", "ts", "split", "y", "yhat")
        )

    def select_scores(run: Backtest) -> DataFrame:
        count_cols = (f"n_{split}" for split in SPLITS)
        return run.per_series().selectExpr(
            *id_exprs(run), "n", "status", "params", *count_cols, *ERRORS
        )

    staged_backtests = run_concurrently(
        spark, *(partial(stage_forecasts, run) for run in backtests)
    )
    _, saved_scores = run_concurrently(
        spark,
        lambda: save(
            reduce(DataFrame.union, map(select_predictions, staged_backtests)),
            f"{out}/predictions",
        ),
        lambda: save(
            reduce(DataFrame.union, map(select_scores, staged_backtests)),
            f"{out}/scores",
        ),
    )
    return staged_backtests, saved_scores


def _with_skip_reason(segments: Segments, forecaster: Forecaster) -> DataFrame:
    cases = f"WHEN n < {forecaster.min_rows} THEN 'too_short'"
    if forecaster.needs_two_times:
        train_ts = slice_owned("ts", end=forecaster.rule.train_end)
        time_bounds = {
            "since": ("min({})", f"array_min({train_ts})"),
            "until": ("max({})", f"array_max({train_ts})"),
        }
        segments = segments.with_totals(**time_bounds)
        cases += " WHEN since = until THEN 'one_time'"
    return with_columns(segments.rows, obstacle=f"CASE {cases} END").drop(
        "since", "until"
    )


def _squared_errors(predictions: str, start: str, end: str) -> tuple[str, str]:
    """Return SQL for the sum and count of a segment's squared errors at positions from ``start`` up to ``end``."""
    predicted = slice_positions(predictions, start, end, "own_from")
    squared_errors = f"zip_with({slice_owned('y', start, end)}, {predicted}, (a, b) -> nvl((a - b) * (a - b), 0D))"
    return array_sum(squared_errors), f"size(array_compact({predicted}))"


def _mean(total: str, count: str) -> str:
    return finite_or_null(f"try_divide(sum({total}), sum({count}))")
