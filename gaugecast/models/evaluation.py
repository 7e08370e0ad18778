"""Prediction scoring and model selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gaugecast.frames import aggregate, window, with_columns
from gaugecast.functions.aggregates import mean_squared_error
from gaugecast.functions.values import finite_or_null

SPLITS = ("train", "valid", "holdout")

# One-step-ahead errors (from observed history) and multi-step errors must not be ranked against each other.
ONE_STEP = "one_step"
MULTI_STEP = "multi_step"


def split_mse(split: str, prediction: str = "yhat") -> str:
    """Build the SQL aggregate for one split's mean squared error. Non-finite results become null."""
    return finite_or_null(mean_squared_error(f"y - {prediction}", f"split = '{split}'"))


def score(predictions: DataFrame, keys: Sequence[str], **extra_aggs: str) -> DataFrame:
    """Compute the ``n_<split>`` row counts, ``<split>_mse`` errors and any ``extra_aggs`` for each group."""
    counts = {f"n_{split}": f"count_if(split = '{split}')" for split in SPLITS}
    return aggregate(
        predictions,
        keys,
        **counts,
        **{f"{split}_mse": split_mse(split) for split in SPLITS},
        **extra_aggs,
    )


def flag_best_model(
    candidates: DataFrame, keys: Sequence[str], error: str, tie_breaker: str
) -> DataFrame:
    """Add ``is_best``, true for the candidate with the lowest finite error in each group. Assumes small groups."""
    finite_error = finite_or_null(error)
    rank = f"row_number() OVER ({window(keys)} ORDER BY {finite_error} NULLS LAST, {tie_breaker})"
    return with_columns(
        candidates, is_best=f"{rank} = 1 AND {finite_error} IS NOT NULL"
    )
