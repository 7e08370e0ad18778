"""Preprocessing for forecasting: targets, chronological splits, scaling, sliding windows and cross-validation folds."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gaugecast.frames import aggregate, with_columns
from gaugecast.functions.aggregates import value_if
from gaugecast.functions.values import is_finite, scaling_span
from gaugecast.operators.ordering import Series

# Sort observations by time and break ties on the target, so results do not depend on input order.
TIME_ORDER = ("ts", "y")
LOOK_BACK = 10
FOLDS = 3


@dataclass(frozen=True)
class SplitRule:
    """Boundaries of the 'train', 'valid' and 'holdout' splits, as SQL expressions over the series length ``n``."""

    train_end: str
    valid_end: str

    def name_at(self, pos: str) -> str:
        return self._choose(pos, "'train'", "'valid'", "'holdout'")

    def start_at(self, pos: str) -> str:
        """Return SQL for the inclusive start of the split containing ``pos``."""
        return self._choose(pos, "0", self.train_end, self.valid_end)

    def end_at(self, pos: str) -> str:
        """Return SQL for the exclusive end of the split containing ``pos``."""
        return self._choose(pos, self.train_end, self.valid_end, "n")

    def holds_window(self, pos: str, look_back: int, horizon: int) -> str:
        """Return SQL checking that a window's inputs and targets lie in one split. ``pos`` is its first target."""
        return f"({pos} - {look_back} >= {self.start_at(pos)} AND {pos} + {horizon} <= {self.end_at(pos)})"

    def _choose(self, pos: str, train: str, valid: str, holdout: str) -> str:
        return f"""CASE WHEN {pos} < {self.train_end} THEN {train}
                        WHEN {pos} < {self.valid_end} THEN {valid}
                        ELSE {holdout} END"""


# Both rules target 70/20/10 but round differently in floating point: 90 rows give 63/18/9 and 62/18/10, respectively.
CUMULATIVE = SplitRule("floor(n * (1D - 0.2D - 0.1D))", "floor(n * (1D - 0.1D))")
ADDITIVE = SplitRule("floor(0.7D * n)", "(floor(0.7D * n) + floor(0.2D * n))")
ALL_TRAIN = SplitRule("n", "n")


def to_observations(
    df: DataFrame, keep_cols: Sequence[str], target: str = "value"
) -> DataFrame:
    """Select ``keep_cols``, ``ts`` and the target ``y`` from a sample or feature table, dropping non-finite targets."""
    return df.selectExpr(*keep_cols, "ts", f"double({target}) AS y").where(
        is_finite("y")
    )


def with_split(series: Series, rule: SplitRule, name: str = "split") -> Series:
    return series.with_columns(**{name: rule.name_at("pos")})


def minmax_scale(series: Series, rule: SplitRule) -> Series:
    """Add the min-max scaled target ``scaled`` and its scaling parameters ``lo`` and ``span``.

    The parameters are fitted on the train split only, so values in other splits can fall outside [0, 1].
    """
    train_y = value_if(f"pos < {rule.train_end}", "y")
    with_bounds = series.where(f"{rule.train_end} > 0").with_totals(
        lo=f"min({train_y})", hi=f"max({train_y})"
    )
    return with_bounds.with_columns(span=scaling_span("lo", "hi")).with_columns(
        scaled="(y - lo) / span"
    )


def unscale(scaled: str) -> str:
    """Return SQL that inverts `minmax_scale`."""
    return f"({scaled} * span + lo)"


def lookback_windows(
    series: Series, rule: SplitRule, look_back: int = LOOK_BACK, horizon: int = 1
) -> DataFrame:
    """Build supervised windows: inputs ``x`` precede ``pos``, oldest first, and targets ``y`` start at ``pos``."""
    if look_back < 1 or horizon < 1:
        raise ValueError("look-back and horizon must be at least 1")
    lags = {f"back_{k}": ("y", k) for k in range(look_back, 0, -1)}
    leads = {f"ahead_{k}": ("y", -k) for k in range(1, horizon)}
    df = with_split(series.with_lags(**lags, **leads), rule).rows.where(
        rule.holds_window("pos", look_back, horizon)
    )
    inputs = ", ".join(lags)
    targets = ", ".join(["y", *leads])
    return df.selectExpr(
        *series.keys,
        "pos",
        "split",
        "ts",
        f"array({inputs}) AS x",
        f"array({targets}) AS y",
    )


def fold_start(count: str, fold: str, n_folds: int = FOLDS) -> str:
    """Return SQL for a fold's start offset among ``count`` items. Folds are contiguous, 1-based and largest first."""
    return f"((({count}) div {n_folds}) * ({fold} - 1) + least({fold} - 1, ({count}) % {n_folds}))"


def cv_folds(
    series: Series, rule: SplitRule, look_back: int = LOOK_BACK, n_folds: int = FOLDS
) -> DataFrame:
    """Summarize the held-out training windows per series and fold. Series with fewer windows than folds are skipped."""
    with_counts = with_columns(series.rows, n_all=f"{rule.train_end} - {look_back}")
    targets = with_counts.where(
        f"n_all >= {n_folds} AND pos >= {look_back} AND pos < {rule.train_end}"
    )
    fold_flags = (
        f"int(pos - {look_back} >= {fold_start('n_all', str(k), n_folds)})"
        for k in range(1, n_folds + 1)
    )
    return aggregate(
        targets,
        [*series.keys, f"{' + '.join(fold_flags)} AS fold"],
        n_windows="count(*)",
        n_fit="max(n_all) - count(*)",
        first_pos="min(pos)",
        last_pos="max(pos)",
        mean_target="avg(y)",
    )
