"""Per-series LSTM forecasting: cross-validate layer sizes and optimizers, fit, and predict from observed history.

A model row contains ``units``, ``optimizer``, the scaling bounds ``lo`` and ``hi``, and a flat ``weights`` array
whose layout is documented in `gaugecast.models.kernels.network`.
"""

from collections.abc import Sequence
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from gaugecast.frames import aggregate, with_columns, with_scalars
from gaugecast.functions.aggregates import collect_ordered, value_if
from gaugecast.functions.values import all_finite, array_sum, is_finite, scaling_span
from gaugecast.models.evaluation import flag_best_model
from gaugecast.models.kernels import batches, network
from gaugecast.models.lstm_training import (
    TrainingConfig,
    TrainingJob,
    scaled,
    scaled_slice,
)
from gaugecast.models.segments import (
    Segments,
    pad_to_owned,
    slice_owned,
    count_owned_until,
    unpack_owned,
)
from gaugecast.operators.preparation import FOLDS, LOOK_BACK, SplitRule, unscale
from gaugecast.workspace import stage

Candidate = tuple[int, str]

# Hyperparameter grid of (layer size, optimizer). Ties are broken by grid order.
GRID = tuple(product((50, 100, 150), network.LEARNING_RATES))
DEFAULT = (50, "Adam")

DESCRIPTION = "concat(units, ',', optimizer)"
GATES = ("input_gate", "cell_gate", "output_gate")
_SAVED_WEIGHTS = (
    f"concat({', '.join(f'flatten({gate})' for gate in GATES)}, dense, array(bias))"
)
_GATE_SHAPE_CHECKS = (
    f"size({gate}) = size(dense) AND forall({gate}, unit -> size(unit) = {LOOK_BACK + 1})"
    for gate in GATES
)
IS_USABLE = f"""coalesce(size(dense) > 0 AND {" AND ".join(_GATE_SHAPE_CHECKS)}
                         AND {all_finite(f"concat({_SAVED_WEIGHTS}, array(lo, hi))")}, false)"""

# Total number of weights across the networks in one vectorized prediction batch.
_WEIGHTS_PER_BATCH = 1 << 14


def score_candidates(
    segments: Segments,
    rule: SplitRule,
    grid: Sequence[Candidate] = GRID,
    setup: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Cross-validate each candidate on contiguous folds of each series' training split.

    Returns one row per series and candidate with the scaled MSE of each fold, their mean, and ``is_best``.
    """
    _check_candidates(grid)
    variants = [
        {"grid_pos": grid_pos, "units": units, "optimizer": optimizer, "fold": fold}
        for grid_pos, (units, optimizer) in enumerate(grid)
        for fold in range(1, FOLDS + 1)
    ]
    cv_job = TrainingJob(
        with_scaling(segments, rule),
        rule,
        setup,
        variants=variants,
        score_at=[setup.epochs],
    )
    scores = aggregate(
        cv_job.run(keep_weights=False).repartition(*segments.keys),
        [*segments.keys, "grid_pos", "units", "optimizer"],
        fold_sizes=collect_ordered("fold", "n_scored"),
        fold_mse=collect_ordered("fold", "losses[0]"),
    )
    mean_scores = with_columns(scores, mean_mse=f"{array_sum('fold_mse')} / {FOLDS}")
    return flag_best_model(mean_scores, segments.keys, "mean_mse", "grid_pos")


def tune(
    segments: Segments,
    rule: SplitRule,
    grid: Sequence[Candidate] = GRID,
    setup: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Select the best candidate for each series and refit it on the full training split."""
    best_scores = score_candidates(segments, rule, grid, setup).where("is_best")
    best_params = stage(
        best_scores.select(*segments.keys, "units", "optimizer"), "winners"
    )
    return _fit(with_scaling(segments, rule).join(best_params), rule, setup)


def fit(
    segments: Segments,
    rule: SplitRule,
    candidate: Candidate = DEFAULT,
    setup: TrainingConfig = TrainingConfig(),
    curve: bool = False,
) -> DataFrame:
    """Fit one model per series.

    If ``curve`` is set, ``losses`` contains the scaled training loss before training and after each epoch.
    """
    configured = with_scaling(segments, rule).with_columns(
        **_candidate_columns(candidate)
    )
    return _fit(configured, rule, setup, range(setup.epochs + 1) if curve else ())


def fit_shared(
    segments: Segments,
    rule: SplitRule,
    candidate: Candidate = DEFAULT,
    setup: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Fit a single network on the training windows of all series and return one row with its ``weights``."""
    configured = with_scaling(segments, rule).with_columns(
        **_candidate_columns(candidate)
    )
    return TrainingJob(
        configured, rule, setup, carried=["units", "optimizer"], is_shared=True
    ).run()


def with_scaling(segments: Segments, rule: SplitRule) -> Segments:
    """Add the min ``lo``, max ``hi`` and last timestamp ``trained_until`` of each series' training split."""
    timestamps = slice_owned("ts", end=rule.train_end)
    values = slice_owned("y", end=rule.train_end)
    with_bounds = segments.with_totals(
        lo=("min({})", f"array_min({values})"),
        hi=("max({})", f"array_max({values})"),
        trained_until=("max({})", f"array_max({timestamps})"),
    )
    return with_bounds.where(is_finite("hi - lo"))


def target_statistics(
    segments: Segments, rule: SplitRule, look_back: int = LOOK_BACK
) -> DataFrame:
    """Return each series' training window count and scaled target variance, which is the baseline loss."""
    samples = unpack_owned(
        with_scaling(segments, rule).rows,
        [*segments.keys, "n", "lo", "hi"],
        str(look_back),
    )
    targets = samples.where(f"pos < {rule.train_end}")
    return aggregate(
        targets,
        segments.keys,
        n_windows="count(*)",
        target_variance=f"var_pop({scaled('y')})",
    )


def forecast(
    modelled: Segments, rule: SplitRule, look_back: int = LOOK_BACK
) -> DataFrame:
    """Add a ``yhat`` array to segments joined with a one-step model, populated for windows within a split."""
    outputs = _with_outputs(modelled.spread(), TrainingConfig(look_back))
    prediction = value_if(
        rule.holds_window("(own_from + k)", look_back, 1), unscale("output")
    )
    yhat = f"transform({pad_to_owned('outputs')}, (output, k) -> {prediction})"
    return with_columns(outputs, yhat=yhat).drop("outputs")


def predict(
    segments: Segments,
    models: DataFrame,
    rule: SplitRule,
    setup: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Return one prediction per ``step`` of each window within a split.

    ``pos`` is the position of the window's first target, and ``y`` is the actual value at that step.
    """
    predictions = _predict(
        segments.join(models.select(*segments.keys, "lo", "hi", "weights")), setup
    )
    return predictions.where(rule.holds_window("pos", setup.look_back, setup.horizon))


def predict_shared(
    segments: Segments,
    model: DataFrame,
    scaling: DataFrame,
    rule: SplitRule,
    setup: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Like `predict`, but use the single model from `fit_shared` with per-series ``scaling`` bounds."""
    predictions = _predict(
        segments.join(scaling.select(*segments.keys, "lo", "hi")),
        setup,
        model.select("weights"),
    )
    return predictions.where(rule.holds_window("pos", setup.look_back, setup.horizon))


def predict_saved(segments: Segments, models: DataFrame) -> DataFrame:
    """Return one-step predictions after ``trained_until`` for each usable ``model_id``.

    ``models`` must have the schema produced by `split_weights_by_gate`.
    """
    joined = segments.join_many(models, "model_id").where(IS_USABLE)
    unseen = joined.with_columns(
        weights=_SAVED_WEIGHTS,
        own_from=f"own_from + {count_owned_until('trained_until')}",
    )
    return _predict(unseen.where("own_from < own_to"), TrainingConfig())


def split_weights_by_gate(models: DataFrame, look_back: int = LOOK_BACK) -> DataFrame:
    """Convert the ``weights`` of one-step models to the registry schema: a matrix per gate, ``dense`` and ``bias``."""
    width = look_back + 1

    def gate_matrix_sql(gate_index: int) -> str:
        row = f"slice(weights, ({gate_index} * units + unit) * {width} + 1, {width})"
        return f"transform(sequence(0, units - 1), unit -> {row})"

    return with_columns(
        models,
        **{gate: gate_matrix_sql(gate_index) for gate_index, gate in enumerate(GATES)},
        dense=f"slice(weights, {len(GATES) * width} * units + 1, units)",
        bias="element_at(weights, -1)",
    ).drop("weights")


def _check_candidates(grid: Sequence[Candidate]) -> None:
    if not grid or any(
        units < 1 or optimizer not in network.LEARNING_RATES
        for units, optimizer in grid
    ):
        raise ValueError(
            f"a candidate is a positive size and one of {', '.join(network.LEARNING_RATES)}"
        )


def _candidate_columns(candidate: Candidate) -> dict[str, str]:
    _check_candidates([candidate])
    return dict(zip(("units", "optimizer"), map(repr, candidate), strict=True))


def _fit(
    segments: Segments,
    rule: SplitRule,
    setup: TrainingConfig,
    score_at: Sequence[int] = (),
) -> DataFrame:
    passthrough_cols = ["trained_until", "units", "optimizer", "lo", "hi"]
    models = TrainingJob(
        segments, rule, setup, passthrough_cols, score_at=score_at
    ).run()
    config_cols = (
        f"{setup.look_back} AS look_back",
        f"{setup.horizon} AS horizon",
        f"{setup.epochs} AS epochs",
    )
    return models.selectExpr(
        *segments.keys,
        *passthrough_cols,
        *config_cols,
        "weights",
        *(["losses"] if score_at else []),
    )


def _predict(
    segments: Segments, setup: TrainingConfig, shared: DataFrame | None = None
) -> DataFrame:
    """Predict every window that ends in a segment, using the segment's ``weights`` or the ``shared`` weights."""
    outputs = _with_outputs(
        (
            segments.spread()
            if shared is None
            else with_scalars(segments.spread(), shared)
        ),
        setup,
    )

    # The k-th output belongs to window k div horizon and step k % horizon.
    pos = f"first_input + {setup.look_back} + k div {setup.horizon}"
    step_offset = f"k % {setup.horizon}"
    target_index = f"int({pos} + {step_offset} - start)"
    point = f"struct({pos} AS pos, {step_offset} + 1 AS step, ts[{target_index}] AS ts, y[{target_index}] AS y, output AS scaled_yhat)"
    points = outputs.selectExpr(
        *segments.keys,
        "n",
        "lo",
        "span",
        f"inline(transform(outputs, (output, k) -> {point}))",
    )
    return with_columns(points, scaled_y="(y - lo) / span", yhat=unscale("scaled_yhat"))


def _with_outputs(df: DataFrame, setup: TrainingConfig) -> DataFrame:
    prepared = with_columns(
        df,
        first_input=f"greatest(own_from - {setup.reach}, 0)",
        span=scaling_span("lo", "hi"),
    )
    return prepared.withColumn(
        "outputs", _predict_windows(scaled_slice("first_input", "n"), setup)
    )


def _predict_windows(run: str, setup: TrainingConfig) -> Column:
    """Apply each row's ``weights`` to every sliding window of ``run`` and concatenate the outputs in window order."""
    look_back = setup.look_back
    horizon = setup.horizon

    @arrow_udf("array<double>")
    def predict_lstm(inputs: pa.Array, models: pa.Array) -> pa.Array:
        sequences = batches.split_lists(inputs)
        weights = batches.split_lists(models)
        window_counts = [
            network.count_windows(row_sequences, look_back + horizon)
            for row_sequences in sequences
        ]
        padded_widths = (
            batches.padded_width(count, network.PREDICTION_BLOCK)
            for count in window_counts
        )
        outputs = [None] * len(sequences)
        for (n_weights, width), rows in batches.group_rows_by_shape(
            map(len, weights), padded_widths, cells=_WEIGHTS_PER_BATCH
        ):
            windows = network.Windows(
                [sequences[row] for row in rows], width, look_back, horizon
            )
            for row, predictions in zip(
                rows,
                network.predict(
                    batches.to_padded_matrix(weights, rows, n_weights), windows
                ),
                strict=True,
            ):
                outputs[row] = predictions.ravel()
        return batches.to_list_array(outputs)

    return predict_lstm.asNondeterministic()(expr(f"array({run})"), "weights")
