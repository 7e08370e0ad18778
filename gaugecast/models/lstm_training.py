"""Distributed training of many LSTMs. Tasks receive chunks of scaled training values and build windows from them.

A per-series network is trained sequentially regardless of series length: in one task if the series fits, and otherwise
over consecutive rounds of tasks (see `relay`). Series, candidates and folds run in parallel. A network trained on all
the data cannot saturate a cluster that way, so it uses local SGD: each wave trains many shards in parallel and then
averages the results (Stich, 2019). Neither result depends on the size or number of tasks.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyarrow import Array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from gaugecast.frames import aggregate, with_columns
from gaugecast.functions.aggregates import collect_ordered
from gaugecast.functions.values import scaling_span
from gaugecast.models.kernels import batches, network, relay
from gaugecast.models.segments import OVERLAP, Segments, slice_positions
from gaugecast.models.workload import Variants
from gaugecast.operators.joins import null_safe_join, key_hash
from gaugecast.operators.preparation import FOLDS, LOOK_BACK, SplitRule, fold_start
from gaugecast.workspace import ScratchScope, stage, stage_with_metrics

# A local SGD shard is a random mix of chunks and yields about 500 optimizer steps before each averaging.
PIECE_WINDOWS = 256
SHARD_WINDOWS = 16_384

MAX_WINDOW = OVERLAP - PIECE_WINDOWS

# Total number of units across the networks in one batch, sized to keep the batch's arrays in the CPU cache.
_UNITS_PER_BATCH = 1200
_SEGMENTS_PER_ROUND = 2
_NO_VALUES = "array_repeat(0F, 0)"
_NO_RUNS = "array_repeat(array(0F), 0)"


@dataclass(frozen=True)
class TrainingConfig:
    """Settings shared by all networks in a job. If ``learning_rate`` is unset, each optimizer uses its default."""

    look_back: int = LOOK_BACK
    horizon: int = 1
    epochs: int = 1
    seed: int = 0
    learning_rate: float | None = None

    def __post_init__(self):
        if (
            min(self.look_back, self.horizon, self.epochs) < 1
            or self.reach >= MAX_WINDOW
        ):
            raise ValueError(
                f"look-back, horizon and epochs must be positive, and a window at most {MAX_WINDOW} rows"
            )

    @property
    def reach(self) -> int:
        """Number of rows in a window before its last row. A window belongs to the segment that owns its last row."""
        return self.look_back + self.horizon - 1


def scaled(value: str) -> str:
    return f"({value} - lo) / {scaling_span('lo', 'hi')}"


def scaled_slice(first: str, end: str) -> str:
    return f"transform({slice_positions('y', first, end)}, value -> {scaled('value')})"


@dataclass(frozen=True)
class TrainingJob:
    """Trains one network on each series' training split, or one per series and variant if ``variants`` is given.

    The segments must include the scaling bounds ``lo`` and ``hi``. ``units`` and ``optimizer`` come from the segments
    or the variants, and the ``carried`` columns are passed through to the result. Each variant has a ``grid_pos`` and
    a ``fold``, which is held out for validation. Losses are computed after the epochs in ``score_at``. If ``is_shared``
    is set, a single network is trained for all series.
    """

    segments: Segments
    rule: SplitRule
    setup: TrainingConfig
    carried: Sequence[str] = ()
    variants: Variants = ()
    score_at: Sequence[int] = ()
    is_shared: bool = False

    def run(self, keep_weights: bool = True) -> DataFrame:
        """Train each network and return its final ``weights`` and its MSE ``losses`` over ``n_scored`` windows."""
        if self.is_shared or self.segments.is_merged:
            return self._in_waves()
        size = self.segments.size
        shards = with_columns(
            self._pieces(size),
            pieces="array(piece)",
            n_shards=f"(n_train - 1) div {size} + 1",
        )
        shards = shards.selectExpr(
            *self._keys, *self.carried, "number AS shard", "n_shards", "pieces"
        )
        results = self._in_one_go(shards.where("n_shards = 1"), keep_weights)
        if self.segments.any_split:
            results = results.unionByName(
                self._in_relay(shards.where("n_shards > 1")), allowMissingColumns=True
            )
        return results

    def _in_one_go(self, shards: DataFrame, keep_weights: bool) -> DataFrame:
        epochs = self.setup.epochs
        fit_col = self._learn(
            range(epochs + 1),
            _NO_VALUES,
            keep="weights" * keep_weights,
            score_at=self.score_at,
        )
        trained = self._with_variants(
            shards, "shard", "size(pieces[0].run)"
        ).withColumn("fit", fit_col)
        losses = (
            "transform(fit.losses, total -> try_divide(total, fit.n_scored)) AS losses"
        )
        return trained.selectExpr(
            *self._identity, "fit.kept AS weights", "fit.n_scored", losses
        )

    def _in_relay(self, shards: DataFrame) -> DataFrame:
        """Train in sequential rounds. Each round is staged, so losing an executor costs at most one round."""
        dataset_keys, candidate_index = (
            ([*self._keys, "fold"], "grid_pos") if self.variants else (self._keys, "0")
        )
        initial_progress = f"""struct({_NO_VALUES} AS state, {_NO_VALUES} AS waiting, 0L AS n_seen,
                           array({_NO_VALUES}) AS snapshots)"""
        with ScratchScope(shards.sparkSession) as scratch:
            windows, metrics = stage_with_metrics(
                self._dealt(shards, dataset_keys), "legs", n_legs="nvl(max(leg) + 1, 0)"
            )
            networks = with_columns(
                self._networks(shards, "n_shards"), progress=initial_progress
            )
            for round_index in range(metrics["n_legs"]):
                parts = "collect_list(struct(turns, windows))"
                round_data = aggregate(
                    windows.where(f"leg = {round_index}"),
                    [*dataset_keys, "n_learned"],
                    parts=parts,
                )
                round_data = with_columns(
                    round_data, n_runners=str(len(self.variants) // FOLDS or 1)
                )
                joined = self.segments.workload.spread_with(
                    networks,
                    dataset_keys,
                    candidate_index,
                    round_data,
                    "n_runners",
                    "left",
                )
                networks = stage(
                    joined.withColumn("progress", _train_round(self.setup)).select(
                        networks.columns
                    ),
                    "runners",
                )
            snapshots = networks.selectExpr(
                "* EXCEPT (progress)",
                "posexplode(progress.snapshots) AS (epoch, weights)",
            )
            return scratch.keep(self._outcome(snapshots, shards), "networks")

    def _in_waves(self) -> DataFrame:
        """Train with local SGD, averaging both the weights and the optimizer state after each wave.

        The number of waves per epoch and the number of shards per wave both grow with the data. Shards are partitioned
        once, into one file per wave and core, so each wave reads only its own files. Between waves the driver holds the
        network states, whose size is independent of the data volume.
        """
        chunks = self._pieces(PIECE_WINDOWS)
        chunk_hash = key_hash([*self.segments.keys, "number"])
        spark = chunks.sparkSession
        cores = chunks.sparkSession.sparkContext.defaultParallelism
        (n_windows,) = chunks.selectExpr("nvl(sum(n_own), 0)").first()
        n_shards = max(1, n_windows // SHARD_WINDOWS)
        n_waves = isqrt(n_shards)
        with ScratchScope(spark) as scratch:
            assigned = with_columns(
                chunks, shard=f"int(pmod({chunk_hash}, {n_shards}))"
            )
            assigned = with_columns(
                assigned, wave=f"((shard + 1L) * {n_waves} - 1) div {n_shards}"
            )
            tasks_per_core = max(1, self.segments.workload.n_tasks // cores)
            assigned = with_columns(
                assigned,
                task=f"int(wave % {tasks_per_core} * {cores} + shard % {cores})",
            )
            assigned = assigned.repartitionById(tasks_per_core * cores, "task")
            grouped = aggregate(
                assigned,
                [*self._keys, "task", "wave", "shard"],
                pieces=collect_ordered(chunk_hash, "piece"),
            )
            shards = stage(
                grouped.drop("task").sortWithinPartitions("wave", "shard"),
                "shards",
                ["wave"],
            )

            networks = (
                self._networks(chunks)
                .select(*self._identity)
                .toArrow()
                .combine_chunks()
            )
            if self.variants:
                networks = networks.sort_by(
                    [
                        ("units", "descending"),
                        ("grid_pos", "ascending"),
                        ("fold", "ascending"),
                    ]
                )
            waves = self._waves(shards, networks, n_waves) if len(networks) else []
            history = [[np.empty(0, np.float32)] * len(networks)]
            for epoch in range(self.setup.epochs):
                history.append(
                    reduce(
                        partial(_average_shard_states, self.setup, epoch),
                        waves,
                        history[-1],
                    )
                )

            weights = [
                [state[: len(state) // 3] for state in states]
                for states in zip(*history, strict=True)
            ]
            trained = networks.append_column(
                "history", pa.array(weights, pa.list_(pa.list_(pa.float32())))
            )
            snapshot_cols = (
                f"{n_shards}L AS n_shards",
                "posexplode(history) AS (epoch, weights)",
            )
            snapshots = spark.createDataFrame(trained).selectExpr(
                *self._identity, *snapshot_cols
            )
            return scratch.keep(self._outcome(snapshots, shards), "networks")

    def _waves(
        self, shards: DataFrame, networks: pa.Table, n_waves: int
    ) -> list[DataFrame]:
        """Build one DataFrame per wave, with a row per shard and ``network`` and its training sequences in ``learned``.

        A single network needs no shuffle. In a grid search, each task handles many shards for one candidate's folds.
        """
        names = ["units", "optimizer", *(["fold"] if self.variants else [])]
        rows = (
            row | {"network": network_id}
            for network_id, row in enumerate(networks.select(names).to_pylist())
        )
        fields = (
            ", ".join(f"{value!r} AS {name}" for name, value in row.items())
            for row in rows
        )
        networks_sql = f"array({', '.join(f'struct({entry})' for entry in fields)})"
        waves = [shards.where(f"wave = {wave}") for wave in range(n_waves)]
        if self.variants:
            n_candidates = len(networks) // FOLDS
            cores = shards.sparkSession.sparkContext.defaultParallelism
            tasks_per_candidate = min(n_waves, ceil(2 * cores / n_candidates))
            partition_id = expr(
                f"candidate * {tasks_per_candidate} + shard % {tasks_per_candidate}"
            )
            replicated = (
                with_columns(
                    wave, candidate=f"explode(sequence(0, {n_candidates - 1}))"
                )
                for wave in waves
            )
            waves = [
                wave.repartitionById(n_candidates * tasks_per_candidate, partition_id)
                for wave in replicated
            ]
            networks_sql = f"slice({networks_sql}, candidate * {FOLDS} + 1, {FOLDS})"
        columns = (
            "network",
            "units",
            "optimizer",
            f"{self._runs()[0]} AS learned",
            f"{_NO_RUNS} AS scored",
        )
        return [
            wave.selectExpr("pieces", f"inline({networks_sql})").selectExpr(*columns)
            for wave in waves
        ]

    @property
    def _keys(self) -> list[str]:
        return [] if self.is_shared else list(self.segments.keys)

    @property
    def _identity(self) -> list[str]:
        return [
            *self._keys,
            *self.carried,
            *(self.variants[0] if self.variants else ()),
        ]

    def _pieces(self, length: int) -> DataFrame:
        """Split the training data into chunks of ``length`` rows.

        Each chunk is a ``piece`` struct whose ``run`` holds the values for all windows that end in the chunk.
        """
        overlap = self.setup.reach
        train = (
            self.segments.with_columns(n_train=self.rule.train_end)
            .where("own_from < n_train")
            .rows
        )
        chunk_ids = f"explode(sequence(own_from div {length}, (least(own_to, n_train) - 1) div {length}))"
        first = f"greatest(number * {length} - {overlap}, 0)"
        end = f"least((number + 1) * {length}, n_train)"
        values = f"CAST({scaled_slice(first, end)} AS array<float>)"
        chunks = with_columns(
            with_columns(train, number=chunk_ids),
            n_own=f"{end} - {first} - {overlap}",
            piece=f"struct({first} AS first_window, n_train - {overlap} AS n_windows, {values} AS run)",
        )
        return chunks.where(f"n_own > 0 AND {end} <= own_to")

    def _with_variants(self, rows: DataFrame, piece: str, length: str) -> DataFrame:
        if self.variants:
            return self.segments.workload.fan_out(
                rows, self._keys, piece, length, self.variants
            )
        return self.segments.workload.spread(rows, self._keys, piece)

    def _networks(self, pieces: DataFrame, *extra_cols: str) -> DataFrame:
        networks = pieces.select(*self._keys, *self.carried, *extra_cols).distinct()
        return self._with_variants(networks, "0", "0") if self.variants else networks

    def _runs(self) -> tuple[str, str]:
        """Return SQL for a network's training sequences and evaluation sequences in a shard's ``pieces``."""
        if not self.variants:
            return "pieces.run", "pieces.run"
        overlap = self.setup.reach
        offset_template = (
            "int(least(greatest({} - piece.first_window, 0), size(piece.run) - {}))"
        )
        first, end = (
            offset_template.format(fold_start("piece.n_windows", fold), overlap)
            for fold in ("fold", "fold + 1")
        )
        train_slices = f"array(slice(piece.run, 1, {first} + {overlap}), slice(piece.run, {end} + 1, size(piece.run)))"
        eval_slice = f"slice(piece.run, {first} + 1, {end} - {first} + {overlap})"
        return (
            f"flatten(transform(pieces, piece -> {train_slices}))",
            f"transform(pieces, piece -> {eval_slice})",
        )

    def _dealt(self, shards: DataFrame, dataset_keys: Sequence[str]) -> DataFrame:
        """Assign the windows of each series and fold to training rounds (``leg``). All candidates share the windows."""
        first = "pieces[0].first_window"
        count = "pieces[0].n_windows"
        if self.variants:
            shards = with_columns(shards, fold=f"explode(sequence(1, {FOLDS}))")
            holdout_start = fold_start(count, "fold")
            holdout_end = fold_start(count, "fold + 1")
            first = f"least({first}, {holdout_start}) + greatest({first} - {holdout_end}, 0)"
            count = f"{count} - {holdout_end} + {holdout_start}"
        train_sql, _ = self._runs()
        train = shards.selectExpr(
            *dataset_keys,
            f"{count} AS n_learned",
            f"{first} AS first_learned",
            f"{train_sql} AS runs",
        )
        assign_rounds = partial(
            relay.deal_windows,
            length=self.setup.reach + 1,
            epochs=self.setup.epochs,
            seed=self.setup.seed,
            leg_windows=_SEGMENTS_PER_ROUND * self.segments.size,
        )
        passthrough_ddl = train.drop("first_learned", "runs").schema.toDDL()
        windows = train.mapInArrow(
            assign_rounds,
            f"{passthrough_ddl}, leg long, turns array<double>, windows array<float>",
        )
        return windows.hint("rebalance", "leg").sortWithinPartitions("leg")

    def _outcome(self, snapshots: DataFrame, shards: DataFrame) -> DataFrame:
        """Build the result of `run` from each network's ``weights`` after each ``epoch``."""
        final_weights = snapshots.where(f"epoch = {self.setup.epochs}").select(
            *self._identity, "weights"
        )
        if not self.score_at:
            return final_weights
        eval_snapshots = snapshots.where(col("epoch").isin(*self.score_at))
        eval_shards = shards.select(*self._keys, "shard", "pieces")
        joined = self.segments.workload.spread_with(
            eval_shards, self._keys, "shard", eval_snapshots, "n_shards"
        )
        scored = joined.withColumn(
            "fit", self._learn(range(1), "weights", score_at=[0])
        )
        epoch_totals = aggregate(
            scored,
            [*self._identity, "epoch"],
            n_scored="sum(fit.n_scored)",
            total="sum(fit.losses[0])",
        )
        losses = collect_ordered("epoch", "try_divide(total, n_scored)")
        loss_curves = aggregate(
            epoch_totals, self._identity, n_scored="max(n_scored)", losses=losses
        )
        return null_safe_join(final_weights, loss_curves, self._identity)

    def _learn(
        self, epochs: range, start: str, keep: str = "", score_at: Sequence[int] = ()
    ) -> Column:
        train_sql, eval_sql = self._runs()
        arguments = (
            train_sql if len(epochs) > 1 else _NO_RUNS,
            eval_sql if score_at else _NO_RUNS,
            start,
        )
        return _make_train_udf(self.setup, epochs, keep, score_at)(
            *map(expr, arguments), "units", "optimizer"
        )


def _make_train_udf(
    setup: TrainingConfig, epochs: range, keep: str, score_at: Sequence[int]
) -> Callable[..., Column]:
    """Build a UDF that trains each row's network from the first of ``epochs`` to the last.

    A network resumes from the supplied state or weights, or is initialized from scratch if there are none. ``keep``
    selects whether the UDF returns the final states, the final weights, or neither.
    """
    look_back = setup.look_back
    horizon = setup.horizon
    seed = setup.seed
    learning_rate = setup.learning_rate

    @arrow_udf("kept array<float>, losses array<double>, n_learned long, n_scored long")
    def train_lstm(
        train_data: Array,
        eval_data: Array,
        input_states: Array,
        units: Array,
        optimizers: Array,
    ) -> Array:
        train_sets, eval_sets, start_states = map(
            batches.split_lists, (train_data, eval_data, input_states)
        )
        train_counts = [
            network.count_windows(sequences, look_back + horizon)
            for sequences in train_sets
        ]
        eval_counts = [
            network.count_windows(sequences, look_back + horizon)
            for sequences in eval_sets
        ]
        padded_widths = (
            [batches.padded_width(n, step=8, linear_up_to=64) for n in counts]
            for counts in (train_counts, eval_counts)
        )
        initial_weights = {
            n_units: network.initial_weights(n_units, look_back, horizon, seed)
            for n_units in set(units.tolist())
        }
        outputs = [None] * len(start_states)
        losses = [[] for _ in start_states]

        groups = batches.group_rows_by_shape(
            units.tolist(), optimizers.tolist(), *padded_widths, cells=_UNITS_PER_BATCH
        )
        for (n_units, optimizer, train_width, eval_width), rows in groups:
            rows.sort(key=lambda row: -train_counts[row])
            train_windows = network.Windows(
                [train_sets[row] for row in rows], train_width, look_back, horizon
            )
            eval_windows = network.Windows(
                [eval_sets[row] for row in rows], eval_width, look_back, horizon
            )
            states = np.tile(
                network.initial_state(initial_weights[n_units]), (len(rows), 1)
            )
            for state, row in zip(states, rows, strict=True):
                state[: len(start_states[row])] = start_states[row]
            trainer = network.NetworkTrainer(states, optimizer, learning_rate)
            for epoch in epochs:
                if epoch > epochs.start:
                    trainer.run_epoch(train_windows, seed, epoch - 1)
                if epoch in score_at:
                    for row, loss in zip(
                        rows,
                        network.total_loss(trainer.weights, eval_windows).tolist(),
                        strict=True,
                    ):
                        losses[row].append(loss)
            if keep:
                for row, output in zip(
                    rows,
                    trainer.states if keep == "states" else trainer.weights,
                    strict=True,
                ):
                    outputs[row] = output
        return batches.to_struct_array(
            kept=pa.array(outputs, pa.list_(pa.float32())),
            losses=batches.to_list_array(losses),
            n_learned=pa.array(train_counts, pa.int64()),
            n_scored=pa.array(eval_counts, pa.int64()),
        )

    return train_lstm.asNondeterministic()


def _average_shard_states(
    setup: TrainingConfig, epoch: int, states: list[np.ndarray], wave: DataFrame
) -> list[np.ndarray]:
    """Train on a wave's shards and return each network's mean state, weighted by the shards' window counts.

    Tasks send only their partial sums to the driver.
    """
    train = _make_train_udf(setup, range(epoch, epoch + 2), "states", ()).func

    def train_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in record_batches:
            network_ids = batch["network"].tolist()
            input_states = pa.array(
                [states[network_id] for network_id in network_ids],
                pa.list_(pa.float32()),
            )
            fit = train(
                batch["learned"],
                batch["scored"],
                input_states,
                batch["units"],
                batch["optimizer"],
            )
            final_states = batches.split_lists(fit.field("kept"))
            counts = fit.field("n_learned").tolist()
            for network_id, state, count in zip(
                network_ids, final_states, counts, strict=True
            ):
                sums[network_id] = sums.get(network_id, 0) + max(count, 1) * np.append(
                    state.astype(float), 1
                )
        yield pa.record_batch(
            {
                "network": pa.array([*sums], pa.int32()),
                "total": batches.to_list_array([*sums.values()]),
            }
        )

    partial_sums = wave.mapInArrow(
        train_partition, "network int, total array<double>"
    ).toArrow()
    totals = [0] * len(states)
    for network_id, total in zip(
        partial_sums["network"].to_pylist(),
        partial_sums["total"].to_numpy(),
        strict=True,
    ):
        totals[network_id] = totals[network_id] + total
    return [(total[:-1] / total[-1]).astype(np.float32) for total in totals]


def _train_round(setup: TrainingConfig) -> Column:
    """Update each network's ``progress`` by training on one round's ``parts``. Networks with no data are unchanged."""
    look_back = setup.look_back
    horizon = setup.horizon
    seed = setup.seed
    learning_rate = setup.learning_rate

    @arrow_udf(
        "state array<float>, waiting array<float>, n_seen long, snapshots array<array<float>>"
    )
    def continue_lstm(
        checkpoints: Array,
        sort_keys: Array,
        values: Array,
        counts: Array,
        units: Array,
        optimizers: Array,
    ) -> Array:
        networks = checkpoints.tolist()
        round_data = zip(
            *map(batches.split_lists, (sort_keys, values)), counts.tolist(), strict=True
        )
        for row, (progress, (row_sort_keys, row_values, n_train_windows)) in enumerate(
            zip(networks, round_data, strict=True)
        ):
            if not n_train_windows:
                continue
            initial_state = network.initial_state(
                network.initial_weights(units[row].as_py(), look_back, horizon, seed)
            )
            trainer = network.NetworkTrainer(
                np.array([progress["state"] or initial_state], np.float32),
                optimizers[row].as_py(),
                learning_rate,
            )
            new_windows = row_values.reshape(len(row_sort_keys), -1)[
                np.argsort(row_sort_keys)
            ]
            windows = np.append(np.float32(progress["waiting"]), new_windows).reshape(
                -1, look_back + horizon
            )
            n_used, snapshots = relay.train_round(
                trainer, windows, progress["n_seen"], n_train_windows, look_back
            )
            progress |= {
                "state": trainer.states[0],
                "waiting": windows[n_used:].ravel(),
            }
            progress["n_seen"] += n_used
            progress["snapshots"] += snapshots
        return pa.array(networks, checkpoints.type)

    round_cols = (
        expr("flatten(parts.turns)"),
        expr("flatten(parts.windows)"),
        "n_learned",
    )
    return continue_lstm.asNondeterministic()(
        "progress", *round_cols, "units", "optimizer"
    )
