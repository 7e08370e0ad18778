"""Stateful stream trackers. Each applies micro-batches with ``update`` and returns its current output from ``result``."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast.frames import aggregate, first_rows, window, with_columns
from gaugecast.functions.aggregates import value_if
from gaugecast.functions.times import bucket_start, seconds_between, utc_day
from gaugecast.models import additive
from gaugecast.operators.features import CPU_RATE
from gaugecast.operators.joins import Lookup
from gaugecast.sources.extracts import open_sample_table
from gaugecast.sources.loading import append_lines
from gaugecast.sources.tables import Table

COMPACTION_BATCHES = 50


class DumpIngest:
    """Parses decoder lines into a sample table partitioned by metric and day, and quarantines malformed lines."""

    def __init__(self, spark: SparkSession, path: str):
        self.samples = open_sample_table(spark, f"{path}/samples")
        self.quarantine = Table(spark, f"{path}/quarantine")

    def update(self, lines: DataFrame, batch_id: int) -> None:
        append_lines(lines, self.samples, self.quarantine, batch_id)

    def result(self) -> DataFrame:
        return self.samples.read()


class SlidingWindows:
    """Tracks count, mean and max of ``y`` in windows of ``length`` (e.g. '10 minutes') starting every ``slide``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        length: str,
        slide: str,
    ):
        self.table = Table(spark, f"{path}/windows", ["day"])
        self.keys = list(keys)
        self.length = length
        self.slide = slide

    def update(self, observations: DataFrame, batch_id: int) -> None:
        windowed = observations.withColumn(
            "window_start", F.window("ts", self.length, self.slide)["start"]
        )
        day_expr = f"{utc_day('window_start')} AS day"
        updates = windowed.selectExpr(
            day_expr, *self.keys, "window_start", "1L AS n", "y AS total", "y AS peak"
        )
        self.table.merge(updates, self._combine, batch_id)

    def result(self) -> DataFrame:
        return self.table.read().selectExpr(
            *self.keys, "window_start", "n", "total / n AS mean", "peak"
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        return aggregate(
            df,
            ["day", *self.keys, "window_start"],
            n="sum(n)",
            total="sum(total)",
            peak="max(peak)",
        )


class CurrentRates:
    """Tracks the latest rate and utilization of every counter.

    Both depend only on a series' three latest timestamps (``last``), so no other state is needed, even for out-of-order
    samples. Each batch appends ``state`` rows only for the series it changes and publishes their rates to ``changes``.
    Superseded state rows are removed by compaction every `COMPACTION_BATCHES` batches.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.state = Table(spark, f"{path}/state")
        self.changes = Table(spark, f"{path}/changes")

    def update(self, samples: DataFrame, batch_id: int) -> None:
        df = samples.selectExpr(
            "series_id", f"array(struct(ts, value, {batch_id}L AS batch)) AS last"
        )
        if self.state.exists:
            prior_states = self.state.read().join(
                samples.select("series_id").distinct(), "series_id", "left_semi"
            )
            df = df.unionByName(prior_states.drop("batch"))
        states = with_columns(
            self._combine(df, batch_id), batch="array_max(last.batch)"
        )
        self.state.append(states.where(f"batch = {batch_id}"), batch_id)
        self.changes.append(
            self._rates(self.state.read().where(f"batch = {batch_id}")), batch_id
        )
        if batch_id and batch_id % COMPACTION_BATCHES == 0:
            self.state.compact(self._newest)

    def result(self) -> DataFrame:
        return self._rates(self._newest(self.state.read())).drop("batch")

    @staticmethod
    def _newest(states: DataFrame) -> DataFrame:
        return aggregate(
            states, ["series_id"], last="max_by(last, batch)", batch="max(batch)"
        )

    @staticmethod
    def _combine(df: DataFrame, batch_id: int) -> DataFrame:
        """Keep the max value at each series' three latest timestamps, with the batch in which it first arrived."""
        is_unchanged = f"max(value) = max({value_if(f'batch < {batch_id}', 'value')})"
        deduped = aggregate(
            df.selectExpr("series_id", "inline(last)"),
            ["series_id", "ts"],
            greatest_value="max(value)",
            since=f"IF({is_unchanged}, min(batch), {batch_id}L)",
        )
        newest_first = "sort_array(collect_list(struct(ts, greatest_value AS value, since AS batch)), false)"
        return aggregate(
            first_rows(deduped, ["series_id"], "ts DESC", 3),
            ["series_id"],
            last=newest_first,
        )

    @staticmethod
    def _rates(states: DataFrame) -> DataFrame:
        deltas = states.selectExpr(
            "series_id",
            "last[0].ts AS ts",
            "last[0].value AS value",
            f"{seconds_between('get(last, 1).ts', 'last[0].ts')} AS time_diff",
            "last[0].value - get(last, 1).value AS usage_diff",
            "get(last, 1).value - get(last, 2).value AS diff_before",
            "batch",
        )
        utilization = "nvl((usage_diff - diff_before) / time_diff * 100, 0D)"
        return with_columns(deltas, cpu_rate=CPU_RATE, utilization=utilization).drop(
            "diff_before"
        )


class StreamDeduplicator:
    """Deduplicates rows across batches. A batch is compared only with stored rows in its time range for each day."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, f"{path}/samples", ["day"])

    def update(self, df: DataFrame, batch_id: int) -> None:
        batch_df = with_columns(df, day=utc_day("ts"))
        new_rows = batch_df.distinct()
        if self.table.exists:
            new_rows = new_rows.join(
                self._stored_around(batch_df), batch_df.columns, "left_anti"
            )
        self.table.append(new_rows, batch_id)

    def result(self) -> DataFrame:
        return self.table.read().drop("day")

    def _stored_around(self, df: DataFrame) -> DataFrame:
        bounds = aggregate(
            df,
            ["string(day)"],
            first="unix_micros(min(ts))",
            last="unix_micros(max(ts))",
        ).collect()
        predicates = (
            f"ts BETWEEN timestamp_micros({first}) AND timestamp_micros({last})"
            for _, first, last in bounds
        )
        return self.table.read([day for day, _, _ in bounds]).where(
            " OR ".join(predicates) or "false"
        )


class SessionWindows:
    """Sessionizes each group's samples, starting a new session after a gap of more than ``gap_seconds``.

    The table holds one row per group and time slot of that length, so a slot never spans two sessions. This bounds
    each group's daily state regardless of volume, and a late sample merges two sessions just by filling a slot.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], gap_seconds: int
    ):
        self.table = Table(spark, f"{path}/slots", ["day"])
        self.keys = list(keys)
        self.gap_seconds = gap_seconds

    def update(self, df: DataFrame, batch_id: int) -> None:
        slot = bucket_start("ts", self.gap_seconds)
        span_exprs = "ts AS first_ts", "ts AS last_ts", "1L AS n_samples"
        updates = df.selectExpr(
            f"{utc_day(slot)} AS day", *self.keys, f"{slot} AS slot", *span_exprs
        )
        self.table.merge(
            updates,
            partial(self._join_spans, keys=["day", *self.keys, "slot"]),
            batch_id,
        )

    def result(self) -> DataFrame:
        over = f"OVER ({window(self.keys)} ORDER BY slot)"
        gaps = with_columns(
            self.table.read(), pause=seconds_between(f"lag(last_ts) {over}", "first_ts")
        )
        sessionized = with_columns(
            gaps,
            session=f"count({value_if(f'pause > {self.gap_seconds}', '1')}) {over}",
        )
        return self._join_spans(sessionized, [*self.keys, "session"]).drop("session")

    @staticmethod
    def _join_spans(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return aggregate(
            df,
            keys,
            first_ts="min(first_ts)",
            last_ts="max(last_ts)",
            n_samples="sum(n_samples)",
        )


class ForecastErrors:
    """Tracks the additive model's out-of-sample error and 80% prediction interval breaches per series and day."""

    def __init__(self, spark: SparkSession, path: str, models: DataFrame):
        """``models`` must contain one usable model per ``series_id``."""
        self.table = Table(spark, f"{path}/scores", ["day"])
        columns = "series_id", "model_id", "trained_until", *additive.PARAMETERS
        self.models = Lookup(models.select(*columns), ["series_id"])

    def update(self, observations: DataFrame, batch_id: int) -> None:
        predictions = additive.evaluate(
            self.models.join(observations).where("ts > trained_until")
        )
        scores = with_columns(
            predictions, error="y - yhat", margin=f"{additive.Z_80}D * sigma"
        ).selectExpr(
            f"{utc_day('ts')} AS day",
            "series_id",
            "model_id",
            "1L AS n_scored",
            "error * error AS sse",
            "bigint(error > margin) AS n_above",
            "bigint(error < -margin) AS n_below",
        )
        self.table.merge(scores, self._combine, batch_id)

    def result(self) -> DataFrame:
        scores = with_columns(self.table.read(), mse="sse / n_scored")
        return scores.select(
            "series_id", "day", "model_id", "n_scored", "mse", "n_above", "n_below"
        )

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        sums = {
            name: f"sum({name})" for name in ("n_scored", "sse", "n_above", "n_below")
        }
        return aggregate(df, ["day", "series_id", "model_id"], **sums)
