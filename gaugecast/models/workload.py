"""Partitioning for CPU-bound work. By default, Spark would size tasks by the small input size and leave cores idle.

Each input row is a numbered part of a series identified by ``keys``. Many series have only one part.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gaugecast.frames import with_columns
from gaugecast.operators.joins import key_hash
from gaugecast.session import rows_per_task, shuffle_partitions

Variants = Sequence[Mapping[str, int | str]]

_TASKS_PER_CORE = 16
_BUCKETS_PER_TASK = 32


@dataclass(frozen=True)
class Workload:
    n_samples: int
    n_tasks: int

    @classmethod
    def of(cls, spark: SparkSession, n_samples: int) -> "Workload":
        """Create a workload whose task count scales with the sample count, in full waves of one task per core."""
        cores = spark.sparkContext.defaultParallelism
        waves = max(1, n_samples // (rows_per_task(spark) * cores))
        return cls(
            n_samples,
            min(waves * cores, max(_TASKS_PER_CORE * cores, shuffle_partitions(spark))),
        )

    def spread(self, df: DataFrame, keys: Sequence[str], part: str) -> DataFrame:
        """Repartition by hashing each series to a partition and assigning its parts round-robin from there."""
        return self._to_tasks(df, keys, part).drop("_task")

    def fan_out(
        self,
        df: DataFrame,
        keys: Sequence[str],
        part: str,
        length: str,
        variants: Variants,
    ) -> DataFrame:
        """Repartition with `spread` and cross each row with the variants, such as grid search candidates.

        Rows are expanded after the shuffle, so each is shuffled once regardless of the number of variants. Only a row
        whose ``length`` is a sizable fraction of a task's samples is replicated before the shuffle. Each replica
        (``lane``) then handles a subset of the variants.
        """
        samples_per_lane = max(1, self.n_samples // (_BUCKETS_PER_TASK * self.n_tasks))
        with_lane_count = with_columns(
            df, lanes=f"least({length} div {samples_per_lane} + 1, {len(variants)})"
        )
        replicas = with_columns(
            with_lane_count, lane="explode(sequence(0L, lanes - 1))"
        )
        fields = (
            ", ".join(f"{value!r} AS {name}" for name, value in variant.items())
            for variant in variants
        )
        structs = ", ".join(f"struct({entry})" for entry in fields)
        variant_expr = f"inline(filter(array({structs}), (variant, k) -> k * lanes div {len(variants)} = lane))"
        return (
            self.spread(replicas, keys, f"{part} * lanes + lane")
            .selectExpr("*", variant_expr)
            .drop("lanes", "lane")
        )

    def spread_with(
        self,
        df: DataFrame,
        keys: Sequence[str],
        part: str,
        table: DataFrame,
        count_col: str,
        how: str = "inner",
    ) -> DataFrame:
        """Repartition with `spread` and join ``table``, whose ``count_col`` holds the number of parts per series.

        The table's rows are replicated to the partitions holding their series, so the join needs no extra shuffle.
        """
        join_key = f"struct({', '.join(['_task', *keys])})"
        copies = with_columns(
            table,
            _piece=f"explode(sequence(0L, least({count_col}, {self.n_tasks}) - 1))",
        )
        right = with_columns(
            self._to_tasks(copies, keys, "_piece"), _series=join_key
        ).drop(*keys, count_col, "_piece")
        left = with_columns(self._to_tasks(df, keys, part), _series=join_key)
        return left.join(right.hint("merge"), ["_task", "_series"], how).drop(
            "_task", "_series"
        )

    def _to_tasks(self, df: DataFrame, keys: Sequence[str], part: str) -> DataFrame:
        base_partition = f"pmod({key_hash(keys)}, {self.n_tasks})" if keys else "0"
        assigned = with_columns(
            df, _task=f"int(({base_partition} + {part}) % {self.n_tasks})"
        )
        return assigned.repartitionById(self.n_tasks, "_task")
