"""Equi-joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, lit
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from gaugecast.frames import aggregate, with_columns, with_scalars
from gaugecast.session import (
    broadcast_threshold_bytes,
    rows_per_task,
    shuffle_partitions,
)
from gaugecast.workspace import stage_with_metrics

MAX_HEAVY_KEYS = 10_000

# Per-row and per-field overhead used to estimate the size of a broadcast table.
_ROW_OVERHEAD_BYTES = 64
_FIELD_BYTES = 8


def key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def find_skewed_keys(
    rows: DataFrame,
    keys: Sequence[str],
    limit: int,
    share: float = 0,
    weight: str = "1",
) -> dict[int, int]:
    """Return row counts by `key_hash` for keys with more than ``limit`` rows and more than ``share`` of all rows.

    Reads only the key columns and pre-aggregates before the shuffle; each row counts ``weight`` times. At most the
    `MAX_HEAVY_KEYS` most frequent keys are returned, as fixed-size hashes. A hash collision only causes a non-skewed
    key to be treated as skewed.
    """
    counts = aggregate(
        rows, [f"{key_hash(keys)} AS hash"], count=f"sum({weight})"
    ).where(f"count > {limit}")
    top_counts = dict(counts.orderBy(desc("count")).limit(MAX_HEAVY_KEYS).collect())
    total = rows.selectExpr(f"sum({weight})").first()[0] if top_counts and share else 0
    return {hashed_key: n for hashed_key, n in top_counts.items() if n > share * total}


def profile_key_skew(
    rows: DataFrame, keys: Sequence[str], limit: int
) -> tuple[dict[int, int], int, float]:
    """Return the skewed keys as in `find_skewed_keys`, the total row count and the mean bytes of string keys per row.

    Non-skewed keys are aggregated under a null hash in the same pass.
    """
    dtypes = dict(rows.dtypes)
    size_expr = " + ".join(
        [
            "0L",
            *(
                f"nvl(octet_length({key}), 0)"
                for key in keys
                if dtypes.get(key) == "string"
            ),
        ]
    )
    counts = aggregate(
        rows, [f"{key_hash(keys)} AS hash"], n="count(*)", n_bytes=f"sum({size_expr})"
    )
    skew_stats = aggregate(
        counts,
        [f"IF(n > {limit}, hash, NULL) AS heavy"],
        n="sum(n)",
        n_bytes="sum(n_bytes)",
    )
    groups = (
        skew_stats.orderBy(expr("heavy IS NOT NULL"), desc("n"))
        .limit(MAX_HEAVY_KEYS + 1)
        .collect()
    )
    n_seen = sum(group.n for group in groups)
    total = n_seen if len(groups) <= MAX_HEAVY_KEYS else rows.count()
    avg_key_bytes = sum(group.n_bytes for group in groups) / max(1, n_seen)
    return (
        {group.heavy: group.n for group in groups if group.heavy is not None},
        total,
        avg_key_bytes,
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match, as they do in ``groupBy``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    limit: int | None = None,
    counted_in: str | None = None,
) -> DataFrame:
    """Join two tables of any size, salting each skewed key of ``rows`` into buckets of about ``limit`` rows.

    Only the rows of ``table`` with skewed keys are replicated, once per salt. If its ``counted_in`` column already
    holds the number of ``rows`` per key, those counts are reused.
    """
    spark = rows.sparkSession
    limit = limit or rows_per_task(spark)
    skewed = (
        find_skewed_keys(table, keys, limit, weight=counted_in)
        if counted_in
        else find_skewed_keys(rows, keys, limit)
    )
    if not skewed:
        return null_safe_join(rows, table, keys, how)

    max_salts = 4 * shuffle_partitions(spark)
    counts = pa.table(
        {
            "_hash": list(skewed),
            "_pieces": [min(max_salts, ceil(n / limit)) for n in skewed.values()],
        }
    )
    salt_counts = broadcast(spark.createDataFrame(counts))

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined = (
            with_columns(df, _hash=key_hash(keys))
            .join(salt_counts, "_hash", "left")
            .fillna({"_pieces": 1})
        )
        return with_columns(joined, _salt=salt_expr).drop("_hash", "_pieces")

    # Hashing the partition ID spreads identical rows across salts. Unlike a random salt, it is stable on task retries.
    atomic_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    ]
    salted = add_salt(
        rows, f"pmod({key_hash(['spark_partition_id()', *atomic_cols])}, _pieces)"
    )
    replicated = add_salt(table, "explode(sequence(0L, _pieces - 1))")
    return null_safe_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


class Lookup:
    """A lookup table, usually small, that is materialized and measured once for joins with large tables.

    It is broadcast if it fits the broadcast threshold, and joined with `skew_join` otherwise. Without keys it must have
    at most one row. Any additional ``aggregates`` are computed in the same pass and exposed in ``measures``.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], **aggregates: str):
        row_bytes = " + ".join(
            [f"{_ROW_OVERHEAD_BYTES}L", *map(_field_bytes, table.schema)]
        )
        aggregates["n_bytes"] = f"nvl(sum({row_bytes}), 0)"
        if keys:
            aggregates |= {"lowest": f"min({keys[0]})", "highest": f"max({keys[0]})"}
        self.table, self.measures = stage_with_metrics(table, "lookup", **aggregates)
        self.is_small = self.measures["n_bytes"] <= broadcast_threshold_bytes(
            table.sparkSession
        )
        self.keys = list(keys)

    @property
    def key_range(self) -> Column:
        """A predicate restricting the first key to its min/max range in the table, which lets scans skip files."""
        return col(self.keys[0]).between(
            lit(self.measures["lowest"]), lit(self.measures["highest"])
        )

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        if not self.keys:
            return with_scalars(rows, self.table)
        if self.is_small:
            return null_safe_join(rows, broadcast(self.table), self.keys, how)
        return skew_join(rows, self.table, self.keys, how)


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``table`` through a single-use `Lookup`."""
    return Lookup(table, keys).join(rows, how)


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    having: str,
    how: str = "inner",
    **aggregates: str,
) -> DataFrame:
    """Add each group's ``aggregates`` and size ``n_rows`` to its rows, for groups that satisfy ``having``.

    A window function would do the same, but would shuffle each entire group to one task. ``rows`` is read twice. The
    number of groups grows with the input, so `Lookup` is not used.
    """
    groups = aggregate(rows, keys, n_rows="count(*)", **aggregates).where(having)
    groups, largest_group = stage_with_metrics(
        groups, "groups", n_rows="nvl(max(n_rows), 0)"
    )
    if largest_group["n_rows"] <= rows_per_task(rows.sparkSession):
        return null_safe_join(rows, groups, keys, how)
    return skew_join(rows, groups, keys, how, counted_in="n_rows")


def _field_bytes(field: StructField) -> str:
    if isinstance(field.dataType, StringType | BinaryType):
        return f"{_FIELD_BYTES} + nvl(octet_length({field.name}), 0)"
    if isinstance(field.dataType, AtomicType):
        return str(_FIELD_BYTES)
    return f"{_FIELD_BYTES} + octet_length(to_json(struct({field.name})))"
