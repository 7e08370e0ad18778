"""Time series packed into bounded-length arrays, the input format for the forecasters.

Most series fit in a single segment. Longer ones are split into several, so a task never holds more than one bounded
segment of a series. Each forecaster produces the same fit from the segments as it would from the unsplit series.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from gaugecast.frames import aggregate, observe_metrics, with_columns
from gaugecast.functions.aggregates import collect_ordered
from gaugecast.models.workload import Variants, Workload
from gaugecast.operators import ordering
from gaugecast.operators.joins import Lookup, null_safe_join, lookup_join, skew_join
from gaugecast.operators.preparation import TIME_ORDER
from gaugecast.session import rows_per_task
from gaugecast.workspace import ScratchScope

# Number of preceding rows repeated in each segment. This limits a model's look-back.
OVERLAP = 2_000

_MODELS_PER_TASK = 64


@dataclass(frozen=True)
class Segments:
    """One row per segment: keys, series length ``n``, ``segment`` index, and the arrays ``ts`` and ``y``. See `pack`.

    The arrays begin at series position ``start``. A segment owns the range [``own_from``, ``own_to``), at most ``size``
    positions; anything before that is overlap copied from earlier segments. ``last_segments`` lists the series that
    span multiple segments, if any. ``is_merged`` indicates that all the data is treated as one series.
    """

    keys: tuple[str, ...]
    rows: DataFrame
    size: int
    workload: Workload
    last_segments: Lookup | None
    is_merged: bool = False

    @property
    def any_split(self) -> bool:
        return self.last_segments is not None

    @property
    def whole(self) -> "Segments":
        """The series that fit in a single segment."""
        return replace(self.where(f"n <= {self.size}"), last_segments=None)

    @property
    def split(self) -> "Segments":
        return self.where(f"n > {self.size}")

    @property
    def lengths(self) -> DataFrame:
        """One row per series with its keys and length ``n``."""
        return self.rows.where("segment = 0").select(*self.keys, "n")

    def where(self, condition: str) -> "Segments":
        return replace(self, rows=self.rows.where(condition))

    def with_columns(self, **columns: str) -> "Segments":
        return replace(self, rows=with_columns(self.rows, **columns))

    def with_totals(self, **totals: tuple[str, str]) -> "Segments":
        """Add series-level aggregate columns, each specified as ``name=(agg_template, value)``.

        ``value`` is evaluated per segment, then aggregated over the series with a template such as 'min({})'.
        """
        partials = self.with_columns(
            **{name: value for name, (_, value) in totals.items()}
        )
        if not self.any_split:
            return partials
        aggregations = {
            name: agg_template.format(name)
            for name, (agg_template, _) in totals.items()
        }
        split_rows = partials.split.rows
        combined = lookup_join(
            split_rows.drop(*totals),
            aggregate(split_rows, self.keys, **aggregations),
            self.keys,
        )
        return replace(self, rows=partials.whole.rows.unionByName(combined))

    def join(self, table: DataFrame, how: str = "inner") -> "Segments":
        """Join the segments to a table with a few rows per series. The join key is salted for split series."""
        salted, replicated, join_keys = self._by_piece(table)
        return replace(
            self, rows=null_safe_join(salted, replicated, join_keys, how).drop("_piece")
        )

    def join_many(self, table: DataFrame, id_col: str) -> "Segments":
        """Like `join`, but for a table with any number of rows per series. ``id_col`` becomes an additional key."""
        salted, replicated, join_keys = self._by_piece(table)
        joined = skew_join(replicated, salted, join_keys, limit=_MODELS_PER_TASK).drop(
            "_piece"
        )
        return replace(self, keys=(*self.keys, id_col), rows=joined)

    def spread(self) -> DataFrame:
        """Repartition the rows for compute-intensive work."""
        return self.workload.spread(self.rows, self.keys, "segment")

    def fan_out(self, variants: Variants) -> DataFrame:
        """Repartition the rows for compute-intensive work and replicate them for each variant."""
        return self.workload.fan_out(
            self.rows, self.keys, "segment", "size(y)", variants
        )

    def _by_piece(self, table: DataFrame) -> tuple[DataFrame, DataFrame, list[str]]:
        """Return both sides of a salted join and the join keys.

        Rows of ``table`` that belong to a split series are replicated, at most once per task.
        """
        if not self.any_split:
            return self.rows, table, list(self.keys)
        max_salts = self.workload.n_tasks
        salts = f"explode(sequence(0L, least(nvl(last_segment, 0L), {max_salts - 1})))"
        replicated = with_columns(
            self.last_segments.join(table, "left"), _piece=salts
        ).drop("last_segment")
        return (
            with_columns(self.rows, _piece=f"segment % {max_salts}"),
            replicated,
            [*self.keys, "_piece"],
        )


def pack(
    observations: DataFrame, keys: Sequence[str], order: Sequence[str] = TIME_ORDER
) -> Segments:
    """Sort ``ts`` and ``y`` observations, pack them into segments, and stage them for reuse across training passes.

    Requires at least one key. The sort order is ascending with nulls last.
    """
    size = rows_per_task(observations.sparkSession)

    def pack_short_series(rows: DataFrame) -> DataFrame:
        sort_keys = (
            column if column in TIME_ORDER else f"{column} IS NULL, {column}"
            for column in order
        )
        fields = ", ".join(dict.fromkeys([*sort_keys, *TIME_ORDER]))
        packed = aggregate(
            rows,
            keys,
            n="count(*)",
            points=f"sort_array(collect_list(struct({fields})))",
        )
        return packed.selectExpr(*keys, "n", "0L AS segment", "points.ts", "points.y")

    def pack_long_series(rows: DataFrame) -> DataFrame:
        segmented = ordering.split_with_overlap(
            ordering.with_row_numbers(rows, keys, order), size, back=OVERLAP
        )
        packed = aggregate(
            segmented,
            [*keys, "n", "_stretch AS segment"],
            points=collect_ordered("pos", "struct(ts, y)"),
        )
        return packed.selectExpr(*keys, "n", "segment", "points.ts", "points.y")

    with ScratchScope(observations.sparkSession) as scratch:
        short_series, long_series = ordering.split_by_skew(observations, keys, size)
        packed = ordering.union_parts(
            ordering.apply_to_part(short_series, pack_short_series),
            ordering.apply_to_part(long_series, pack_long_series),
        )
        packed, size_observation = observe_metrics(
            packed, n_samples="nvl(sum(size(y)), 0)", longest="nvl(max(n), 0)"
        )
        staged = scratch.keep(packed, "segments")
        metrics = size_observation.get
    rows = with_columns(
        staged,
        start=f"greatest(segment * {size} - {OVERLAP}, 0)",
        own_from=f"segment * {size}",
        own_to=f"least((segment + 1) * {size}, n)",
    )
    last_segments = None
    if metrics["longest"] > size:
        split_series = staged.where("segment = 1").selectExpr(
            *keys, f"(n - 1) div {size} AS last_segment"
        )
        last_segments = Lookup(split_series, keys)
    return Segments(
        tuple(keys),
        rows,
        size,
        Workload.of(rows.sparkSession, metrics["n_samples"]),
        last_segments,
    )


def pack_merged(observations: DataFrame, order: Sequence[str] = TIME_ORDER) -> Segments:
    """Pack all observations as a single series with the key ``pool`` set to 'all'. See `pack`."""
    return replace(
        pack(with_columns(observations, pool="'all'"), ["pool"], order), is_merged=True
    )


def slice_positions(array: str, first: str, end: str, start: str = "start") -> str:
    """Return SQL that slices series positions [``first``, ``end``) from an array beginning at position ``start``."""
    slice_start = f"least(greatest({first}, {start}), own_to)"
    return f"slice({array}, int({slice_start} - {start}) + 1, int(greatest(least({end}, own_to) - {slice_start}, 0)))"


def pad_to_owned(array: str) -> str:
    """Return SQL that left-pads a numeric array with nulls to the length of the segment's owned range."""
    return f"concat(array_repeat(double(NULL), int(own_to - own_from) - size({array})), {array})"


def slice_owned(array: str, first: str = "0", end: str = "n") -> str:
    """Like `slice_positions`, but exclude the overlap so that every position belongs to exactly one segment."""
    return slice_positions(array, f"greatest({first}, own_from)", end)


def count_owned_until(cutoff: str) -> str:
    """Return SQL that counts a segment's owned samples with a timestamp at or before ``cutoff``."""
    return f"bigint(size(filter({slice_owned('ts')}, at -> at <= {cutoff})))"


def unpack_owned(
    rows: DataFrame, keep: Sequence[str], first: str = "0", beside: Sequence[str] = ()
) -> DataFrame:
    """Explode segments into one row of ``pos``, ``ts`` and ``y`` per owned position, starting at ``first``.

    The array columns in ``beside`` are exploded alongside them.
    """
    zipped = f"arrays_zip({', '.join([slice_owned('ts', first), slice_owned('y', first), *beside])})"
    first_pos = f"greatest({first}, own_from) AS first_pos"
    points = rows.selectExpr(
        *keep, first_pos, f"posexplode({zipped}) AS (place, point)"
    )
    extra_cols = (f"point.{name}" for name in beside)
    return points.selectExpr(
        *keep,
        "first_pos + place AS pos",
        "point.`0` AS ts",
        "point.`1` AS y",
        *extra_cols,
    )


def sum_vectors(rows: DataFrame, keys: Sequence[str], vector: str) -> DataFrame:
    """Sum equal-length arrays element-wise into a ``total`` per group, with partial aggregation before the shuffle."""
    elements = rows.selectExpr(*keys, f"posexplode({vector}) AS (place, item)")
    return aggregate(
        aggregate(elements, [*keys, "place"], item="sum(item)"),
        keys,
        total=collect_ordered("place", "item"),
    )
