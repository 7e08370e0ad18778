"""Prefix sums, tiling, key filters and connected components over groups that may be far too large for one task."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from gaugecast.frames import aggregate, window, with_columns
from gaugecast.llm.kernels.arrays import to_numpy
from gaugecast.llm.kernels.hashing import KeyFilter
from gaugecast.operators.joins import null_safe_join, lookup_join
from gaugecast.workspace import stage

MAX_FILTER_BITS = 1 << 27
_FILTER_BITS_PER_KEY = 1024


def with_exclusive_prefix_sum(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str
) -> DataFrame:
    """Add ``before``: the sum of ``value`` over preceding rows with the same key. ``order_by`` must have no ties.

    Rows are range-partitioned, and each partition is summed independently. At most one key spans each partition
    boundary, so there are no more carry-over offsets than partitions, and they can be broadcast.
    """
    partition_keys = ["_range", *keys]
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    partitioned_df = df.repartitionByRange(*map(expr, [*keys, *order_by]))
    staged_df = stage(
        with_columns(partitioned_df, _range="spark_partition_id()"), "ranges"
    )
    totals_df = aggregate(staged_df, partition_keys, total=f"sum({value})")
    offsets_df = totals_df.selectExpr(
        *partition_keys,
        f"sum(total) OVER ({window(keys)} ORDER BY _range {preceding_frame}) AS _carried",
    )
    joined_df = null_safe_join(
        staged_df,
        broadcast(offsets_df.where("_carried IS NOT NULL")),
        partition_keys,
        "left",
    )
    local_sum = f"sum({value}) OVER ({window(partition_keys)} ORDER BY {', '.join(order_by)} {preceding_frame})"
    return with_columns(
        joined_df, before=f"nvl(_carried, 0) + nvl({local_sum}, 0)"
    ).drop("_range", "_carried")


def in_tiles(
    members: DataFrame, group: str, member: str, left_pieces: str, right_pieces: str
) -> DataFrame:
    """Replicate each group's members into tiles, so that every (``is_left``, ``is_right``) pair shares exactly one.

    Each side is hashed into the given number of buckets, and a ``tile`` pairs one left bucket with one right bucket.
    """
    bucketed_df = with_columns(
        members,
        _left=f"pmod(xxhash64({member}, {group}, 0), {left_pieces})",
        _right=f"pmod(xxhash64({member}, {group}, 1), {right_pieces})",
    )
    left_tiles = f"IF(is_left, transform(sequence(0L, {right_pieces} - 1), piece -> array(_left, piece)), array())"
    right_tiles = f"IF(is_right, transform(sequence(0L, {left_pieces} - 1), piece -> array(piece, _right)), array())"
    return with_columns(
        with_columns(
            bucketed_df, _pieces=f"explode(array_union({left_tiles}, {right_tiles}))"
        ),
        tile=f"xxhash64({group}, _pieces)",
        is_left="is_left AND _pieces[0] = _left",
        is_right="is_right AND _pieces[1] = _right",
    ).drop("_left", "_right", "_pieces")


def repartition_and_sort(df: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Repartition by ``key`` and sort within partitions, for tasks that read the rows with `arrays.rebatch_by_key`."""
    return df.repartition(key).sortWithinPartitions(key, *map(expr, order_by))


def build_key_filter(df: DataFrame, n_keys: int) -> KeyFilter:
    """Build a filter for the hashes in ``key``, capped at `MAX_FILTER_BITS`. Excess keys only add false positives."""
    n_words = (
        min(MAX_FILTER_BITS, 1 << (_FILTER_BITS_PER_KEY * max(n_keys, 1)).bit_length())
        // 64
    )
    nonzero_words = aggregate(
        df,
        [f"shiftright(key, 6) & {n_words - 1} AS word"],
        bits="bit_or(1L << int(key & 63))",
    )
    nonzero_words = nonzero_words.toArrow()
    bitset = np.zeros(n_words, np.int64)
    bitset[to_numpy(nonzero_words["word"])] = to_numpy(nonzero_words["bits"])
    return KeyFilter(bitset)


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Given edges (node, other), map each non-root ``node`` to ``root``, the smallest node in its connected component.

    Large-star and small-star steps alternate until the graph is a star forest (Kiveris et al., 2014). The edge count
    never grows, and even a long chain of n nodes converges in about log2(n) iterations.
    """
    directed_df = input_edges_df.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS root"
    ).where("node != root")
    edges_df = stage(directed_df.distinct(), "links")
    while not _is_star_forest(edges_df):
        min_roots_df = aggregate(
            edges_df, ["node"], lowest="min(root)"
        ).withColumnRenamed("node", "root")
        large_star_df = lookup_join(
            edges_df, min_roots_df, ["root"], "left"
        ).selectExpr("node", "nvl(lowest, root) AS root")
        large_star_df = stage(large_star_df.distinct(), "links")
        if _is_star_forest(large_star_df):
            return large_star_df
        joined_df = lookup_join(
            large_star_df,
            aggregate(large_star_df, ["node"], lowest="min(root)"),
            ["node"],
        )
        edges_df = stage(
            joined_df.selectExpr(
                "IF(root = lowest, node, root) AS node", "lowest AS root"
            ).distinct(),
            "links",
        )
    return edges_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edges."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    return (
        aggregate(endpoints_df, ["node"], is_inner="count(*) > 1 AND any(has_root)")
        .where("is_inner")
        .isEmpty()
    )
