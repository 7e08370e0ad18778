"""Exact Jaccard similarity self-join on word shingles, implemented as a recursive metric-space join.

Unrelated texts all have a Jaccard distance close to 1, so pivots sampled from the whole corpus would put every
document into every window partition. The initial regions therefore group documents that share a rare shingle, which
loses no matching pair. Pivots then split each region into Voronoi cells, window partitions replicate documents near a
boundary, and the partitions are joined recursively: by Spark while they are large, then within a single task.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import DataFrame

from gaugecast.frames import aggregate, first_rows, with_columns
from gaugecast.llm.corpus import drop_documents, deduplicate_by_id, select_texts
from gaugecast.llm.grouping import connected_components, repartition_and_sort, in_tiles
from gaugecast.llm.kernels import metric_space
from gaugecast.llm.kernels.metric_space import (
    PIVOT_PARTITION_SCHEMA,
    LINK_SCHEMA,
    N_PIVOTS,
    SAMPLE_SCHEMA,
    SHINGLE_SET_SCHEMA,
    Join,
)
from gaugecast.operators.joins import lookup_join, with_group_aggregates
from gaugecast.workspace import ScratchScope, stage, stage_with_metrics

# Extra fraction of each shingle set that the prefilter samples, beyond the fraction a match may be missing.
_PREFILTER_MARGIN = 0.1

# Documents with the lowest fraction of unique shingles are central to their group and make the best pivots.
_PIVOT_ORDER = ("own_share", "xxhash64(doc_id)")
_MEMBER_COLUMNS = ("region", "doc_id", "n", "own_share", "is_left", "is_right")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the smallest id in each of the `jaccard_components`, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return drop_documents(
        docs, jaccard_components(docs, **options).where("component_id != doc_id")
    )


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = 1_000_000,
) -> DataFrame:
    """Find connected components of documents linked by a shingle-set Jaccard similarity of at least ``threshold``.

    Text is split on whitespace and ASCII-lowercased. A text shorter than ``shingle_words`` forms a single shingle.
    Shingles are compared by 64-bit hash; barring collisions the result is exact, and the threshold is inclusive.
    ``tile_shingles`` is the approximate number of shingles a task holds at once and does not affect the result.

    Returns ``doc_id, n_shingles, component_id``, where ``component_id`` is the smallest id in the component. Null or
    blank texts have no shingles and no links. Duplicate ids are collapsed, keeping the maximum text. Rows with a null
    id have no links and a null component. Other columns are ignored, and empty input produces empty output.
    """
    with ScratchScope(docs.sparkSession) as scratch:
        members, links = _similarity_join(
            docs, shingle_words, threshold, tile_shingles, every_link=False
        )
        with_roots = lookup_join(
            members,
            connected_components(links).toDF("twin_id", "root"),
            ["twin_id"],
            "left",
        )
        return scratch.keep(
            with_roots.selectExpr(
                "doc_id", "n_shingles", "nvl(root, twin_id) AS component_id"
            ),
            "groups",
        )


def jaccard_links(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = 1_000_000,
) -> tuple[DataFrame, DataFrame]:
    """List all similar pairs. `jaccard_components` avoids this because a near-duplicate cluster has very many.

    Returns two DataFrames: ``doc_id, n_shingles, twin_id`` per document (``twin_id`` is the smallest id with an
    identical shingle set), and ``doc_id, other_id, similarity`` per linked pair of those ids, smaller id first.
    """
    with ScratchScope(docs.sparkSession) as scratch:
        members, links = _similarity_join(
            docs, shingle_words, threshold, tile_shingles, every_link=True
        )
        pairs = links.selectExpr(
            "least(node, other) AS doc_id",
            "greatest(node, other) AS other_id",
            "similarity",
        )
        return scratch.keep(members, "twins"), scratch.keep(
            pairs.where("doc_id < other_id").distinct(), "links"
        )


def _similarity_join(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    tile_shingles: int,
    every_link: bool,
) -> tuple[DataFrame, DataFrame]:
    if not (0 < threshold <= 1 and shingle_words >= 1):
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle must have a word"
        )
    texts = deduplicate_by_id(select_texts(docs))
    join = Join(Fraction(threshold).limit_denominator(1_000_000), every_link)
    prefiltered = _prefilter_documents(texts, shingle_words, join.threshold)
    candidates = with_group_aggregates(
        prefiltered.where("may_link"), ["digest"], "true", twin_id="min(doc_id)"
    )
    deduped = lookup_join(
        texts, candidates.where("doc_id = twin_id").select("doc_id"), ["doc_id"], "semi"
    )
    shingle_sets = stage(
        deduped.mapInArrow(
            partial(metric_space.whole_sets, width=shingle_words), SHINGLE_SET_SCHEMA
        ),
        "sets",
    )
    links = reduce(
        DataFrame.union,
        _join_regions(
            _assign_initial_regions(shingle_sets, join.threshold),
            shingle_sets,
            join,
            tile_shingles,
        ),
    )
    pruned = prefiltered.where("NOT may_link").selectExpr(
        "doc_id", "n AS n_shingles", "doc_id AS twin_id"
    )
    return pruned.union(candidates.select("doc_id", "n", "twin_id")), links


def _max_missing_shingles(share: Fraction) -> str:
    """Build SQL for how many of a set's ``n`` shingles another set can miss and still contain ``share`` of them."""
    return f"(n * {share.denominator - share.numerator} div {share.denominator})"


def _prefilter_documents(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return each document's shingle count ``n``, shingle-set ``digest`` and ``may_link`` candidate flag.

    A document is pruned if more shingles are unique to it than a match may be missing. Counting the shingles in one
    part of the hash range is enough to prove this for most documents; the rest remain candidates.
    """
    sample_fn = partial(
        metric_space.sample_sets,
        width=shingle_words,
        share=1 - threshold + _PREFILTER_MARGIN,
    )
    with ScratchScope(texts.sparkSession) as scratch:
        samples = stage(texts.mapInArrow(sample_fn, SAMPLE_SCHEMA), "samples")
        postings = samples.where("doc_id IS NOT NULL").selectExpr(
            "doc_id", "explode(sample) AS shingle"
        )
        shingle_owners = aggregate(
            postings, ["shingle"], doc_id="IF(count(*) = 1, min(doc_id), NULL)"
        )
        with_counts = samples.join(
            aggregate(shingle_owners, ["doc_id"], n_own="count(*)"), "doc_id", "left"
        )
        is_candidate = f"doc_id IS NOT NULL AND n > 0 AND nvl(n_own, 0) <= {_max_missing_shingles(threshold)}"
        return scratch.keep(
            with_counts.selectExpr(
                "doc_id", "n", "digest", f"{is_candidate} AS may_link"
            ),
            "sizes",
        )


def _assign_initial_regions(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign documents to regions so that every matching pair shares at least one region.

    Uses prefix filtering (Xiao et al., 2008): with shingles sorted by ascending frequency, two matching sets share a
    shingle in their prefixes. The smaller set needs a shorter prefix and is the left side of the join. Documents that
    share a prefix shingle go to the region of the most central one, so a near-duplicate cluster produces a few regions
    rather than one per shingle.
    """
    with ScratchScope(shingle_sets.sparkSession) as scratch:
        postings = shingle_sets.selectExpr(
            "doc_id", "n", "explode(shingles) AS shingle"
        )
        shared = with_group_aggregates(postings, ["shingle"], "n_rows > 1")
        ordered = aggregate(
            shared,
            ["doc_id", "n"],
            shared="sort_array(collect_list(struct(n_rows, shingle)))",
        )
        prefix_expr = f"posexplode(slice(shared.shingle, 1, int(greatest({_max_missing_shingles(threshold)} + 1 - n_own, 0))))"
        prefixes = with_columns(ordered, n_own="n - size(shared)").selectExpr(
            "*", f"{prefix_expr} AS (place, shingle)"
        )
        is_left = f"n_own + place <= {_max_missing_shingles(2 * threshold / (1 + threshold))} AS is_left"
        prefixes = stage(
            prefixes.selectExpr(
                "shingle", "doc_id", "n", "n_own / n AS own_share", is_left
            ),
            "starts",
        )

        can_pair = f"n_rows > 2 OR n_rows = 2 AND fewest * {threshold.denominator} >= most * {threshold.numerator}"
        agg_exprs = {"has_left": "any(is_left)", "fewest": "min(n)", "most": "max(n)"}
        centre = f"min_by(doc_id, struct({', '.join(_PIVOT_ORDER)}))"
        assigned = with_group_aggregates(
            prefixes,
            ["shingle"],
            f"has_left AND ({can_pair})",
            region=centre,
            **agg_exprs,
        )
        members = aggregate(
            assigned, _MEMBER_COLUMNS[:4], is_left="any(is_left)", is_right="true"
        )
        return scratch.keep(
            with_columns(members, pairs_before="double('inf')"), "members"
        )


def _join_regions(
    members: DataFrame, shingle_sets: DataFrame, join: Join, tile_shingles: int
) -> Iterator[DataFrame]:
    """Join each region that fits in a single task, and recursively split the rest.

    Pivots cannot split a region whose members are roughly equidistant. A region that retains more than half of its
    parent's candidate pairs therefore falls back to a tiled join, which is also exact.
    """
    agg_exprs = {
        "load": "sum(n)",
        "left_load": "sum(IF(is_left, n, 0))",
        "right_load": "sum(IF(is_right, n, 0))",
        "pairs": "double(count_if(is_left)) * count_if(is_right)",
    }
    should_split = f"load > {tile_shingles} AND 2 * pairs <= pairs_before"
    n_blocks = [
        f"IF(load <= {tile_shingles}, 1, ceil(2 * {side}_load / {tile_shingles}))"
        for side in ("left", "right")
    ]
    while True:
        with_stats = with_group_aggregates(
            members, ["region"], "n_rows > 1 AND pairs > 0", **agg_exprs
        )
        with_stats, split_metrics = stage_with_metrics(
            with_stats, "members", n=f"count_if({should_split})"
        )
        tiles = in_tiles(
            with_stats.where(f"NOT ({should_split})"), "region", "doc_id", *n_blocks
        )
        yield _with_shingle_sets(tiles, shingle_sets).mapInArrow(
            join.in_tiles, LINK_SCHEMA
        )
        if not split_metrics["n"]:
            return
        parents = with_stats.where(should_split)
        partitioned = _partition_by_pivots(parents, shingle_sets, join, tile_shingles)
        yield partitioned.where("pivot_id IS NOT NULL").select(
            "doc_id", "pivot_id", "similarity"
        )
        children = partitioned.where("part IS NOT NULL").join(
            parents.drop("is_left", "is_right"), ["region", "doc_id"]
        )
        children = with_columns(
            children, region="xxhash64(region, part)", pairs_before="pairs"
        )
        members = stage(children.select(*_MEMBER_COLUMNS, "pairs_before"), "members")


def _partition_by_pivots(
    members: DataFrame, shingle_sets: DataFrame, join: Join, tile_shingles: int
) -> DataFrame:
    """Compare each region's members with its pivots, sharding the region across tasks according to its size."""
    pivots = first_rows(
        members.where("is_left"), ["region"], ", ".join(_PIVOT_ORDER), N_PIVOTS
    )
    with_pivot_rank = members.join(
        pivots.select("region", "doc_id", "place"), ["region", "doc_id"], "left"
    )
    n_shards = f"ceil(load / {tile_shingles})"
    shard_ids = f"IF(place IS NULL, array(pmod(xxhash64(doc_id, region), {n_shards})), sequence(0L, {n_shards} - 1))"
    sharded = with_columns(with_pivot_rank, share=f"explode({shard_ids})")
    tiles = _with_shingle_sets(
        with_columns(sharded, tile="xxhash64(region, share)"),
        shingle_sets,
        "place IS NOT NULL AS is_pivot",
    )
    return stage(tiles.mapInArrow(join.divide, PIVOT_PARTITION_SCHEMA), "division")


def _with_shingle_sets(
    tiles: DataFrame, shingle_sets: DataFrame, *extra_exprs: str
) -> DataFrame:
    return repartition_and_sort(
        tiles.selectExpr("tile", *_MEMBER_COLUMNS, *extra_exprs).join(
            shingle_sets.drop("n"), "doc_id"
        ),
        "tile",
        *_PIVOT_ORDER,
    )
