"""Deduplicate lines within a small edit distance using a segment-partition join (Li et al., 2011).

If a line is split into ``max_edits + 1`` disjoint segments, any line within ``max_edits`` edits contains one of them
unchanged at nearly the same offset. Each line is therefore indexed by its segments (``is_left``) and probes the index
with the substrings that could be a segment of a line of equal or slightly shorter length (``is_right``). Candidates
that share a join key are then verified.
"""

from collections.abc import Iterator
from functools import partial, reduce

from pyspark.sql import DataFrame

from gaugecast.frames import aggregate, with_columns
from gaugecast.llm.corpus import deduplicate_by_id, select_texts
from gaugecast.llm.grouping import repartition_and_sort, in_tiles
from gaugecast.llm.kernels.edit_distance import MAX_EDITS, earliest_matches
from gaugecast.operators.joins import lookup_join, with_group_aggregates
from gaugecast.workspace import ScratchScope, stage, stage_with_metrics

_POSITION_TYPE = "struct<doc_id: long, line_no: int>"
_HAS_CANDIDATE_PAIRS = "n_rows > 1 AND n_left > 0 AND n_right > 0"
_SIDE_COUNTS = {"n_left": "count_if(is_left)", "n_right": "count_if(is_right)"}


def remove_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """Remove the lines reported by `find_repeated_lines` and return ``doc_id, text, n_lines, n_removed, n_inexact``.

    ``n_inexact`` counts the removed lines that are not exact duplicates. Null text stays null and has zero lines. Rows
    are deduplicated by id, keeping the greatest text. Rows with a null id are excluded from matching and pass through
    unchanged. Other columns are ignored, and empty input yields an empty result.
    """
    texts = deduplicate_by_id(select_texts(docs))
    removed = aggregate(
        find_repeated_lines(texts, **options),
        ["doc_id"],
        removed="collect_list(line_no)",
        n_inexact="count_if(NOT exact)",
    )
    annotated = with_columns(
        lookup_join(texts, removed, ["doc_id"], "left"), lines=r"split(text, '\n')"
    )
    retained_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), removed), line_no -> lines[line_no])"
    return annotated.selectExpr(
        "doc_id",
        rf"IF(removed IS NULL, text, array_join({retained_lines_sql}, '\n')) AS text",
        "bigint(nvl(array_size(lines), 0)) AS n_lines",
        "bigint(nvl(array_size(removed), 0)) AS n_removed",
        "nvl(n_inexact, 0) AS n_inexact",
    )


def find_repeated_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_fuzzy_chars: int | None = None,
    tile_lines: int = 2048,
    chars_per_edit: int = 12,
) -> DataFrame:
    """Find lines within ``max_edits`` character edits of an earlier line, in ``doc_id, line_no`` order.

    One edit is allowed per ``chars_per_edit`` characters of the shorter line, because a single edit can turn a one- or
    two-word line into an unrelated one. If ``min_fuzzy_chars`` is set, all edits are instead allowed from that length
    up, and shorter lines must match exactly. Blank lines never match.

    Returns ``doc_id, line_no, earlier_doc_id, earlier_line_no, exact``, with zero-based line numbers. Exact duplicates
    reference the first occurrence of their text, and fuzzy duplicates their earliest match. Each task compares at most
    about ``tile_lines`` by ``tile_lines`` lines; this setting does not affect the result. Nulls and duplicate ids are
    handled as in `remove_repeated_lines`.
    """
    if not 0 <= max_edits <= MAX_EDITS or chars_per_edit < 0:
        raise ValueError(
            f"max_edits must be from 0 to {MAX_EDITS}, and chars_per_edit must not be negative"
        )
    default_min_chars = [edits * chars_per_edit for edits in range(1, max_edits + 1)]
    min_chars = (
        default_min_chars if min_fuzzy_chars is None else [min_fuzzy_chars] * max_edits
    )
    with ScratchScope(docs.sparkSession) as scratch:
        texts = deduplicate_by_id(select_texts(docs)).where("doc_id IS NOT NULL")
        fingerprints = _explode_lines(texts).selectExpr(
            "place",
            "xxhash64(line) AS print_a",
            "xxhash64(n, line) AS print_b",
            f"IF(n >= {min(min_chars, default=0)}, {_segment_keys('line', '0L', max_edits)}, NULL) AS keys",
        )
        annotated = with_group_aggregates(
            stage(fingerprints, "lines"),
            ["print_a", "print_b"],
            "n_rows > 1",
            "left",
            earlier="min(place)",
        )
        annotated = stage(
            annotated.selectExpr(
                "place", "earlier", "IF(earlier < place, NULL, keys) AS keys"
            ),
            "lines",
        )
        exact_duplicates = annotated.where("earlier < place").selectExpr(
            "place", "earlier", "true AS exact"
        )

        # Re-read only the few candidate lines, so the text of all other lines is never shuffled by key.
        entries = annotated.selectExpr("place", "inline(keys)", "true AS is_right")
        candidate_keys = aggregate(
            entries, ["key"], n_rows="count(*)", **_SIDE_COUNTS
        ).where(_HAS_CANDIDATE_PAIRS)
        candidates = stage(lookup_join(entries, candidate_keys, ["key"]), "members")
        line_nos = aggregate(
            candidates,
            ["place.doc_id AS doc_id"],
            line_nos="collect_set(place.line_no)",
        )
        lines = with_columns(
            lookup_join(texts, line_nos, ["doc_id"]), lines=r"split(text, '\n')"
        ).selectExpr(
            "inline(transform(line_nos, no -> struct(struct(doc_id, no AS line_no) AS place, lines[no] AS line)))"
        )
        matches = reduce(
            DataFrame.union,
            _find_fuzzy_matches(candidates.join(lines, "place"), min_chars, tile_lines),
        )
        fuzzy_duplicates = aggregate(
            matches, ["place"], earlier="min(earlier)", exact="false"
        )
        columns = [
            "place.*",
            "earlier.doc_id AS earlier_doc_id",
            "earlier.line_no AS earlier_line_no",
            "exact",
        ]
        return scratch.keep(
            exact_duplicates.union(fuzzy_duplicates).selectExpr(*columns),
            "repeated-lines",
        )


def _explode_lines(texts: DataFrame) -> DataFrame:
    lines = texts.selectExpr(
        "doc_id", r"posexplode_outer(split(text, '\n')) AS (line_no, line)"
    )
    non_blank = lines.where(r"ascii(line) > 32 OR line RLIKE '\\S'")
    return non_blank.selectExpr(
        "struct(doc_id, line_no) AS place", "line", "length(line) AS n"
    )


def _segment_keys(text: str, scope: str, max_edits: int) -> str:
    """Build SQL for the index entries and probes of a text of length ``n``, as an array of ``key, at, size, is_left``.

    Lines share an index if their lengths agree in the three leading bits. Segments in the first half are anchored to
    the start of the line, and those in the second half to its end. At least one unchanged segment has no more edits
    than segments on either side of it, which bounds how far a probe must be shifted.
    """

    def length_band_sql(length: str) -> str:
        dropped_bits = f"greatest(int(log2({length} + 0.5D)) - 2, 0)"
        return f"shiftleft(shiftright({length}, {dropped_bits}), {dropped_bits})"

    def entry_sql(segment: int, shift: int) -> str:
        start, end = (
            f"int(band * {boundary} div {max_edits + 1})"
            for boundary in (segment, segment + 1)
        )
        offset = f"{start} + {shift}" + " + n - band" * (2 * segment > max_edits)
        key = f"xxhash64({scope}, band, {segment}, substr({text}, {offset} + 1, {end} - {start}))"
        return f"struct({key} AS key, {offset} AS at, {end} - {start} AS size, rank = 0 AND {shift} = 0 AS is_left)"

    max_shifts = [min(segment, max_edits - segment) for segment in range(max_edits + 1)]
    entries = [
        entry_sql(i, shift)
        for i, limit in enumerate(max_shifts)
        for shift in range(-limit, limit + 1)
    ]
    bands = ", ".join(
        length_band_sql(f"greatest(n - {length_diff}, 0)")
        for length_diff in range(max_edits + 1)
    )
    all_entries = f"flatten(transform(array_distinct(array({bands})), (band, rank) -> array({', '.join(entries)})))"
    return (
        f"filter({all_entries}, entry -> entry.at >= 0 AND entry.at + entry.size <= n)"
    )


def _find_fuzzy_matches(
    candidates: DataFrame, min_chars: list[int], tile_lines: int
) -> Iterator[DataFrame]:
    """Verify the candidates for each key. Groups that are skewed on both sides are rejoined on their remaining text."""
    is_hot_key = f"least(n_left, n_right) > {tile_lines} AND size > 0"
    verify = partial(earliest_matches, min_chars=min_chars)
    max_edits = len(min_chars)
    candidates = with_columns(
        candidates, scope="0L", rest=f"IF({is_hot_key}, line, NULL)"
    )
    while True:
        candidates, metrics = stage_with_metrics(
            candidates, "members", crowds=f"count_if({is_hot_key})"
        )
        tile_counts = (f"ceil({side} / {tile_lines})" for side in _SIDE_COUNTS)
        tiles = in_tiles(
            candidates.where(f"NOT ({is_hot_key})"), "key", "place", *tile_counts
        )
        tiles = repartition_and_sort(
            tiles.select("tile", "place", "line", "is_left", "is_right"),
            "tile",
            "place",
        )
        yield tiles.mapInArrow(
            verify, f"place {_POSITION_TYPE}, earlier {_POSITION_TYPE}"
        ).where("earlier < place")
        if not metrics["crowds"]:
            return
        remainders = with_columns(
            _strip_shared_segments(candidates.where(is_hot_key)), n="length(rest)"
        )
        entries = remainders.selectExpr(
            "*", f"inline({_segment_keys('rest', 'scope', max_edits)})"
        )
        entries = stage(
            with_columns(entries, is_left="is_left AND was_left").where(
                "is_left OR is_right"
            ),
            "entries",
        )
        candidates = with_group_aggregates(
            entries.drop("was_left", "n"), ["key"], _HAS_CANDIDATE_PAIRS, **_SIDE_COUNTS
        )


def _strip_shared_segments(hot_key_rows: DataFrame) -> DataFrame:
    """Strip the key's segment from ``rest``, along with the group's common prefix and suffix of the head and tail.

    Lines that match around the segment still match after stripping. ``scope`` is a hash of all the stripped text, so
    lines from a template with one variable field are regrouped regardless of which segment they were joined on.
    """
    parts = {"head": "left(rest, at)", "tail": "substr(rest, at + size + 1)"}
    affix_lengths = {}
    for part in parts:
        affix_lengths[f"{part}_start"] = start = _common_prefix_length(part)
        affix_lengths[f"{part}_end"] = (
            f"least({_common_prefix_length(f'reverse({part})')}, min(length({part})) - {start})"
        )
    head_affixes, tail_affixes = (
        f"left({part}, {part}_start) || right({part}, {part}_end)" for part in parts
    )
    remainders = (
        f"substr({part}, {part}_start + 1, length({part}) - {part}_start - {part}_end)"
        for part in parts
    )
    stripped = with_columns(
        with_group_aggregates(
            with_columns(hot_key_rows.drop("n_rows"), **parts),
            ["key"],
            "true",
            **affix_lengths,
        ),
        scope=f"xxhash64(scope, {head_affixes} || substr(rest, at + 1, size) || {tail_affixes})",
        rest=" || ".join(remainders),
    )
    return aggregate(
        stripped,
        ["scope", "place", "line", "rest"],
        was_left="any(is_left)",
        is_right="any(is_right)",
    )


def _common_prefix_length(text: str) -> str:
    """Build a SQL aggregate for a group's longest common prefix length. Comparing the min and max is sufficient."""
    char_matches = f"zip_with(split(min({text}), ''), split(max({text}), ''), (one, other) -> one <=> other)"
    return f"int(least(array_position(array_append({char_matches}, false), false) - 1, length(min({text}))))"
