"""Exact and near-duplicate passage removal across documents, using seed-chain-align matching."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame

from gaugecast.frames import aggregate, with_columns
from gaugecast.llm.corpus import deduplicate_by_id, select_texts
from gaugecast.llm.grouping import repartition_and_sort, in_tiles, build_key_filter
from gaugecast.llm.kernels import branching, repeats
from gaugecast.llm.kernels.contexts import MATCH_SCHEMA, alike_places
from gaugecast.llm.kernels.repeats import (
    CHAIN_SCHEMA,
    MAX_WINDOW,
    PASSAGE_SCHEMA,
    SEED_SCHEMA,
    SHORT_SEED_SCHEMA,
    WORDS_SCHEMA,
    RepeatFinder,
)
from gaugecast.operators.joins import lookup_join, skew_join, with_group_aggregates
from gaugecast.workspace import ScratchScope, stage, stage_with_metrics

_FIRST_OCCURRENCE = "min(struct(doc_id AS source_id, at AS source_at))"
_PASSAGE_LIST = "sort_array(collect_list(struct(start, end, source_id, source_start, source_end, edits)))"

_BYTES_PER_WORD = 6
# Contexts are shuffled in rounds of roughly the corpus size; this is the minimum byte budget per round.
_MIN_TURN_BYTES = 256 << 20


def remove_repeated_passages(docs: DataFrame, **options) -> DataFrame:
    """Remove `repeated_passages` from each document and return ``doc_id, text, n_removed_words, passages``.

    Null texts and texts too short to contain a passage are unchanged. Rows are deduplicated by id, keeping the
    maximum text. Rows with a null id are excluded from matching and passed through unchanged. Other columns are
    ignored, and empty input produces empty output.
    """
    texts = deduplicate_by_id(select_texts(docs))
    passages_by_doc = aggregate(
        repeated_passages(texts, **options), ["doc_id"], passages=_PASSAGE_LIST
    )
    annotated = with_columns(
        lookup_join(texts, passages_by_doc, ["doc_id"], "left"),
        passages="nvl(passages, array())",
    )
    schema = f"doc_id long, text string, n_removed_words long, passages {dict(annotated.dtypes)['passages']}"
    return annotated.mapInArrow(repeats.cut_passages, schema)


def repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    min_identity: float = 0.8,
    seed_words: int = 8,
    window: int = 16,
    max_gap: int = 100,
    tile_places: int = 4096,
) -> DataFrame:
    """Find passages of at least ``min_words`` words that exactly or nearly match a document with a smaller id.

    Word edits make up at most ``1 - min_identity`` of a passage's length. A passage starts and ends with matching
    words, and excludes ends that are mostly edits as well as long dissimilar gaps. Words are split on whitespace, and
    only A to Z are lowercased.

    A fast first pass finds most passages. One seed is selected from every ``window`` consecutive k-mers of
    ``seed_words`` words and matched to its first occurrence in the corpus, so the number of matches is linear rather
    than quadratic in the number of copies. Matches between two documents are chained across gaps of up to ``max_gap``
    words, and the words along each chain are aligned. All exact duplicates are found.

    A second pass uses every k-mer in the remaining text as a seed, with k small enough that every passage must contain
    an unedited one. Each seed is matched to all earlier occurrences with sufficiently similar context. A run of one
    repeated word is matched as a unit; if that word alone cannot form a passage, the run only matches runs that share
    an adjacent word. Seeds already covered by a passage from one source are skipped for later sources, which avoids
    pairwise alignment of edited copies. Comparisons are tiled so that all pairs of occurrences are covered, while no
    task compares more than about ``tile_places`` by ``tile_places`` of them.

    Returns ``doc_id, source_id, start, end, source_start, source_end, edits``, with zero-based, end-exclusive word
    offsets. Passages may overlap but are never nested; for identical spans, the earliest source is kept. Duplicates
    within a single document are ignored. Nulls and duplicate ids are handled as in `remove_repeated_passages`.
    """
    finder = RepeatFinder(min_words, min_identity, seed_words, window, max_gap)
    if not (
        1 <= window <= MAX_WINDOW
        and seed_words >= 1
        and finder.sure_words <= min_words
        and 0 < min_identity <= 1
    ):
        raise ValueError(
            f"a window of 1 to {MAX_WINDOW} seeds must fit min_words, and min_identity must be a share"
        )
    with ScratchScope(docs.sparkSession) as scratch:
        texts = deduplicate_by_id(select_texts(docs)).where("doc_id IS NOT NULL")
        passages = _find_initial_passages(texts, finder)
        matches = _further_matches(texts, passages, finder, tile_places)
        passages = passages.unionByName(
            _align_matches(
                matches,
                _encode_matched_documents(texts, matches),
                finder,
                finder.stretches,
            )
        )
        return scratch.keep(_drop_nested_passages(passages), "repeated-passages")


def _find_initial_passages(texts: DataFrame, finder: RepeatFinder) -> DataFrame:
    with ScratchScope(texts.sparkSession) as scratch:
        matches = _seed_matches(texts, finder)
        words = _encode_matched_documents(texts, matches)
        passages = stage(
            _align_matches(matches, words, finder, finder.chains), "passages"
        )
        return scratch.keep(
            _with_missed_repeats(passages, matches, words, finder), "passages"
        )


def _seed_matches(texts: DataFrame, finder: RepeatFinder) -> DataFrame:
    with ScratchScope(texts.sparkSession) as scratch:
        seeds = stage(texts.mapInArrow(finder.seeds, SEED_SCHEMA), "seeds")
        repeated_seeds = with_group_aggregates(
            seeds, ["key"], "n_rows > 1", first=_FIRST_OCCURRENCE
        )
        return scratch.keep(
            repeated_seeds.select("key", "doc_id", "at", "first.*").where(
                "source_id < doc_id"
            ),
            "matches",
        )


def _further_matches(
    texts: DataFrame, passages: DataFrame, finder: RepeatFinder, tile_places: int
) -> DataFrame:
    """Match the short seeds not covered by ``passages``, extracting context only at candidate match positions.

    Contexts overlap and can be many times the corpus size, so seeds are processed in rounds to limit disk usage.
    """
    split_counts = [
        f"ceil({count_col} / {tile_places})" for count_col in ("n_rows", "n_right")
    ]
    (text_bytes,) = texts.selectExpr("nvl(sum(octet_length(text)), 0)").first()
    with ScratchScope(texts.sparkSession) as scratch:
        match_starts, n_copies = _find_match_starts(
            texts, passages, finder, text_bytes, " + ".join(split_counts) + " - 1"
        )
        schema = f"{match_starts.schema['places'].dataType.elementType.toDDL()}, doc_id long, context binary"
        match_dfs = []
        for is_run, count in ({False: 0} | n_copies).items():
            context_bytes = 4 * (
                finder.min_words + is_run * max(finder.sure_bigrams, 0)
            )
            n_rounds = count * context_bytes // max(text_bytes, _MIN_TURN_BYTES) + 1
            cover = None if is_run else finder.cover
            match_contexts = partial(
                alike_places,
                min_bigrams=finder.sure_bigrams,
                cell_words=finder.margin,
                cover=cover,
            )
            for round_index in range(n_rounds):
                in_round = f"place.is_run = {is_run} AND pmod(place.key, {n_rounds}) = {round_index}"
                round_starts = with_columns(
                    match_starts, places=f"filter(places, place -> {in_round})"
                ).where("size(places) > 0")
                contexts = round_starts.mapInArrow(
                    partial(finder.contexts, of_runs=is_run), schema
                )
                tiles = in_tiles(
                    with_columns(contexts, is_left="true"),
                    "key",
                    "doc_id, at",
                    *split_counts,
                )
                tiles = repartition_and_sort(
                    tiles.drop("key", "is_run", "n_rows", "n_right"), "tile"
                )
                match_dfs.append(
                    scratch.keep(
                        tiles.mapInArrow(match_contexts, MATCH_SCHEMA), "matches"
                    )
                )
        return reduce(DataFrame.union, match_dfs)


def _find_match_starts(
    texts: DataFrame,
    passages: DataFrame,
    finder: RepeatFinder,
    text_bytes: int,
    copies: str,
) -> tuple[DataFrame, dict[bool, int]]:
    """Return each document's ``words`` and the positions (``places``) where uncovered text starts to match earlier text.

    Also returns the sum of the ``copies`` expression over those positions, grouped by ``is_run``.
    """
    with ScratchScope(texts.sparkSession) as scratch:
        candidates = _find_candidate_seeds(texts, passages, finder, text_bytes)
        n_copies = dict(aggregate(candidates, ["is_run"], n=f"sum({copies})").collect())
        positions_expr = (
            "collect_list(struct(key, at, before, is_right, is_run, n_rows, n_right))"
        )
        positions = aggregate(
            candidates.repartition("doc_id"), ["doc_id"], places=positions_expr
        )
        words = texts.mapInArrow(repeats.encode_words_briefly, WORDS_SCHEMA)
        return scratch.keep(words.join(positions, "doc_id"), "places"), n_copies


def _find_candidate_seeds(
    texts: DataFrame, passages: DataFrame, finder: RepeatFinder, text_bytes: int
) -> DataFrame:
    with ScratchScope(texts.sparkSession) as scratch:
        annotated = lookup_join(
            texts,
            aggregate(passages, ["doc_id"], passages=_PASSAGE_LIST),
            ["doc_id"],
            "left",
        )
        # Most seeds always follow the same word. Generate seeds twice so the first pass can filter those out.
        n_buckets = text_bytes // (_BYTES_PER_WORD * branching.SEED_BATCH_SIZE) + 1
        seed_buckets = annotated.mapInArrow(
            partial(finder.seed_parcels, n_buckets=n_buckets),
            branching.SEED_BUCKET_SCHEMA,
        )
        keys = repartition_and_sort(seed_buckets, "bucket").mapInArrow(
            branching.branching_keys, "key long"
        )
        keys, metrics = stage_with_metrics(keys, "keys", n="count(*)")
        generate_seeds = partial(
            finder.short_seeds, key_filter=build_key_filter(keys, metrics["n"])
        )
        aggregates = {
            "n_right": "count_if(is_right)",
            "meets": "min(doc_id) < max(IF(is_right, doc_id, NULL)) AND min(before) < max(before)",
        }
        seeds = _drop_dominated_runs(
            stage(annotated.mapInArrow(generate_seeds, SHORT_SEED_SCHEMA), "seeds")
        )
        return scratch.keep(
            with_group_aggregates(seeds, ["key"], "meets", **aggregates), "members"
        )


def _drop_dominated_runs(seeds: DataFrame) -> DataFrame:
    """Drop isolated single-word runs that are redundant as sources: an earlier document has one at least as long."""
    isolated_runs = seeds.where("lone_words > 0")
    earliest_docs = aggregate(
        isolated_runs, ["key", "lone_words"], doc_id="min(doc_id)"
    )
    earliest_docs = with_columns(
        earliest_docs,
        doc_id="min(doc_id) OVER (PARTITION BY key ORDER BY lone_words DESC)",
    )
    dominant_runs = stage(
        isolated_runs.join(earliest_docs, earliest_docs.columns, "semi"), "runs"
    )
    return seeds.where("lone_words = 0").unionByName(dominant_runs).drop("lone_words")


def _encode_matched_documents(texts: DataFrame, matches: DataFrame) -> DataFrame:
    matched_ids = matches.selectExpr(
        "explode(array(doc_id, source_id)) AS doc_id"
    ).distinct()
    return stage(
        lookup_join(texts, matched_ids, ["doc_id"], "semi").mapInArrow(
            repeats.encode_words, WORDS_SCHEMA
        ),
        "words",
    )


def _align_matches(
    matches: DataFrame, words: DataFrame, finder: RepeatFinder, chain_fn: Callable
) -> DataFrame:
    """Chain the matches and align each chain, using only the slices of the two texts that it spans."""
    sorted_matches = repartition_and_sort(
        matches.drop("key"), "doc_id", "source_id", "at - source_at", "at"
    )
    chains = stage(sorted_matches.mapInArrow(chain_fn, CHAIN_SCHEMA), "chains")
    with_source = with_columns(
        skew_join(chains, words.toDF("source_id", "source_words"), ["source_id"]),
        source_words="substr(source_words, int(4 * source_start + 1), int(4 * source_size))",
    )
    span_pairs = with_columns(
        with_source.join(words, "doc_id"),
        words="substr(words, int(4 * start + 1), int(4 * size))",
    )
    return repartition_and_sort(
        span_pairs, "doc_id", "source_id", "start", "source_start"
    ).mapInArrow(finder.align, PASSAGE_SCHEMA)


def _with_missed_repeats(
    passages: DataFrame, matches: DataFrame, words: DataFrame, finder: RepeatFinder
) -> DataFrame:
    """Add the exact duplicates that chaining missed.

    All of a passage's seeds may first occur in documents that contain only part of it. Such windows are rare and are
    looked up in full. Among windows that start close together, only the first and last are kept, as they cover the rest.
    """
    keys_by_doc = aggregate(matches, ["doc_id"], matched="collect_list(key)")
    passages_by_doc = aggregate(passages, ["doc_id"], passages=_PASSAGE_LIST)
    candidates = words.join(keys_by_doc, "doc_id").join(
        passages_by_doc, "doc_id", "left"
    )
    uncovered, metrics = stage_with_metrics(
        candidates.mapInArrow(finder.unexplained_windows, SEED_SCHEMA),
        "windows",
        n="count(*)",
    )
    if not metrics["n"]:
        return passages
    occurrences = words.mapInArrow(
        partial(
            finder.windows_that_pass,
            key_filter=build_key_filter(uncovered, metrics["n"]),
        ),
        SEED_SCHEMA,
    )
    first_occurrences = aggregate(occurrences, ["key"], first=_FIRST_OCCURRENCE)
    duplicates = lookup_join(uncovered, first_occurrences, ["key"]).where(
        "first.source_id < doc_id"
    )
    endpoints_expr = (
        "array_distinct(array(min(struct(at, first)), max(struct(at, first))))"
    )
    endpoints = aggregate(
        duplicates, ["doc_id", f"at div {finder.min_words}"], ends=endpoints_expr
    )
    windows = endpoints.selectExpr("doc_id", "inline(ends)").select(
        "doc_id", "at", "first.*"
    )
    return passages.unionByName(_merge_adjacent_windows(windows, finder.min_words))


def _merge_adjacent_windows(windows: DataFrame, size: int) -> DataFrame:
    """Merge matching windows that overlap or are adjacent in both texts into a single passage."""
    over_diagonal = "OVER (PARTITION BY doc_id, source_id, at - source_at ORDER BY at)"
    flagged = with_columns(
        windows.repartition("doc_id"), is_apart=f"at > lag(at) {over_diagonal} + {size}"
    )
    return aggregate(
        with_columns(
            flagged, run=f"struct(at - source_at, count_if(is_apart) {over_diagonal})"
        ),
        ["doc_id", "source_id", "run"],
        start="min(at)",
        end=f"max(at) + {size}",
        source_start="min(source_at)",
        source_end=f"max(source_at) + {size}",
        edits="0L",
    ).drop("run")


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    window_spec = "PARTITION BY doc_id ORDER BY start, end DESC, source_id, source_start, source_end, edits"
    preceding_rows = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    with_max_end = with_columns(
        passages, reached=f"max(end) OVER ({window_spec} {preceding_rows})"
    )
    return with_max_end.where("end > nvl(reached, 0)").drop("reached")
