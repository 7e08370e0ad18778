"""Detect benchmark items in a corpus, even when their numbers, names and units have been changed."""

from functools import partial

from pyspark.sql import DataFrame

from gaugecast.frames import aggregate, with_columns
from gaugecast.llm.corpus import drop_documents, deduplicate_by_id, select_texts
from gaugecast.llm.grouping import build_key_filter
from gaugecast.llm.kernels.templates import (
    WINDOW_SCHEMA,
    document_windows,
    item_windows,
)
from gaugecast.operators.joins import lookup_join
from gaugecast.workspace import ScratchScope, stage, stage_with_metrics


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    min_item_words: int = 6,
    min_consistency: float = 0.8,
) -> DataFrame:
    """Find document spans that match the template of an item in ``benchmark`` (item_id, text).

    Texts are tokenized into words, ignoring case and punctuation. Numbers, units and capitalized names become typed
    slots, and each document's sliding windows of ``window`` words are hash-joined with those of the items. Windows that
    match an item at the same offset are merged into a span. A span qualifies if its slots are filled consistently,
    meaning that item values and document values map one-to-one. ``consistency`` is 1 if that holds for all slots, and
    decreases with each conflict. Both sides are also matched without slots, since different casing changes which words
    are detected as names. An item shorter than the window must match in full, and items with fewer than
    ``min_item_words`` words are skipped as too generic.

    Windows with more slots than literal words would match too many texts and are skipped. An item with only such
    windows is matched on its full template, with the same consistency check. Slots alone are still insufficient: the
    template needs at least half a window of literal words, or the document must have half the item's words unchanged.

    Returns ``doc_id, item_id, start, end, coverage, consistency, verbatim``. ``start`` and ``end`` are zero-based
    character offsets, ``coverage`` is the fraction of the item's windows matched, and ``verbatim`` indicates that all
    slot values equal the item's. Null or blank texts and documents without an id never match. Duplicate items count
    once. Rows are deduplicated by ``doc_id``, keeping the lexicographically greatest text. Other columns are ignored,
    and empty input yields empty output.
    """
    widths = range(min(min_item_words, window), window + 1)
    if widths.start < 1:
        raise ValueError("a window must have a word")
    with ScratchScope(docs.sparkSession) as scratch:
        items_df = benchmark.selectExpr(
            "bigint(item_id) AS id", "string(text) AS text"
        ).distinct()
        items_df, item_metrics = stage_with_metrics(
            items_df.mapInArrow(partial(item_windows, widths=widths), WINDOW_SCHEMA),
            "items",
            size="count(*)",
            literal="collect_set(IF(is_template, NULL, width))",
            template="collect_set(IF(is_template, width, NULL))",
        )
        used_widths = {
            False: sorted(item_metrics["literal"]),
            True: sorted(item_metrics["template"]),
        }

        # A bounded-size key filter discards nearly all corpus windows map-side.
        extract_windows = partial(
            document_windows,
            widths=used_widths,
            key_filter=build_key_filter(items_df, item_metrics["size"]),
        )
        texts_df = (
            deduplicate_by_id(select_texts(docs))
            .where("doc_id IS NOT NULL")
            .toDF("id", "text")
        )
        windows_df = stage(
            texts_df.mapInArrow(extract_windows, WINDOW_SCHEMA).drop("n_windows"),
            "windows",
        )
        item_exprs = ["id AS item_id", "at AS item_at", "slots AS item_slots"]
        join_keys = ["key", "is_template"]
        hits_df = lookup_join(
            windows_df,
            items_df.selectExpr(*join_keys, "n_windows", *item_exprs),
            join_keys,
        )
        n_changed = "size(filter(slots, (slot, at) -> slot != get(item_slots, at)))"
        hits_df = hits_df.where(
            f"2 * (width - size(slots)) >= {window} OR 2 * {n_changed} <= width"
        )
        return scratch.keep(
            _merge_hits_into_spans(hits_df)
            .where(f"consistency >= {min_consistency}D")
            .distinct(),
            "matches",
        )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Flag each document using `find_benchmark_matches`, and report its matched item count and best match.

    Returns ``doc_id, contaminated, n_items, item_id, coverage, verbatim``. The best match has the highest coverage;
    ties go to a verbatim match, then to the smallest id. ``item_id`` is null for clean documents and rows without an id.
    """
    best_match = "min(struct(-coverage AS lack, NOT verbatim AS is_changed, item_id))"
    matches_df = find_benchmark_matches(docs, benchmark, **options)
    match_summary_df = aggregate(
        matches_df,
        ["doc_id"],
        n_items="count(DISTINCT struct(item_id))",
        best=best_match,
    )
    doc_ids_df = deduplicate_by_id(
        docs.selectExpr("bigint(doc_id) AS doc_id", "'' AS text")
    )
    return doc_ids_df.join(match_summary_df, "doc_id", "left").selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "nvl(n_items, 0) AS n_items",
        "best.item_id AS item_id",
        "nvl(-best.lack, 0) AS coverage",
        "best.is_changed IS FALSE AS verbatim",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents matched by `find_benchmark_matches`, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return drop_documents(
        docs,
        find_benchmark_matches(docs, benchmark, **options).select("doc_id").distinct(),
    )


def _merge_hits_into_spans(hits_df: DataFrame) -> DataFrame:
    """Merge window hits into scored spans. A span has no more windows than its item, which bounds ``collect_list``."""
    spans_df = aggregate(
        hits_df,
        ["id AS doc_id", "item_id", "is_template", "n_windows", "at - item_at"],
        start="min(start)",
        end="max(end)",
        n_met="count(*)",
        fillings="array_distinct(flatten(collect_list(arrays_zip(item_slots, slots))))",
    )
    n_distinct_values = "least(size(array_distinct(fillings.item_slots)), size(array_distinct(fillings.slots)))"
    scored_df = with_columns(
        spans_df,
        coverage="least(n_met / n_windows, 1D)",
        consistency=f"nvl(try_divide({n_distinct_values}, size(fillings)), 1D)",
        verbatim="fillings.item_slots = fillings.slots",
    )
    return scored_df.select(
        "doc_id", "item_id", "start", "end", "coverage", "consistency", "verbatim"
    )
