"""Mix sources to target weights using full epochs plus a weighted sample (Efraimidis and Spirakis, 2006)."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from gaugecast.frames import aggregate, with_columns
from gaugecast.llm.corpus import deduplicate_by_id, repeat_documents, select_texts
from gaugecast.llm.grouping import with_exclusive_prefix_sum
from gaugecast.llm.kernels.arrays import Batches, is_run_start
from gaugecast.llm.kernels.text import split_batches, is_space, split_words
from gaugecast.operators.joins import Lookup, lookup_join
from gaugecast.workspace import ScratchScope, stage, stage_with_metrics

Weights = Sequence[float] | Mapping[str | None, float]

MIN_QUALITY = 1e-6


def mix_documents(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Repeat each document as many times as `plan_mix` specifies. Copies keep their id and all other columns."""
    docs = deduplicate_by_id(docs)
    return repeat_documents(docs, plan_mix(measure_documents(docs), weights, **options))


def measure_documents(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id, source``, its ``size`` in words and a heuristic ``quality`` weight from 0 to 1.

    The weight is the fraction of letters in the words times the fraction of words that do not repeat the previous word.
    Null or blank text has size and weight 0. Rows are deduplicated by id, keeping the greatest text.
    """
    texts = deduplicate_by_id(select_texts(docs, "string(source) AS source"))
    return texts.mapInArrow(
        _measure_batches, "doc_id long, source string, size long, quality double"
    )


def plan_mix(
    doc_stats: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document in ``doc_stats`` (doc_id, source, size, quality; unique ids).

    The budget is ``budget_share`` of the total size, allocated to sources by ``weights``: either a mapping, in which
    missing sources have weight 0, or a sequence cycled over the sources in code point order, nulls last. Each target is
    capped at ``max_epochs`` times the source's size, and the excess is redistributed by weight. Each source contributes
    as many full epochs as fit its target, and the remainder is sampled without replacement, weighted by ``quality``.
    The result is within half a document of the target, and sampling is deterministic given the ids and ``seed``.

    Returns ``doc_id, size, source_size, target, taken, copies, source`` for every row; empty input yields an empty
    result. A null size counts as 0, and a null or non-positive quality as `MIN_QUALITY`. Rows with a null id cannot be
    sampled: they are excluded from all totals and included exactly once.
    """
    uniform = f"(shiftrightunsigned(xxhash64({seed}L, bigint(doc_id)), 12) + 0.5D) / {1 << 52}L"
    keyed = doc_stats.selectExpr(
        "bigint(doc_id) AS doc_id",
        "string(source) AS source",
        "nvl(bigint(size), 0) AS size",
        f"-ln({uniform}) / greatest(nanvl(double(quality), 0D), {MIN_QUALITY}D) AS draw",
    )
    with ScratchScope(doc_stats.sparkSession) as scratch:
        keyed = stage(keyed, "draws")
        targets = _source_targets(keyed, weights, budget_share, max_epochs)
        planned = Lookup(targets, ["source"]).join(keyed)
        sampled = _sample_remainder(
            planned.where("doc_id IS NOT NULL AND size > 0").select(
                *keyed.columns, "room"
            )
        )
        flagged = lookup_join(
            planned, sampled.selectExpr("doc_id", "1 AS extra"), ["doc_id"], "left"
        )
        copy_counts = with_columns(
            flagged, copies="IF(doc_id IS NULL, 1, epochs + nvl(extra, 0))"
        )
        columns = [
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
            "source",
        ]
        return scratch.keep(copy_counts.selectExpr(*columns), "mix")


def _source_targets(
    keyed: DataFrame, weights: Weights, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size, target, number of full ``epochs`` and remaining budget (``room``)."""
    sources = stage(
        aggregate(keyed, ["source"], source_size="sum(IF(doc_id IS NULL, 0, size))"),
        "sources",
    )
    ranked = with_exclusive_prefix_sum(sources, [], ["source IS NULL", "source"], "1")
    weighted = with_columns(
        ranked.withColumn("weight", _source_weight(weights)),
        cap=f"{max_epochs} * source_size",
    )
    weighted, totals = stage_with_metrics(
        weighted, "sources", size="nvl(sum(source_size), 0)"
    )
    level = _water_filling_level(weighted, budget_share * totals["size"])
    targets = weighted.selectExpr(
        "source", "source_size", f"least(double(cap), weight * {level!r}D) AS target"
    )
    with_epochs = with_columns(
        targets, epochs="int(nvl(floor(try_divide(target, source_size)), 0))"
    )
    return with_columns(with_epochs, room="target - epochs * source_size")


def _source_weight(weights: Weights) -> Column:
    values = list(
        map(float, weights.values() if isinstance(weights, Mapping) else weights)
    )
    if not values or min(values) < 0:
        raise ValueError("give at least one source weight, and no negative ones")
    if not isinstance(weights, Mapping):
        return lit(values)[expr(f"int(before % {len(values)})")]
    cases = (
        when(col("source").eqNullSafe(name), value)
        for name, value in zip(weights, values, strict=True)
    )
    return coalesce(*cases, lit(0.0))


def _water_filling_level(sources: DataFrame, budget: float) -> float:
    """Find the target per unit weight at which the capped targets sum to the budget, or every source is capped."""
    level = 0.0
    while True:
        is_capped = f"cap <= weight * {level!r}D"
        used, weight = sources.selectExpr(
            f"sum(IF({is_capped}, cap, 0))", f"sum(IF({is_capped}, 0, weight))"
        ).first()
        if not weight or (budget - used) / weight <= level:
            return level
        level = (budget - used) / weight


def _sample_remainder(candidates: DataFrame) -> DataFrame:
    """Select documents in ``draw`` order to fill each source's remaining budget (``room``).

    The first pass stops before the document that would exceed the budget. That document may be very long, so a second
    pass fills the remaining gap, stopping as close to the target as possible.
    """

    def take_within_budget(df: DataFrame, required: str) -> DataFrame:
        cumulative = with_exclusive_prefix_sum(
            df.where(f"{required} <= room"), ["source"], ["draw", "doc_id"], "size"
        )
        return cumulative.where(f"before + {required} <= room").select(
            "doc_id", "source", "size"
        )

    first_pass = stage(take_within_budget(candidates, "size"), "drawn")
    used_budget = aggregate(first_pass, ["source"], used="sum(size)")
    remaining = lookup_join(
        candidates.join(first_pass, "doc_id", "anti"), used_budget, ["source"], "left"
    )
    return first_pass.union(
        take_within_budget(
            with_columns(remaining, room="room - nvl(used, 0)"), "size / 2"
        )
    )


def _measure_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = split_words(batch["text"])
        data = words.text.values
        sizes = words.starts.sizes
        is_symbol = ((data | 32) - ord("a") >= 26) & (data < 128) & ~is_space(data)
        n_bytes = words.starts.holding(words.ends.values - words.starts.values).reduce()
        letter_ratio = 1 - words.text.where(is_symbol).sizes / np.maximum(n_bytes, 1)
        n_word_runs = words.starts.holding(
            is_run_start(words.hashes().values, words.starts.owners)
        ).reduce()
        quality = letter_ratio * n_word_runs / np.maximum(sizes, 1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "source": batch["source"],
                "size": sizes,
                "quality": quality,
            }
        )
