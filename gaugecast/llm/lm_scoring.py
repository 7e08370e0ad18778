"""Score documents by the cross-entropy difference of two n-gram models (Moore and Lewis, 2010)."""

from functools import partial

from pyspark import TaskContext
from pyspark.sql import DataFrame

from gaugecast.frames import aggregate, with_columns
from gaugecast.llm.corpus import select_texts
from gaugecast.llm.kernels import ngram_counts, parcels
from gaugecast.llm.kernels.arrays import Batches
from gaugecast.llm.kernels.ngram_counts import FIRST_WORD, NgramModels, Vocabulary
from gaugecast.session import shuffle_partitions
from gaugecast.workspace import ScratchScope, stage

KEYS_PER_BUCKET = 1_000_000

# Buckets are hash-partitioned across tasks, so the load is balanced only with several buckets per task.
_MIN_BUCKETS_PER_TASK = 4


def cross_entropy_difference(
    docs: DataFrame,
    in_target: str,
    order: int = 2,
    min_count: int = 2,
    prior_weight: float = 500.0,
) -> DataFrame:
    """Score each document's similarity to the target set (the SQL predicate ``in_target``) relative to the corpus.

    The target model counts every n-gram in the target set, and the background model every n-gram in the corpus. Both
    use the same ``order``, the same smoothing toward the next lower order with ``prior_weight``, and the same
    vocabulary: words that occur at least ``min_count`` times in the target set. All other words map to one unknown
    token. The vocabulary and counts are unbounded and stay distributed across the cluster. Words are split on
    whitespace, with only A to Z lowercased. A document's own n-grams are excluded from the counts when it is scored.

    Returns ``doc_id, in_target, n_tokens, n_unknown, target_loss, background_loss, score``. Losses are in bits per
    token; the score is their difference, and lower means closer to the target. An end token is appended to each text,
    and is the only token of a null or blank one. Every row is a separate document, including duplicates and null ids.
    A null predicate counts as false, and an empty target set makes every word unknown. Other columns are ignored, and
    empty input yields an empty result.
    """
    if min(order, min_count) < 1 or prior_weight <= 0:
        raise ValueError("order, min_count and prior_weight must be positive")
    with ScratchScope(docs.sparkSession) as scratch:
        blocks, n_symbols, base = _tokenize_blocks(
            select_texts(docs, f"({in_target}) IS TRUE AS in_target"), min_count
        )
        models = NgramModels(
            order,
            prior_weight,
            n_symbols,
            base,
            _n_buckets(blocks, f"{order} * n_tokens"),
        )
        losses = _apply_responses(
            blocks,
            _lookup_responses(blocks, models, ngram_counts.COUNT_RESPONSE_SCHEMA),
            models,
            ngram_counts.LOSS_SCHEMA,
        )
        return scratch.keep(
            with_columns(losses, score="target_loss - background_loss"), "losses"
        )


def _tokenize_blocks(texts: DataFrame, min_count: int) -> tuple[DataFrame, int, int]:
    """Return tokenized document blocks, the number of distinct tokens, and an odd base greater than every token id."""

    def pack_partition(batches: Batches) -> Batches:
        return ngram_counts.pack_word_blocks(
            batches, first_block=TaskContext.get().partitionId() << 32
        )

    with ScratchScope(texts.sparkSession) as scratch:
        blocks = stage(
            texts.mapInArrow(pack_partition, ngram_counts.WORD_BLOCKS), "blocks"
        )
        vocabulary = Vocabulary(min_count, _n_buckets(blocks, "n_words"))
        responses = stage(
            _lookup_responses(blocks, vocabulary, ngram_counts.TOKEN_RESPONSE_SCHEMA),
            "tokens",
        )
        buckets = aggregate(responses, ["bucket"], n_known="max(n_known)")
        n_known, max_bucket_size = buckets.selectExpr(
            "nvl(sum(n_known), 0)", "nvl(max(n_known), 0)"
        ).first()
        tokens = scratch.keep(
            _apply_responses(blocks, responses, vocabulary, ngram_counts.TOKEN_BLOCKS),
            "blocks",
        )
    return (
        tokens,
        FIRST_WORD - 1 + n_known,
        FIRST_WORD + max_bucket_size * vocabulary.n_buckets | 1,
    )


def _n_buckets(blocks: DataFrame, n_keys_sql: str) -> int:
    (total_keys,) = blocks.selectExpr(f"nvl(sum({n_keys_sql}), 0)").first()
    return max(
        _MIN_BUCKETS_PER_TASK * shuffle_partitions(blocks.sparkSession),
        total_keys // KEYS_PER_BUCKET,
    )


def _lookup_responses(
    blocks: DataFrame, handler: Vocabulary | NgramModels, schema: str
) -> DataFrame:
    requests = blocks.mapInArrow(handler.ask, parcels.REQUEST_SCHEMA).repartition(
        "bucket"
    )
    two_pass = with_columns(
        requests, is_answered="explode(array(false, true))"
    ).sortWithinPartitions("bucket", "is_answered")
    return two_pass.mapInArrow(partial(parcels.answer, reply=handler.reply), schema)


def _apply_responses(
    blocks: DataFrame,
    responses: DataFrame,
    handler: Vocabulary | NgramModels,
    schema: str,
) -> DataFrame:
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, block_responses: handler.conclude(block, block_responses), schema
    )
