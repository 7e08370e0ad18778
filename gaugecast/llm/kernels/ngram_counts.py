"""Kernels that look up token ids, then n-gram counts, for each block of documents via `parcels`."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa

from gaugecast.llm.kernels import parcels
from gaugecast.llm.kernels.arrays import (
    Batches,
    Ragged,
    encode_varints,
    to_numpy,
    decode_varints,
)
from gaugecast.llm.kernels.text import split_batches, split_words

# Token ids start at 1 so that n-grams of different orders do not collide when encoded as integers.
BOUNDARY, UNKNOWN, FIRST_WORD = 1, 2, 3

_BLOCK_SCHEMA = (
    "block long, doc_ids array<long>, in_target array<boolean>, texts array<binary>"
)
WORD_BLOCKS = f"{_BLOCK_SCHEMA}, words binary, n_words long"
TOKEN_BLOCKS = f"{_BLOCK_SCHEMA}, n_tokens long"
TOKEN_RESPONSE_SCHEMA = "block long, bucket long, token binary, n_known long"
COUNT_RESPONSE_SCHEMA = "block long, bucket long, target binary, background binary"
LOSS_SCHEMA = "doc_id long, in_target boolean, n_tokens long, n_unknown long, target_loss double, background_loss double"

_BLOCK_BYTES = 3 << 20
_KEY_MASK = (1 << 63) - 1


def pack_word_blocks(batches: Batches, first_block: int) -> Iterator[pa.RecordBatch]:
    """Pack documents into dictionary-encoded blocks. Texts index into the ``words`` hashes, most frequent first."""
    for block_id, batch in zip(
        count(first_block), split_batches(batches, limit=_BLOCK_BYTES)
    ):
        hashes = split_words(batch["text"]).hashes()
        words, inverse, counts = np.unique(
            hashes.values & _KEY_MASK, return_inverse=True, return_counts=True
        )
        frequency_order = np.argsort(-counts)
        texts = encode_varints(hashes.holding(np.argsort(frequency_order)[inverse]))
        columns = {
            "doc_ids": batch["doc_id"],
            "in_target": batch["in_target"],
            "texts": texts,
        }
        list_columns = {
            name: _singleton_list_array(column) for name, column in columns.items()
        }
        word_columns = {
            "words": [words[frequency_order].tobytes()],
            "n_words": [len(words)],
        }
        yield pa.record_batch({"block": [block_id]} | list_columns | word_columns)


@dataclass(frozen=True)
class Vocabulary:
    """A distributed vocabulary of the words that occur at least ``min_count`` times in the target.

    Each bucket assigns its own token ids, so the full vocabulary is never collected in one place.
    """

    min_count: int
    n_buckets: int

    def ask(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in _iter_rows(batches):
            yield _build_block_requests(block, *self._index(block), self.n_buckets)

    def reply(self, bucket: int, totals: np.ndarray) -> dict:
        """Assign token ids by descending frequency, interleaved across buckets, so frequent words get short varints."""
        target_counts, _ = totals
        ranks = np.argsort(np.argsort(-target_counts, kind="stable"))
        is_known = target_counts >= self.min_count
        tokens = np.where(
            is_known, FIRST_WORD + ranks * self.n_buckets + bucket, UNKNOWN
        )
        return {"token": tokens, "n_known": is_known.sum()}

    def conclude(self, blocks: pa.Table, responses: pa.Table) -> pa.Table:
        """Replace one block's words with token ids and append `BOUNDARY` to each document."""
        (block,) = blocks.to_struct_array()
        texts, _, key_idx = self._index(block)
        (tokens,) = parcels.unpack_responses(responses, "token")
        tokenized = Ragged.of_sizes(
            np.insert(tokens[key_idx], texts.bounds[1:], BOUNDARY), texts.sizes + 1
        )
        columns = {name: blocks[name] for name in ("block", "doc_ids", "in_target")}
        return pa.table(
            columns
            | {
                "texts": _singleton_list_array(encode_varints(tokenized)),
                "n_tokens": [len(tokenized.values)],
            }
        )

    def _index(self, block: pa.StructScalar) -> tuple[Ragged, Ragged, np.ndarray]:
        texts = decode_varints(block["texts"].values)
        sorted_hashes, ranks = np.unique(
            np.frombuffer(block["words"].as_py(), np.int64), return_inverse=True
        )
        words, new_positions = parcels.partition_keys(sorted_hashes, self.n_buckets)
        return texts, words, new_positions[ranks][texts.values]


@dataclass(frozen=True)
class NgramModels:
    """The target and background n-gram models. They share ``n_symbols`` distinct tokens, all below the odd ``base``.

    An n-gram's key encodes its tokens as digits in ``base``. If that overflows 63 bits, the low bits serve as a hash.
    """

    order: int
    prior_weight: float
    n_symbols: int
    base: int
    n_buckets: int

    def ask(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in _iter_rows(batches):
            yield _build_block_requests(block, *self._index(block), self.n_buckets)

    def reply(self, _: int, totals: np.ndarray) -> dict:
        return dict(zip(parcels.COUNT_COLUMNS, totals, strict=True))

    def conclude(self, blocks: pa.Table, responses: pa.Table) -> pa.Table:
        """Compute the mean log loss in bits for each document in a block. Arrays have a target and a background row."""
        (block,) = blocks.to_struct_array()
        tokens, _, key_idx = self._index(block)
        totals = parcels.unpack_responses(responses, *parcels.COUNT_COLUMNS)
        in_training = np.stack(
            [
                tokens.spread(to_numpy(block["in_target"].values)),
                np.ones(len(tokens.values), bool),
            ]
        )

        def get_leave_one_out_counts(order: int) -> np.ndarray:
            return totals.take(
                key_idx[order], axis=1
            ) - in_training * _counts_within_row(tokens.holding(key_idx[order]))

        counts = get_leave_one_out_counts(1)
        probs = (counts + 1) / (get_leave_one_out_counts(0) + self.n_symbols)
        for order in range(2, self.order + 1):
            context_counts = counts.take(_previous_positions(tokens), axis=1)
            counts = get_leave_one_out_counts(order)
            smoothed = (counts + self.prior_weight * probs) / (
                context_counts + self.prior_weight
            )
            probs = np.where(tokens.positions >= order - 2, smoothed, probs)
        means = (tokens.holding(-np.log2(row)).reduce() / tokens.sizes for row in probs)
        stats = {
            "n_tokens": tokens.sizes,
            "n_unknown": tokens.where(tokens.values == UNKNOWN).sizes,
        }
        losses = {
            f"{model}_loss": mean
            for model, mean in zip(parcels.COUNT_COLUMNS, means, strict=True)
        }
        return pa.table(
            {"doc_id": block["doc_ids"].values, "in_target": block["in_target"].values}
            | stats
            | losses
        )

    def _index(self, block: pa.StructScalar) -> tuple[Ragged, Ragged, np.ndarray]:
        """Return the tokens, the distinct n-gram keys by bucket, and the key index of the n-gram ending at each token.

        The key indices have one row per order, starting at 0.
        """
        tokens = decode_varints(block["texts"].values)
        ngrams = [tokens.values]
        previous = _previous_positions(tokens)
        while len(ngrams) < self.order:
            ngrams.append(ngrams[-1][previous] * self.base + tokens.values & _KEY_MASK)
        distinct, inverse = np.unique(np.append(0, ngrams), return_inverse=True)
        keys, new_positions = parcels.partition_keys(distinct, self.n_buckets)
        return (
            tokens,
            keys,
            new_positions[
                np.pad(inverse[1:].reshape(self.order, -1), ((1, 0), (0, 0)))
            ],
        )


def _iter_rows(batches: Batches) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _singleton_list_array(items: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(items)], items)


def _build_block_requests(
    block: pa.StructScalar,
    texts: Ragged,
    keys: Ragged,
    key_idx: np.ndarray,
    n_buckets: int,
) -> pa.RecordBatch:
    in_target = texts.spread(to_numpy(block["in_target"].values))
    return parcels.pack_requests(
        block["block"].as_py(), keys, key_idx, in_target, n_buckets
    )


def _previous_positions(tokens: Ragged) -> np.ndarray:
    """Return the index of each token's predecessor. A document's first token wraps around to its trailing boundary."""
    previous = np.arange(-1, len(tokens.values) - 1)
    previous[tokens.bounds[:-1]] = tokens.bounds[1:] - 1
    return previous


def _counts_within_row(rows: Ragged) -> np.ndarray:
    """Count the occurrences of each value within its row. Values must be below 2^32."""
    if not np.ptp(rows.values):
        return rows.spread(rows.sizes)
    _, inverse, counts = np.unique(
        rows.owners << 32 | rows.values, return_inverse=True, return_counts=True
    )
    return counts[inverse]
