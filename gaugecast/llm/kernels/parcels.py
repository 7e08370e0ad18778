"""Exact corpus-wide key counts, exchanged between blocks and hash buckets as varint-encoded messages.

Each block sends each bucket one request with its distinct keys and their target and background counts. The bucket
aggregates the counts and responds to each request with per-key results, in the same key order.
"""

from collections.abc import Callable, Iterator, Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa

from gaugecast.llm.kernels.arrays import (
    Batches,
    Ragged,
    encode_varints,
    run_slices,
    is_run_start,
    to_numpy,
    decode_varints,
)
from gaugecast.llm.kernels.hashing import mix64
from gaugecast.llm.kernels.text import split_batches

COUNT_COLUMNS = ("target", "background")
REQUEST_SCHEMA = (
    "block long, bucket long, keys binary, target binary, background binary"
)

# Maps a bucket ID and its totals (one row per entry in `COUNT_COLUMNS`) to the response columns. Each column is either
# an array with one value per key or a scalar for the whole bucket.
ReplyFn = Callable[[int, np.ndarray], Mapping[str, np.ndarray]]

_KEY_BATCH_BYTES = 1 << 20


def partition_keys(keys: np.ndarray, n_buckets: int) -> tuple[Ragged, np.ndarray]:
    """Hash-partition ascending non-negative keys. Return one row per non-empty bucket and each key's new index."""
    buckets, order = np.divmod(
        np.sort(_bucket_ids(keys, n_buckets) << 32 | np.arange(len(keys))), 1 << 32
    )
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(keys))
    return (
        Ragged(
            keys[order], np.append(np.flatnonzero(is_run_start(buckets)), len(keys))
        ),
        inverse_order,
    )


def pack_requests(
    block_id: int,
    keys: Ragged,
    key_indices: np.ndarray,
    in_target: np.ndarray,
    n_buckets: int,
) -> pa.RecordBatch:
    """Build a block's requests. The last axis of ``key_indices`` maps each token to its index in ``keys``."""
    deltas = np.diff(keys.values, prepend=0)
    deltas[keys.bounds[:-1]] = first_keys = keys.values[keys.bounds[:-1]]
    counts = (
        np.bincount(indices.ravel(), minlength=len(deltas))
        for indices in (key_indices[..., in_target], key_indices)
    )
    header = {
        "block": np.full(len(keys), block_id),
        "bucket": _bucket_ids(first_keys, n_buckets),
    }
    payload = zip(("keys", *COUNT_COLUMNS), (deltas, *counts), strict=True)
    return pa.record_batch(
        header
        | {name: encode_varints(keys.holding(values)) for name, values in payload}
    )


def answer(batches: Batches, reply: ReplyFn) -> Iterator[pa.RecordBatch]:
    """Aggregate each bucket's counts and yield the responses to its requests.

    Requests must be sorted by bucket and appear twice: first for aggregation, then with ``is_answered`` set. This lets
    a task hold only one bucket's totals in memory, regardless of how many blocks send the same key.
    """
    chunks = (
        batch[run]
        for batch in split_batches(batches, "keys", _KEY_BATCH_BYTES)
        for run in run_slices(to_numpy(batch["bucket"]), to_numpy(batch["is_answered"]))
    )
    passes = groupby(
        chunks,
        lambda chunk: (chunk["bucket"][0].as_py(), chunk["is_answered"][0].as_py()),
    )
    for (bucket, _), count_pass in passes:
        distinct_keys, totals = _sum_counts_by_key(count_pass)
        columns, (_, response_pass) = reply(bucket, totals), next(passes)
        for requests in response_pass:
            keys = _decode_keys(requests)
            key_indices = np.searchsorted(distinct_keys, keys.values)
            responses = {
                name: (
                    encode_varints(keys.holding(column[key_indices]))
                    if np.ndim(column)
                    else np.full(len(keys), column)
                )
                for name, column in columns.items()
            }
            yield pa.record_batch(
                {"block": requests["block"], "bucket": requests["bucket"]} | responses
            )


def unpack_responses(responses: pa.Table, *columns: str) -> np.ndarray:
    """Decode one block's responses into an array with one row per column, in `partition_keys` order."""
    return _decode_columns(responses.sort_by("bucket"), columns)


def _bucket_ids(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return mix64(keys) % n_buckets


def _sum_counts_by_key(chunks: Batches) -> tuple[np.ndarray, np.ndarray]:
    distinct_keys = np.empty(0, np.int64)
    totals = np.empty((len(COUNT_COLUMNS), 0), np.int64)
    for requests in chunks:
        keys = np.append(distinct_keys, _decode_keys(requests).values)
        counts = np.hstack([totals, _decode_columns(requests, COUNT_COLUMNS)])
        order = np.argsort(keys)
        group_starts = np.flatnonzero(is_run_start(keys[order]))
        distinct_keys = keys[order[group_starts]]
        totals = np.add.reduceat(counts.take(order, axis=1), group_starts, axis=1)
    return distinct_keys, totals


def _decode_columns(
    messages: pa.Table | pa.RecordBatch, columns: tuple[str, ...]
) -> np.ndarray:
    return np.stack([decode_varints(messages[name]).values for name in columns])


def _decode_keys(requests: pa.RecordBatch) -> Ragged:
    deltas = decode_varints(requests["keys"])
    prefix_sums = np.cumsum(deltas.values)
    return deltas.holding(
        prefix_sums - deltas.spread((prefix_sums - deltas.values)[deltas.bounds[:-1]])
    )
