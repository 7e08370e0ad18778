"""Find seeds that occur with more than one distinct preceding word, using buckets of packed integers.

Nearly every word in a corpus starts a distinct seed, and one row per seed would cost far more than its 12-byte payload.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from gaugecast.llm.kernels.arrays import (
    Batches,
    Ragged,
    run_slices,
    is_run_start,
    to_numpy,
    rebatch_by_key,
)

SEED_BUCKET_SCHEMA = "bucket long, keys binary, befores binary"

# Number of seeds a task sorts at a time, on both the map and reduce sides of the shuffle.
SEED_BATCH_SIZE = 1 << 20


def pack_seeds(batches: Batches, n_buckets: int) -> Iterator[pa.RecordBatch]:
    """Pack ``key`` and ``before`` rows into binary arrays, bucketed by key range."""
    for seeds in _coalesce_batches(batches):
        keys, prev_words = _sort_and_deduplicate(
            to_numpy(seeds["key"]), to_numpy(seeds["before"])
        )
        buckets = (keys >> 32) * n_buckets >> 32
        bucketed_keys = Ragged(
            keys, np.append(np.flatnonzero(is_run_start(buckets)), len(keys))
        )
        packed = {
            "keys": bucketed_keys.to_binary(),
            "befores": bucketed_keys.holding(prev_words).to_binary(),
        }
        yield pa.record_batch({"bucket": buckets[bucketed_keys.bounds[:-1]]} | packed)


def branching_keys(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield each ``key`` with more than one distinct preceding word. Expects packed seeds sorted by bucket."""
    for table in rebatch_by_key(batches, "bucket"):
        for bucket_rows in (
            table[run] for run in run_slices(to_numpy(table["bucket"]))
        ):
            keys = Ragged.from_binary(bucket_rows["keys"], np.int64).values
            keys, _ = _sort_and_deduplicate(
                keys, Ragged.from_binary(bucket_rows["befores"], np.int32).values
            )
            yield pa.record_batch({"key": np.unique(keys[~is_run_start(keys)])})


def _sort_and_deduplicate(
    keys: np.ndarray, prev_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the (key, preceding word) pairs by key and drop consecutive duplicates."""
    order = np.argsort(keys)
    keys, prev_words = keys[order], prev_words[order]
    keep_mask = is_run_start(keys, prev_words)
    return keys[keep_mask], prev_words[keep_mask]


def _coalesce_batches(batches: Batches) -> Iterator[pa.Table]:
    buffered, n_rows = [], 0
    for batch in filter(len, batches):
        buffered.append(batch.select(["key", "before"]))
        if (n_rows := n_rows + len(batch)) >= SEED_BATCH_SIZE:
            yield pa.Table.from_batches(buffered)
            buffered, n_rows = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)
