"""Train one network on more windows than fit in a task, with exactly the same updates as single-task training.

The windows of all epochs are ordered by sort key (``turns``) and partitioned into sequential rounds (``leg``). Each
task runs one round and passes the network state and the windows of its incomplete batch to the next.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from gaugecast.models.kernels import batches, network


def deal_windows(
    shards: Iterable[pa.RecordBatch],
    length: int,
    epochs: int,
    seed: int,
    leg_windows: int,
) -> Iterator[pa.RecordBatch]:
    """Explode each shard's ``runs`` into one row per round (``leg``), with its sort keys (``turns``) and ``windows``.

    ``first_learned`` is the offset of the shard's first window among all ``n_learned`` training windows.
    """
    for batch in shards:
        passthrough = batch.drop_columns(["runs", "first_learned"])
        for row, runs in enumerate(batches.split_lists(batch["runs"])):
            run_windows = [
                sliding_window_view(run, length) for run in runs if len(run) >= length
            ]
            windows = np.concatenate([np.empty((0, length), np.float32), *run_windows])
            for epoch in range(epochs):
                shuffle_keys = network.shuffle_keys(
                    seed, epoch, batch["first_learned"][row].as_py(), len(windows)
                )
                sort_keys = epoch + np.sort(shuffle_keys)
                round_ids, starts = np.unique(
                    sort_keys * batch["n_learned"][row].as_py() // leg_windows,
                    return_index=True,
                )
                offsets = np.append(starts, len(sort_keys))
                new_columns = {
                    "leg": round_ids.astype(np.int64),
                    "turns": pa.ListArray.from_arrays(offsets, sort_keys),
                    "windows": pa.ListArray.from_arrays(
                        offsets * length, windows[np.argsort(shuffle_keys)].ravel()
                    ),
                }
                repeated = passthrough.take(np.full(len(round_ids), row))
                yield pa.record_batch(
                    [*repeated.columns, *new_columns.values()],
                    [*passthrough.column_names, *new_columns],
                )


def train_round(
    trainer: network.NetworkTrainer,
    windows: np.ndarray,
    n_seen: int,
    epoch_size: int,
    look_back: int,
) -> tuple[int, list[np.ndarray]]:
    """Train on all complete batches. Return the number of windows used and the weights at the end of each epoch."""
    n_used, snapshots = 0, []
    while (
        batch_size := min(
            network.BATCH_SIZE, epoch_size - (n_seen + n_used) % epoch_size
        )
    ) <= len(windows) - n_used:
        values = windows[None, n_used : n_used + batch_size].copy()
        trainer.step(
            network.Batch.of_windows(values, look_back, np.ones((1, batch_size), bool))
        )
        n_used += batch_size
        if (n_seen + n_used) % epoch_size == 0:
            snapshots.append(trainer.weights[0].copy())
    return n_used, snapshots
