import tracemalloc

import numpy as np

from gaugecast.models.kernels import network


def test_gradient_reuses_forward_pass_buffers():
    n_networks, units = 8, 150
    values = np.random.default_rng(0).random(
        (n_networks, network.BATCH_SIZE, 11), np.float32
    )
    batch = network.Batch.of_windows(values, 10, np.ones(values.shape[:2], bool))
    weights = np.tile(network.initial_weights(units, 10, 1, seed=0), (n_networks, 1))
    tracemalloc.start()
    try:
        network.gradient(weights, batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    gate_bytes = n_networks * units * network.BATCH_SIZE * values.itemsize
    assert peak_bytes < 9 * gate_bytes
