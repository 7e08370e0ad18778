"""One LSTM layer that reads a whole window as a single time step, followed by a linear output layer.

With a zero initial state the forget gate and recurrent weights have no effect, so they are omitted. The weights are a
flat vector: the input, cell and output gates, each with a row of input weights and a bias per unit, then a row of dense
weights per output, then the output biases.

Functions are vectorized over independent networks along the first axis, purely to amortize call overhead.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

BATCH_SIZE = 32

# Default learning rate for each optimizer, listed in tie-breaking order.
LEARNING_RATES = {
    "SGD": 0.01,
    "RMSprop": 0.001,
    "Adagrad": 0.001,
    "Adadelta": 0.001,
    "Adam": 0.001,
    "Adamax": 0.001,
    "Nadam": 0.001,
}

# BLAS routines round partial blocks differently. In full blocks of this size, identical windows give identical outputs.
PREDICTION_BLOCK = 48

_EPSILON = 1e-7


class Batch(NamedTuple):
    """Inputs ``x`` (with a trailing 1 for the biases), targets ``y`` and a ``used`` mask, per network and slot."""

    x: np.ndarray
    y: np.ndarray
    used: np.ndarray

    @classmethod
    def of_windows(cls, values: np.ndarray, look_back: int, used: np.ndarray) -> Self:
        """Split windows into inputs and targets. Modifies ``values`` in place."""
        targets = values[..., look_back:].copy()
        values[..., look_back] = 1
        return cls(values[..., : look_back + 1], targets, used)


class Windows:
    """Sliding windows over each network's contiguous runs of values, padded to ``slots`` windows per network."""

    def __init__(
        self,
        runs_by_network: Sequence[Sequence[np.ndarray]],
        slots: int,
        look_back: int,
        horizon: int,
    ):
        runs = [run for network_runs in runs_by_network for run in network_runs]
        length = look_back + horizon
        sizes = np.array([len(run) for run in runs], int)
        is_valid_start = np.arange(sizes.sum()) + length <= np.repeat(
            sizes.cumsum(), sizes
        )
        self.look_back, self.horizon = look_back, horizon
        self.counts = np.array(
            [count_windows(network_runs, length) for network_runs in runs_by_network]
        )
        # Unused slots point to the last window, which is all zeros.
        self._table = sliding_window_view(
            np.concatenate([*runs, np.zeros(length, np.float32)]), length
        )
        self._starts = np.full((len(runs_by_network), slots), -1)
        self._starts[np.arange(slots) < self.counts[:, None]] = np.flatnonzero(
            is_valid_start
        )

    def batches(
        self, batch_size: int, shuffle: tuple[int, int] | None = None
    ) -> Iterator[Batch]:
        """Yield batches in order, or shuffled by (seed, epoch). Trailing networks with no windows left are omitted."""
        starts = self._starts
        if shuffle:
            starts = np.take_along_axis(
                starts,
                np.argsort(shuffle_keys(*shuffle, 0, starts.shape[1]) + (starts < 0)),
                axis=1,
            )
        for offset in range(0, self.counts.max(), batch_size):
            batch_starts = starts[
                : np.flatnonzero(self.counts > offset)[-1] + 1,
                offset : offset + batch_size,
            ]
            yield Batch.of_windows(
                self._table[batch_starts], self.look_back, batch_starts >= 0
            )


class NetworkTrainer:
    """Trains independent networks together. ``states`` holds everything needed to resume in another task.

    Each state consists of the weights, the optimizer's two moment estimates per weight, and its step count.
    """

    def __init__(self, states: np.ndarray, optimizer: str, rate: float | None):
        parts = np.split(states, states.shape[1] // 3 * np.arange(1, 4), axis=1)
        self.weights, self._first, self._second, self._steps = (
            part.copy() for part in parts
        )
        self._optimizer = optimizer
        self._rate = rate or LEARNING_RATES[optimizer]

    @property
    def states(self) -> np.ndarray:
        return np.hstack([self.weights, self._first, self._second, self._steps])

    def run_epoch(self, windows: Windows, seed: int, epoch: int) -> None:
        """Train for one epoch. Networks must be sorted by descending batch count."""
        for batch in windows.batches(BATCH_SIZE, (seed, epoch)):
            self.step(batch)

    def step(self, batch: Batch) -> None:
        active = slice(len(batch.x))
        grad = gradient(self.weights, batch)
        self._steps[active] += 1
        update = optimizer_update(
            self._optimizer,
            grad,
            self._first[active],
            self._second[active],
            self._steps[active],
        )
        self.weights[active] -= self._rate * update


def initial_state(weights: np.ndarray) -> np.ndarray:
    """Return the training state of one network before its first optimizer step."""
    return np.pad(weights, (0, 2 * len(weights) + 1))


def shuffle_keys(seed: int, epoch: int, offset: int, count: int) -> np.ndarray:
    """Return random sort keys for ``count`` windows from ``offset``. An epoch visits windows in ascending key order."""
    return np.random.Generator(np.random.PCG64([seed, epoch]).advance(offset)).random(
        count
    )


def count_windows(runs: Sequence[np.ndarray], length: int) -> int:
    return sum(max(len(run) - length + 1, 0) for run in runs)


def initial_weights(units: int, look_back: int, horizon: int, seed: int) -> np.ndarray:
    """Initialize one network following Glorot and Bengio (2010), with the fan-out of all four gates and zero biases."""
    rng = np.random.default_rng([seed, units])
    gates = rng.uniform(-1, 1, (3 * units, look_back + 1)) * np.sqrt(
        6 / (look_back + 4 * units)
    )
    gates[:, -1] = 0
    dense = rng.uniform(-1, 1, horizon * units) * np.sqrt(6 / (units + horizon))
    return np.concatenate([gates.ravel(), dense, np.zeros(horizon)], dtype=np.float32)


def predict(weights: np.ndarray, windows: Windows) -> list[np.ndarray]:
    """Return each network's predictions, with one row per window."""
    outputs = np.zeros(
        (len(weights), windows.counts.max() + PREDICTION_BLOCK, windows.horizon)
    )
    for batch_index, batch in enumerate(windows.batches(PREDICTION_BLOCK)):
        offset, (n_networks, n_slots) = batch_index * PREDICTION_BLOCK, batch.used.shape
        outputs[:n_networks, offset : offset + n_slots] = _forward(
            _unpack_layers(weights, batch), batch.x
        )[0].mT
    return [
        padded[:count] for padded, count in zip(outputs, windows.counts, strict=True)
    ]


def total_loss(weights: np.ndarray, windows: Windows) -> np.ndarray:
    """Return each network's squared error, averaged over the outputs and summed over the windows."""
    totals = np.zeros(len(weights))
    for batch in windows.batches(PREDICTION_BLOCK):
        errors = _forward(_unpack_layers(weights, batch), batch.x)[0].mT - batch.y
        totals[: len(errors)] += (
            np.square(errors, dtype=float).sum(axis=2) * batch.used
        ).sum(axis=1)
    return totals / windows.horizon


def gradient(weights: np.ndarray, batch: Batch) -> np.ndarray:
    """Return the gradient of the mean squared error with respect to the weights for each network in the batch."""
    _, dense, _ = layers = _unpack_layers(weights, batch)
    output, input_gate, candidate, output_gate, cell, hidden = _forward(layers, batch.x)
    horizon = output.shape[1]
    sample_weights = batch.used / batch.used.sum(
        axis=1, keepdims=True, dtype=output.dtype
    )
    d_output = (output - batch.y.mT) * sample_weights[:, None] * (2 / horizon)
    d_hidden = dense.mT * d_output if horizon == 1 else dense.mT @ d_output
    # Reuse each buffer after its last read, since allocating an array costs about as much as the arithmetic on it.
    d_gated = np.subtract(output_gate, np.multiply(hidden, cell, out=cell), out=cell)
    d_gated *= d_hidden
    d_gated *= input_gate
    d_output_gate = _times_complement(
        np.multiply(d_hidden, hidden, out=d_hidden), output_gate
    )
    d_input_gate = _times_complement(
        np.multiply(d_gated, candidate, out=d_hidden), input_gate
    )
    d_gates = (
        d_input_gate,
        _times_complement(d_gated, np.square(candidate, out=candidate)),
        d_output_gate,
    )
    grads = (
        *(d_gate @ batch.x for d_gate in d_gates),
        d_output @ hidden.mT,
        d_output.sum(axis=2),
    )
    return np.concatenate([grad.reshape(len(grad), -1) for grad in grads], axis=1)


def optimizer_update(
    optimizer: str, grad: np.ndarray, m: np.ndarray, v: np.ndarray, step: np.ndarray
) -> np.ndarray:
    """Return the update before learning-rate scaling. The moment estimates ``m`` and ``v`` are updated in place."""
    if optimizer == "SGD":
        return grad
    if optimizer == "Adagrad":
        v += grad * grad
        return grad / np.sqrt(v + (0.1 + _EPSILON))
    if optimizer == "RMSprop":
        v += 0.1 * (grad * grad - v)
        return grad / np.sqrt(v + _EPSILON)
    if optimizer == "Adadelta":
        v += 0.05 * (grad * grad - v)
        update = grad * np.sqrt((m + _EPSILON) / (v + _EPSILON))
        m += 0.05 * (update * update - m)
        return update

    m += 0.1 * (grad - m)
    if optimizer == "Adamax":
        np.maximum(0.999 * v, np.abs(grad), out=v)
        return m / (1 - 0.9**step) / (v + _EPSILON)
    v += 0.001 * (grad * grad - v)
    denominator = np.sqrt(v / (1 - 0.999**step)) + _EPSILON
    if optimizer == "Nadam":
        return (
            0.9 / (1 - 0.9 ** (step + 1)) * m + 0.1 / (1 - 0.9**step) * grad
        ) / denominator
    return m / (1 - 0.9**step) / denominator


def _unpack_layers(
    weights: np.ndarray, batch: Batch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return views of the gate weights, output weights and output biases of the networks in the batch."""
    weights = weights[: len(batch.x)]
    width = batch.x.shape[2]
    horizon = batch.y.shape[2]
    units = (weights.shape[1] - horizon) // (3 * width + horizon)
    gates = weights[:, : 3 * units * width]
    dense = weights[:, 3 * units * width : -horizon]
    return (
        gates.reshape(-1, 3, units, width),
        dense.reshape(-1, horizon, units),
        weights[:, -horizon:, None],
    )


def _forward(
    layers: tuple[np.ndarray, np.ndarray, np.ndarray], x: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the output, the three gates, tanh of the cell state and the hidden state, with one column per window."""
    gates, dense, bias = layers
    input_gate = _sigmoid_inplace(gates[:, 0] @ x.mT)
    candidate = gates[:, 1] @ x.mT
    output_gate = _sigmoid_inplace(gates[:, 2] @ x.mT)
    cell = input_gate * np.tanh(candidate, out=candidate)
    hidden = output_gate * np.tanh(cell, out=cell)
    return dense @ hidden + bias, input_gate, candidate, output_gate, cell, hidden


def _sigmoid_inplace(a: np.ndarray) -> np.ndarray:
    """Apply the sigmoid function to ``a`` in place."""
    with np.errstate(over="ignore"):
        np.exp(np.negative(a, out=a), out=a)
    a += 1
    return np.divide(1, a, out=a)


def _times_complement(factor: np.ndarray, a: np.ndarray) -> np.ndarray:
    """Compute ``factor * (1 - a)``, overwriting ``a``."""
    return np.multiply(factor, np.subtract(1, a, out=a), out=a)
