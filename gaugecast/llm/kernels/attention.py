"""Multiple-instance learning with gated attention (Ilse et al., 2018). A bag is a row of a `Ragged` of vectors."""

from typing import NamedTuple

import numpy as np

from gaugecast.llm.kernels.arrays import Ragged

_HIDDEN_UNITS, _ATTENTION_UNITS = 32, 16
_STEPS = 800
_BATCH_BAGS = 64
_INSTANCES_PER_STEP = 512
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 1e-5


class Network(NamedTuple):
    """Parameters of the instance encoder, gated attention pooling and bag classifier."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    classifier: np.ndarray
    classifier_bias: np.ndarray


class Activations(NamedTuple):
    """Forward-pass outputs. ``pooled`` and ``scores`` have one row per bag; the rest have one per instance."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    weights: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def forward(network: Network, bags: Ragged) -> Activations:
    encoded = np.tanh(bags.values @ network.encoder + network.encoder_bias)
    content = np.tanh(encoded @ network.content)
    gate = _sigmoid(encoded @ network.gate)
    attn_logits = (content * gate) @ network.attention
    exp_logits = np.exp(
        attn_logits - bags.spread(bags.holding(attn_logits).reduce(np.maximum))
    )
    weights = exp_logits / bags.spread(bags.holding(exp_logits).reduce())
    pooled = bags.holding(weights[:, None] * encoded).reduce()
    scores = _sigmoid(
        (pooled @ network.classifier + network.classifier_bias).astype(np.float64)
    )
    return Activations(encoded, content, gate, weights, pooled, scores)


def gradients(network: Network, bags: Ragged, labels: np.ndarray) -> Network:
    """Compute the gradient of the mean cross-entropy loss over the bags."""
    encoded, content, gate, weights, pooled, scores = forward(network, bags)
    d_logits = ((scores - labels) / len(labels)).astype(encoded.dtype)
    d_pooled = bags.spread(np.outer(d_logits, network.classifier))
    d_attn_logits = weights * ((encoded - bags.spread(pooled)) * d_pooled).sum(axis=1)
    d_gated = np.outer(d_attn_logits, network.attention)
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encoded = (
        weights[:, None] * d_pooled
        + d_content @ network.content.T
        + d_gate @ network.gate.T
    )
    d_encoded *= 1 - encoded**2
    return Network(
        encoder=bags.values.T @ d_encoded,
        encoder_bias=d_encoded.sum(axis=0),
        content=encoded.T @ d_content,
        gate=encoded.T @ d_gate,
        attention=d_attn_logits @ (content * gate),
        classifier=d_logits @ pooled,
        classifier_bias=d_logits.sum(keepdims=True),
    )


def init_network(n_features: int, rng: np.random.Generator) -> Network:
    """Initialize a network. The classifier starts at zero, so every bag scores 0.5."""

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

    return Network(
        encoder=init_weights(n_features, _HIDDEN_UNITS),
        encoder_bias=np.zeros(_HIDDEN_UNITS, np.float32),
        content=init_weights(_HIDDEN_UNITS, _ATTENTION_UNITS),
        gate=init_weights(_HIDDEN_UNITS, _ATTENTION_UNITS),
        attention=init_weights(_ATTENTION_UNITS),
        classifier=np.zeros(_HIDDEN_UNITS, np.float32),
        classifier_bias=np.zeros(1, np.float32),
    )


def fit(bags: Ragged, labels: np.ndarray, seed: int) -> Network:
    """Train with Adam on random mini-batches of bags, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    network = init_network(bags.values.shape[1], rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, _STEPS + 1 if len(bags) else 0):
        batch = rng.choice(len(bags), min(len(bags), _BATCH_BAGS), replace=False)
        grads = gradients(network, _subsample_bags(bags, batch, rng), labels[batch])
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            grad += _WEIGHT_DECAY * param
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 + 1e-16 - second_moment)
            param -= step_size * first_moment / np.sqrt(second_moment)
    return network


def _subsample_bags(
    bags: Ragged, batch: np.ndarray, rng: np.random.Generator
) -> Ragged:
    """Select the bags for one training step. Oversized bags are subsampled anew each step to bound its cost."""
    sampled = [
        (
            bag
            if len(bag) <= _INSTANCES_PER_STEP
            else rng.choice(bag, _INSTANCES_PER_STEP, replace=False)
        )
        for bag in map(bags.__getitem__, batch)
    ]
    return Ragged.of_sizes(np.concatenate(sampled), list(map(len, sampled)))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (np.tanh(values / 2) + 1) / 2
