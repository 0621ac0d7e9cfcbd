"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A *bag* is a matrix with one feature row per instance. Bags are passed concatenated, along with their sizes.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]

_HIDDEN, _ATTENTION = 32, 16
_BATCH_SIZE = 128
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.05


class ForwardPass(NamedTuple):
    """Activations of one forward pass, from instance encodings to per-bag probabilities."""

    encoded: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def init_weights(num_features: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights scaled by fan-in, and zero biases."""
    shapes = {
        "encoder": (num_features, _HIDDEN),
        "signal": (_HIDDEN, _ATTENTION),
        "gate": (_HIDDEN, _ATTENTION),
        "attention": (_ATTENTION,),
        "output": (_HIDDEN,),
    }
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    return weights | {"encoder_bias": np.zeros(_HIDDEN), "output_bias": np.zeros(1)}


def forward(
    weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray
) -> ForwardPass:
    """Encode the instances, apply softmax attention pooling within each bag, and score the pooled vectors."""
    offsets = np.cumsum(bag_sizes) - bag_sizes
    encoded = np.maximum(0, instances @ weights["encoder"] + weights["encoder_bias"])
    signal = np.tanh(encoded @ weights["signal"])
    gate = _sigmoid(encoded @ weights["gate"])
    scores = (signal * gate) @ weights["attention"]
    attention = np.exp(
        scores - np.repeat(np.maximum.reduceat(scores, offsets), bag_sizes)
    )
    attention /= np.repeat(np.add.reduceat(attention, offsets), bag_sizes)
    pooled = np.add.reduceat(encoded * attention[:, None], offsets)
    return ForwardPass(
        encoded,
        signal,
        gate,
        attention,
        pooled,
        _sigmoid(pooled @ weights["output"] + weights["output_bias"]),
    )


def compute_gradients(
    weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Backpropagate the mean cross-entropy loss over bags. Each `d_x` is the gradient with respect to `x`."""
    encoded, signal, gate, attention, pooled, probability = forward(
        weights, instances, bag_sizes
    )
    d_logit = (probability - labels) / len(labels)
    weighted_d_logit = np.repeat(d_logit, bag_sizes) * attention
    d_scores = weighted_d_logit * (
        encoded @ weights["output"] - np.repeat(pooled @ weights["output"], bag_sizes)
    )
    d_product = np.outer(d_scores, weights["attention"])
    d_signal = d_product * gate * (1 - signal**2)
    d_gate = d_product * signal * gate * (1 - gate)
    d_encoded = (
        np.outer(weighted_d_logit, weights["output"])
        + d_signal @ weights["signal"].T
        + d_gate @ weights["gate"].T
    )
    d_encoded *= encoded > 0
    return {
        "encoder": instances.T @ d_encoded,
        "encoder_bias": d_encoded.sum(axis=0),
        "signal": encoded.T @ d_signal,
        "gate": encoded.T @ d_gate,
        "attention": d_scores @ (signal * gate),
        "output": d_logit @ pooled,
        "output_bias": d_logit.sum(keepdims=True),
    }


def train(
    bags: Sequence[np.ndarray], labels: np.ndarray, steps: int, seed: int
) -> Weights:
    """Train on random mini-batches of bags using Adam with weight decay and linear learning rate decay."""
    rng = np.random.default_rng(seed)
    weights = init_weights(bags[0].shape[1], rng)
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    bag_sizes = np.array([len(bag) for bag in bags])
    for step in range(1, steps + 1):
        batch = rng.choice(len(bags), min(len(bags), _BATCH_SIZE), replace=False)
        instances = np.concatenate([bags[index] for index in batch])
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
        for name, gradient in compute_gradients(
            weights, instances, bag_sizes[batch], labels[batch]
        ).items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.999 * second_moments[name] + 0.001 * gradient**2
            update = (
                first_moments[name]
                / (1 - 0.9**step)
                / (np.sqrt(second_moments[name] / (1 - 0.999**step)) + 1e-8)
            )
            weights[name] = weights[name] - learning_rate * (
                update + _WEIGHT_DECAY * weights[name]
            )
    return weights
