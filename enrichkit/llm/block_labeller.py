"""A small bidirectional LSTM that labels every item of a sequence, in numpy.

One LSTM reads a sequence forwards, another backwards; a logistic layer over both
states gives each item's probability, so a label depends on the whole sequence.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def new_weights(features: int, hidden: int, rng: np.random.Generator) -> Weights:
    weights = {"out": rng.normal(0, 0.1, 2 * hidden), "out_bias": np.zeros(1)}
    for way in ("ahead", "back"):
        weights[way] = rng.normal(0, 0.1, (features + hidden, 4 * hidden))
        weights[f"{way}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], hidden)  # remember at first
    return {name: w.astype(np.float32) for name, w in weights.items()}


def _states(x: np.ndarray, mask: np.ndarray, w: np.ndarray, bias: np.ndarray, learning: bool) -> tuple[np.ndarray, list]:
    """States of one LSTM over x (time, batch, features); padding leaves them as they are.

    Also what ``_gradients`` needs of every step, if ``learning``."""
    features, hidden = x.shape[2], w.shape[1] // 4
    h = c = np.zeros((x.shape[1], hidden), np.float32)
    entering = x @ w[:features] + bias
    states, steps = np.empty((*x.shape[:2], hidden), np.float32), []
    for t in range(len(x)):
        z = entering[t] + h @ w[features:]
        i, f, o = np.split(_sigmoid(z[:, :3 * hidden]), 3, axis=1)
        g = np.tanh(z[:, 3 * hidden:])
        m = mask[t][:, None]
        new_c = f * c + i * g
        tanh_c = np.tanh(new_c)
        if learning:
            steps.append((h, c, i, f, o, g, tanh_c))
        c = m * new_c + (1 - m) * c
        h = m * (o * tanh_c) + (1 - m) * h
        states[t] = h
    return states, steps


def _gradients(x: np.ndarray, mask: np.ndarray, w: np.ndarray, steps: list, d_states: np.ndarray) -> tuple:
    """Gradients of one LSTM's weights and bias, given those of its states."""
    features = x.shape[2]
    d_w, d_bias = np.zeros_like(w), np.zeros(w.shape[1], np.float32)
    d_h = d_c = np.zeros_like(steps[0][0])
    for t in reversed(range(len(x))):
        h, c, i, f, o, g, tanh_c = steps[t]
        m = mask[t][:, None]
        d_h = d_h + d_states[t]
        out = m * d_h
        inner = m * d_c + out * o * (1 - tanh_c**2)
        d_z = np.concatenate([inner * g * i * (1 - i), inner * c * f * (1 - f),
                              out * tanh_c * o * (1 - o), inner * i * (1 - g**2)], axis=1)
        d_w[:features] += x[t].T @ d_z
        d_w[features:] += h.T @ d_z
        d_bias += d_z.sum(axis=0)
        d_h = (1 - m) * d_h + d_z @ w[features:].T
        d_c = (1 - m) * d_c + inner * f
    return d_w, d_bias


def _padded(sequences: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, sequences))
    x = np.zeros((longest, len(sequences), sequences[0].shape[1]), np.float32)
    mask = np.zeros((longest, len(sequences)), np.float32)
    for k, sequence in enumerate(sequences):
        x[:len(sequence), k], mask[:len(sequence), k] = sequence, 1
    return x, mask


def _forward(weights: Weights, x: np.ndarray, mask: np.ndarray, learning: bool = False) -> tuple:
    ahead, steps = _states(x, mask, weights["ahead"], weights["ahead_bias"], learning)
    # Backwards, padding comes first and leaves the zero state as it is.
    back, back_steps = _states(x[::-1], mask[::-1], weights["back"], weights["back_bias"], learning)
    both = np.concatenate([ahead, back[::-1]], axis=2)
    return _sigmoid(both @ weights["out"] + weights["out_bias"]), both, steps, back_steps


def label(weights: Weights, sequences: Sequence[np.ndarray], cells: int = 20_000) -> list[np.ndarray]:
    """Each item's probability.  Sequences of like length run together, at most ``cells`` items."""
    found: list = [np.zeros(0)] * len(sequences)
    order = sorted((k for k in range(len(sequences)) if len(sequences[k])), key=lambda k: -len(sequences[k]))
    while order:
        together = max(1, cells // len(sequences[order[0]]))
        now, order = order[:together], order[together:]
        chances = _forward(weights, *_padded([sequences[k] for k in now]))[0]
        for column, k in enumerate(now):
            found[k] = chances[:len(sequences[k]), column]
    return found


def train(sequences: Sequence[np.ndarray], labels: Sequence[np.ndarray], hidden: int = 16,
          epochs: int = 8, batch: int = 16, rate: float = 0.01, seed: int = 0) -> Weights:
    """Fit by Adam on the mean log loss of all items."""
    rng = np.random.default_rng(seed)
    weights = new_weights(sequences[0].shape[1], hidden, rng)
    first = {name: np.zeros_like(w) for name, w in weights.items()}
    second = {name: np.zeros_like(w) for name, w in weights.items()}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(sequences))
        for at in range(0, len(order), batch):
            now = order[at:at + batch]
            x, mask = _padded([sequences[k] for k in now])
            wanted = _padded([labels[k][:, None] for k in now])[0][:, :, 0]
            chances, both, steps, back_steps = _forward(weights, x, mask, learning=True)
            error = ((chances - wanted) * mask / mask.sum()).astype(np.float32)
            d_both = error[:, :, None] * weights["out"]
            grads = {"out": np.tensordot(error, both, 2), "out_bias": error.sum(keepdims=True)[0]}
            grads["ahead"], grads["ahead_bias"] = _gradients(
                x, mask, weights["ahead"], steps, d_both[:, :, :hidden])
            grads["back"], grads["back_bias"] = _gradients(
                x[::-1], mask[::-1], weights["back"], back_steps, d_both[::-1, :, hidden:])
            step += 1
            for name, grad in grads.items():
                first[name] = 0.9 * first[name] + 0.1 * grad
                second[name] = 0.99 * second[name] + 0.01 * grad**2
                change = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
                weights[name] = (weights[name] - rate * change).astype(np.float32)
    return weights
