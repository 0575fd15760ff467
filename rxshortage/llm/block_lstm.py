"""Bidirectional LSTM that labels every item of a sequence, in NumPy.

Sequences are padded to one length and run side by side; padding carries the state over
unchanged. The parameters are one dictionary of arrays.
"""

from __future__ import annotations

import numpy as np


def start_weights(inputs: int, hidden: int, seed: int = 0) -> dict[str, np.ndarray]:
    """Small random weights of both directions and of the output."""
    draw = np.random.default_rng(seed)
    weights = {"out": draw.normal(0, 0.1, 2 * hidden), "bias": np.zeros(1)}
    for side in "fb":
        weights["w" + side] = draw.normal(0, (inputs + hidden) ** -0.5, (inputs + hidden, 4 * hidden))
        weights["c" + side] = np.concatenate([np.ones(hidden), np.zeros(3 * hidden)])
    return {k: v.astype(np.float32) for k, v in weights.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _run(x: np.ndarray, real: np.ndarray, w: np.ndarray, b: np.ndarray, learn: bool = True) -> tuple[np.ndarray, list]:
    """States of one direction; ``x`` is (items, sequences, inputs). With ``learn`` also what learning needs."""
    size = len(b) // 4
    h = c = np.zeros((x.shape[1], size), x.dtype)
    states, kept = np.zeros((*x.shape[:2], size), x.dtype), []
    read = x @ w[:x.shape[2]] + b
    for t in range(len(x)):
        gates = read[t] + h @ w[x.shape[2]:]
        forget, write, show = (_sigmoid(gates[:, i * size:(i + 1) * size]) for i in range(3))
        new = np.tanh(gates[:, 3 * size:])
        there = real[t][:, None]
        cell = np.where(there, forget * c + write * new, c)
        shown = np.tanh(cell)
        if learn:
            kept.append((h, c, forget, write, show, new, shown, there))
        h, c = np.where(there, show * shown, h), cell
        states[t] = h
    return states, kept


def _learn(x: np.ndarray, w: np.ndarray, kept: list, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of one direction's weights from those of its states."""
    size, dw = slope.shape[2], np.zeros_like(w)
    db, dh, dc = np.zeros(w.shape[1], w.dtype), np.zeros(slope.shape[1:], w.dtype), np.zeros(slope.shape[1:], w.dtype)
    for t in range(len(x) - 1, -1, -1):
        h, c, forget, write, show, new, shown, there = kept[t]
        up = dh + slope[t]
        inner = dc + np.where(there, up * show * (1 - shown ** 2), 0)
        gates = np.where(there, np.concatenate([
            inner * c * forget * (1 - forget), inner * new * write * (1 - write),
            up * shown * show * (1 - show), inner * write * (1 - new ** 2)], axis=1), 0)
        dw += np.concatenate([x[t], h], axis=1).T @ gates
        db += gates.sum(axis=0)
        dh = np.where(there, 0, up) + gates @ w[-size:].T
        dc = np.where(there, inner * forget, dc)
    return dw, db


def label(x: np.ndarray, real: np.ndarray, weights: dict[str, np.ndarray]) -> np.ndarray:
    """Probability of label 1 for every item, (items, sequences)."""
    ahead = _run(x, real, weights["wf"], weights["cf"], learn=False)[0]
    back = _run(x[::-1], real[::-1], weights["wb"], weights["cb"], learn=False)[0]
    return _sigmoid(np.concatenate([ahead, back[::-1]], axis=2) @ weights["out"] + weights["bias"])


def train(x: np.ndarray, real: np.ndarray, truth: np.ndarray, hidden: int = 20, epochs: int = 12, batch: int = 64,
          rate: float = 0.01, seed: int = 0) -> dict[str, np.ndarray]:
    """Weights that give the labels ``truth``; ``real`` marks items that are not padding."""
    weights, draw = start_weights(x.shape[2], hidden, seed), np.random.default_rng(seed)
    mean = {k: np.zeros_like(v) for k, v in weights.items()}
    square = {k: np.zeros_like(v) for k, v in weights.items()}
    lengths, step = real.sum(axis=0), 0
    for _ in range(epochs):
        order = draw.permutation(x.shape[1])
        order = order[np.argsort(lengths[order] // 4, kind="stable")]  # those of similar length run side by side
        parts = np.array_split(order, max(1, len(order) // batch))
        for part in (parts[i] for i in draw.permutation(len(parts))):
            end = lengths[part].max()
            xs, there = x[:end, part], real[:end, part]
            ahead, kept_f = _run(xs, there, weights["wf"], weights["cf"])
            back, kept_b = _run(xs[::-1], there[::-1], weights["wb"], weights["cb"])
            both = np.concatenate([ahead, back[::-1]], axis=2)
            error = np.where(there, _sigmoid(both @ weights["out"] + weights["bias"]) - truth[:end, part], 0) / np.float32(len(part))
            slope = error[..., None] * weights["out"]
            gradient = {"out": np.tensordot(error, both, 2), "bias": error.sum(keepdims=True)[0]}
            gradient["wf"], gradient["cf"] = _learn(xs, weights["wf"], kept_f, slope[..., :hidden])
            gradient["wb"], gradient["cb"] = _learn(xs[::-1], weights["wb"], kept_b, slope[::-1, :, hidden:])
            step += 1
            for k, g in gradient.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g ** 2
                weights[k] = weights[k] - rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
    return weights
