"""Linear-chain conditional random field with two tags, over many sequences at once.

Tag 0 is the ground state with potential 0; every token has one number, the log-potential
of tag 1 against it. Forward and backward messages are ratios of the two tags, so one step
for all sequences is a handful of array operations.
"""

from __future__ import annotations

import numpy as np


def _forward(odds: np.ndarray, first: np.ndarray, moves: np.ndarray, start: float) -> np.ndarray:
    """Message ratios of columns of tokens; rows are steps."""
    out, r = np.empty_like(odds), np.ones(odds.shape[1])
    for t in range(len(odds)):
        r = odds[t] * np.where(first[t], start, (moves[0, 1] + moves[1, 1] * r) / (moves[0, 0] + moves[1, 0] * r))
        out[t] = r = np.clip(r, 1e-100, 1e100)
    return out


def _backward(odds: np.ndarray, last: np.ndarray, moves: np.ndarray) -> np.ndarray:
    out, q = np.empty_like(odds), np.ones(odds.shape[1])
    for t in range(len(odds) - 1, -1, -1):
        out[t] = q = np.where(last[t], 1.0, q)
        v = odds[t] * q
        q = np.clip((moves[1, 0] + moves[1, 1] * v) / (moves[0, 0] + moves[0, 1] * v), 1e-100, 1e100)
    return out


def marginals(potentials: np.ndarray, lengths: np.ndarray, transitions: np.ndarray, start: float,
              width: int = 512) -> np.ndarray:
    """Probability of tag 1 for every token of sequences laid end to end.

    The line of tokens is cut into columns that run side by side. A column begins its
    messages far enough outside that its unknown first message has faded below rounding:
    each step shrinks its influence at least by ``tanh(spread / 4)`` of the transitions.
    """
    n = len(potentials)
    if not n:
        return np.zeros(0)
    spread = abs(transitions[0, 0] + transitions[1, 1] - transitions[0, 1] - transitions[1, 0])
    fade = np.tanh(spread / 4)
    lead = int(np.ceil(-34 / np.log(fade))) if fade > 1e-12 else 1
    columns = -(-n // width)
    size = columns * width + 2 * lead
    odds, first, last = np.ones(size), np.zeros(size, dtype=bool), np.zeros(size, dtype=bool)
    odds[lead:lead + n] = np.exp(np.clip(potentials, -60, 60))
    ends = lead + np.cumsum(lengths[lengths > 0])
    first[lead], first[ends], last[ends - 1] = True, True, True
    moves = np.exp(transitions)
    at = np.arange(columns) * width + np.arange(lead + width)[:, None]
    r = _forward(odds[at], first[at], moves, float(np.exp(start)))[lead:]
    q = _backward(odds[at + lead], last[at + lead], moves)[:width]
    joint = (r * q).T.ravel()[:n]
    return joint / (1 + joint)


def fit_weights(features: np.ndarray, tags: np.ndarray, size: int, steps: int = 80, rate: float = 0.3,
                ridge: float = 0.02) -> tuple[np.ndarray, np.ndarray, float]:
    """Weights per feature, transitions and start weight that make the tags likeliest.

    ``features`` holds feature numbers, ``(sequences, tokens, features of a token)``; all
    sequences are equally long and number 0 stands for no feature. The gradient is the
    tagged minus the expected count of every feature and of every pair of tags.
    """
    count, length, _ = features.shape
    weights = np.zeros(size + 5)  # features, four transitions, start
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    flat, truth = features.reshape(count * length, -1), tags.T.astype(float)
    pairs = lambda a, b: [((1 - a) * (1 - b)).sum(), ((1 - a) * b).sum(), (a * (1 - b)).sum(), (a * b).sum()]
    real_moves = np.array(pairs(truth[:-1], truth[1:]))
    first, last = np.zeros((length, count), dtype=bool), np.zeros((length, count), dtype=bool)
    first[0], last[-1] = True, True
    for step in range(1, steps + 1):
        weights[0] = 0
        u = weights[:size][flat].sum(axis=1).reshape(count, length).T
        odds, moves = np.exp(np.clip(u, -60, 60)), np.exp(weights[size:size + 4].reshape(2, 2))
        r, q = _forward(odds, first, moves, float(np.exp(weights[-1]))), _backward(odds, last, moves)
        p = r * q / (1 + r * q)
        v = odds[1:] * q[1:]  # what a next tag 1 is worth against a next tag 0
        joint = np.stack([moves[0, 0] + 0 * v, moves[0, 1] * v, moves[1, 0] * r[:-1], moves[1, 1] * r[:-1] * v])
        expected = (joint / joint.sum(axis=0)).sum(axis=(1, 2))
        error = (truth - p).T.ravel()
        gradient = np.concatenate([
            np.bincount(flat.ravel(), np.repeat(error, flat.shape[1]), size),
            real_moves - expected, [(truth[0] - p[0]).sum()]]) - ridge * weights
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        weights += rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8) * (1 - step / (steps + 1))
    weights[0] = 0
    return weights[:size], weights[size:size + 4].reshape(2, 2), float(weights[-1])
