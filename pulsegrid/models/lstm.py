"""LSTM forward and backward passes over a single batch of sequences within a task.

The network is one LSTM layer whose last hidden state feeds a logistic output. Its weights are one
flat vector: input weights, recurrent weights, two biases, output weights and output bias, with the
gates in the order input, forget, cell, output. Batches have shape ``[sequence, step, input]``.
"""

from __future__ import annotations

import numpy as np


def block_sizes(input_size: int, hidden_size: int) -> list[int]:
    return [
        4 * hidden_size * input_size,
        4 * hidden_size * hidden_size,
        4 * hidden_size,
        4 * hidden_size,
        hidden_size,
        1,
    ]


def _split_weights(
    weights: np.ndarray, input_size: int, hidden_size: int
) -> list[np.ndarray]:
    """Split a flat weight vector into parameter blocks, as views that share its memory."""
    blocks = np.split(weights, np.cumsum(block_sizes(input_size, hidden_size))[:-1])
    return [
        blocks[0].reshape(-1, input_size),
        blocks[1].reshape(-1, hidden_size),
        *blocks[2:],
    ]


def sigmoid(logit: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logit / 2)) / 2


def _forward(weights: np.ndarray, batch: np.ndarray, hidden_size: int) -> tuple:
    """Return the logits, the last hidden state and the per-step cache for the backward pass."""
    w_ih, w_hh, b_ih, b_hh, w_out, b_out = _split_weights(
        weights, batch.shape[2], hidden_size
    )
    hidden = cell = np.zeros((len(batch), hidden_size))
    cache = []
    for x_t in batch.swapaxes(0, 1):
        i, f, g, o = np.hsplit(x_t @ w_ih.T + hidden @ w_hh.T + b_ih + b_hh, 4)
        i = sigmoid(i)
        f = sigmoid(f)
        g = np.tanh(g)
        o = sigmoid(o)
        next_cell = f * cell + i * g
        tanh_cell = np.tanh(next_cell)
        cache.append((x_t, hidden, cell, i, f, g, o, tanh_cell))
        hidden, cell = o * tanh_cell, next_cell
    # A row-wise sum keeps a sequence's result independent of its position in the batch.
    return (hidden * w_out).sum(axis=1) + b_out, hidden, cache


def predict_probabilities(
    weights: np.ndarray, batch: np.ndarray, hidden_size: int
) -> np.ndarray:
    return sigmoid(_forward(weights, batch, hidden_size)[0])


def loss_and_gradient(
    weights: np.ndarray, batch: np.ndarray, labels: np.ndarray, hidden_size: int
) -> tuple[float, np.ndarray]:
    """Return cross-entropy loss and gradient as sums, so they can be accumulated across batches."""
    logits, last_hidden, cache = _forward(weights, batch, hidden_size)
    _, w_hh, _, _, w_out, _ = _split_weights(weights, batch.shape[2], hidden_size)
    gradient = np.zeros_like(weights)
    d_w_ih, d_w_hh, d_b_ih, d_b_hh, d_w_out, d_b_out = _split_weights(
        gradient, batch.shape[2], hidden_size
    )

    d_logits = sigmoid(logits) - labels
    d_w_out += d_logits @ last_hidden
    d_b_out += d_logits.sum()
    d_hidden, d_cell = np.outer(d_logits, w_out), 0.0
    for x_t, hidden, cell, i, f, g, o, tanh_cell in reversed(cache):
        d_cell = d_cell + d_hidden * o * (1 - tanh_cell**2)
        d_gates = np.hstack(
            [
                d_cell * g * i * (1 - i),
                d_cell * cell * f * (1 - f),
                d_cell * i * (1 - g**2),
                d_hidden * tanh_cell * o * (1 - o),
            ]
        )
        d_w_ih += d_gates.T @ x_t
        d_w_hh += d_gates.T @ hidden
        d_b_ih += d_gates.sum(axis=0)
        d_hidden, d_cell = d_gates @ w_hh, d_cell * f
    d_b_hh += d_b_ih
    return float((np.logaddexp(0, logits) - labels * logits).sum()), gradient
