"""A small bidirectional gated recurrent network, trained in NumPy.

The network reads sequences of input rows and gives a few outputs at every position.
An input row holds what the symbol adds to the three gates (update, reset, candidate)
of either direction, so a fixed alphabet needs no input weights: its rows are the
weights. Arrays are laid out as (direction, step, sequence, unit), and the second
direction runs over reversed steps.
"""

from __future__ import annotations

import numpy as np

# Added to the update gate by a padding symbol: the state then passes unchanged.
HOLD = 30.0


def new_weights(rng: np.random.Generator, hidden: int, outputs: int) -> dict[str, np.ndarray]:
    scale = 1 / np.sqrt(hidden)
    return {
        "recurrent": rng.uniform(-scale, scale, (2, hidden, 3 * hidden)).astype(np.float32),
        "readout": rng.uniform(-scale, scale, (2, hidden, outputs)).astype(np.float32),
        "bias": np.zeros(outputs, np.float32),
    }


def padding_row(hidden: int) -> np.ndarray:
    row = np.zeros(3 * hidden, np.float32)
    row[:hidden] = HOLD
    return row


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def forward(weights: dict, inputs: np.ndarray) -> tuple[np.ndarray, dict]:
    """Outputs (step, sequence, output) and what ``backward`` needs."""
    _, steps, batch, width = inputs.shape
    n = width // 3
    states = np.zeros((2, steps + 1, batch, n), np.float32)
    gates = np.empty((2, steps, batch, width), np.float32)
    inner = np.empty((2, steps, batch, n), np.float32)
    for t in range(steps):
        pre = states[:, t] @ weights["recurrent"]
        gates[:, t, :, :2 * n] = _sigmoid(inputs[:, t, :, :2 * n] + pre[..., :2 * n])
        inner[:, t] = pre[..., 2 * n:]
        new = np.tanh(inputs[:, t, :, 2 * n:] + gates[:, t, :, n:2 * n] * inner[:, t])
        gates[:, t, :, 2 * n:] = new
        states[:, t + 1] = new + gates[:, t, :, :n] * (states[:, t] - new)
    read = np.einsum("dtbh,dho->dtbo", states[:, 1:], weights["readout"], optimize=True)
    return read[0] + read[1, ::-1] + weights["bias"], {"states": states, "gates": gates, "inner": inner}


def backward(weights: dict, kept: dict, out_grad: np.ndarray) -> tuple[dict, np.ndarray]:
    """Gradients of the weights and of the input rows: backpropagation through time."""
    states, gates, inner = kept["states"], kept["gates"], kept["inner"]
    n, steps = inner.shape[-1], inner.shape[1]
    grad = np.stack([out_grad, out_grad[::-1]])
    to_states = np.einsum("dtbo,dho->dtbh", grad, weights["readout"], optimize=True)
    grads = {
        "readout": np.einsum("dtbh,dtbo->dho", states[:, 1:], grad, optimize=True),
        "recurrent": np.zeros_like(weights["recurrent"]),
        "bias": out_grad.sum((0, 1)),
    }
    input_grad = np.empty_like(gates)
    carry = np.zeros_like(states[:, 0])
    for t in range(steps - 1, -1, -1):
        update, reset, new = gates[:, t, :, :n], gates[:, t, :, n:2 * n], gates[:, t, :, 2 * n:]
        before, d_state = states[:, t], to_states[:, t] + carry
        d_new = d_state * (1 - update) * (1 - new * new)
        d_gate = input_grad[:, t]
        d_gate[..., :n] = d_state * (before - new) * update * (1 - update)
        d_gate[..., n:2 * n] = d_new * inner[:, t] * reset * (1 - reset)
        d_gate[..., 2 * n:] = d_new
        d_pre = d_gate.copy()
        d_pre[..., 2 * n:] *= reset
        grads["recurrent"] += before.transpose(0, 2, 1) @ d_pre
        carry = d_state * update + d_pre @ weights["recurrent"].transpose(0, 2, 1)
    return grads, input_grad


def run(weights: dict, tables: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Outputs (step, sequence, output) for symbols (step, sequence) that index ``tables``.

    ``tables`` (direction, symbol, 3 x hidden) holds the input rows. This does what
    ``forward`` does, step by step in small buffers, and keeps no states.
    """
    steps, batch = symbols.shape
    n = tables.shape[-1] // 3
    out = np.empty((steps, batch, len(weights["bias"])), np.float32)
    out[:] = weights["bias"]
    rows, pre = [np.empty((3, batch, n), np.float32) for _ in range(2)]
    # The two sigmoids are taken as tanh of half the sum, so their weights are halved here.
    half = np.array([0.5, 0.5, 1], np.float32)
    for d in (0, 1):
        table = [np.ascontiguousarray(tables[d][:, k * n:(k + 1) * n] * half[k]) for k in range(3)]
        loop = [np.ascontiguousarray(weights["recurrent"][d][:, k * n:(k + 1) * n] * half[k]) for k in range(3)]
        state = np.zeros((batch, n), np.float32)
        for t in range(steps) if d == 0 else range(steps - 1, -1, -1):
            for k in range(3):
                np.take(table[k], symbols[t], axis=0, out=rows[k], mode="clip")
                np.matmul(state, loop[k], out=pre[k])
            both = pre[:2]
            both += rows[:2]
            np.tanh(both, out=both)
            both *= 0.5
            both += 0.5
            new = pre[2]
            new *= pre[1]
            new += rows[2]
            np.tanh(new, out=new)
            state -= new
            state *= pre[0]
            state += new
            out[t] += state @ weights["readout"][d]
    return out


class Adam:
    """The Adam update for a dictionary of arrays, changed in place."""

    def __init__(self, params: dict[str, np.ndarray], rate: float):
        self.params, self.rate, self.steps = params, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in params.items()}
        self.square = {k: np.zeros_like(v) for k, v in params.items()}

    def step(self, grads: dict[str, np.ndarray], scale: float = 1.0) -> None:
        self.steps += 1
        size = np.sqrt(sum(float((g * g).sum()) for g in grads.values()))
        clip = min(1.0, 1.0 / (size + 1e-9))
        rate = scale * self.rate * np.sqrt(1 - 0.999 ** self.steps) / (1 - 0.9 ** self.steps)
        for k, g in grads.items():
            g = g * clip
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            self.params[k] -= rate * self.mean[k] / (np.sqrt(self.square[k]) + 1e-7)
