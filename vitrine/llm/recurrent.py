"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Inputs are ``(batch, steps, features)`` with a mask of real steps; the output is one logit a sequence.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 8
DIRECTIONS = ("forward", "backward")


def initial(features: int, seed: int = 0) -> dict[str, np.ndarray]:
    """Fresh weights: per direction input, state and bias weights of the gates; attention; output."""
    rng = np.random.default_rng(seed)
    w: dict[str, np.ndarray] = {}
    for d in DIRECTIONS:
        w[f"{d}_in"] = rng.normal(0, 0.5, (features, 3 * HIDDEN))
        w[f"{d}_state"] = rng.normal(0, 0.3, (HIDDEN, 3 * HIDDEN))
        w[f"{d}_bias"] = np.zeros(3 * HIDDEN)
    w["attention"] = rng.normal(0, 0.3, 2 * HIDDEN)
    w["out"] = rng.normal(0, 0.3, 2 * HIDDEN)
    w["out_bias"] = np.zeros(1)
    return w


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _run(projected, state: np.ndarray, steps: int, rows: int, keep: list | None = None) -> np.ndarray:
    """States of one direction, ``(steps, rows, hidden)``; ``projected(t)`` gives a step's gate inputs."""
    h = np.zeros((rows, HIDDEN), state.dtype)
    out = np.empty((steps, rows, HIDDEN), state.dtype)
    for t in range(steps):
        x = projected(t)
        gates = _sigmoid(x[:, : 2 * HIDDEN] + h @ state[:, : 2 * HIDDEN])
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        fresh = np.tanh(x[:, 2 * HIDDEN :] + (reset * h) @ state[:, 2 * HIDDEN :])
        if keep is not None:
            keep.append((h, update, reset, fresh))
        h = h + update * (fresh - h)
        out[t] = h
    return out


def _pool(w: dict[str, np.ndarray], states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Logits, attention shares and pooled states of ``(steps, rows, 2 * hidden)``."""
    strength = np.where(mask.T, states @ w["attention"], -1e4)
    share = np.exp(strength - strength.max(axis=0))
    share /= share.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", share, states)
    return pooled @ w["out"] + w["out_bias"], share, pooled


def logits_of_known(w: dict[str, np.ndarray], table: np.ndarray, steps: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Logits of sequences whose steps index rows of a feature table; each row is projected once."""
    rows, n = steps.shape
    states = []
    for d in DIRECTIONS:
        gates = table @ w[f"{d}_in"] + w[f"{d}_bias"]
        order = steps.T if d == "forward" else steps.T[::-1]
        run = _run(lambda t, gates=gates, order=order: gates[order[t]], w[f"{d}_state"], n, rows)
        states.append(run if d == "forward" else run[::-1])
    return _pool(w, np.concatenate(states, axis=2), mask)[0]


def loss_and_gradient(w: dict[str, np.ndarray], x: np.ndarray, mask: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Weighted mean log loss and its gradient in every weight."""
    rows, steps, _ = x.shape
    g = {k: np.zeros_like(v) for k, v in w.items()}
    states, kept = [], {}
    for d in DIRECTIONS:
        order = x if d == "forward" else x[:, ::-1]
        gates = order @ w[f"{d}_in"] + w[f"{d}_bias"]
        kept[d] = []
        run = _run(lambda t, gates=gates: gates[:, t], w[f"{d}_state"], steps, rows, kept[d])
        states.append(run if d == "forward" else run[::-1])
    both = np.concatenate(states, axis=2)
    logit, share, pooled = _pool(w, both, mask)
    weight = weight / weight.sum()
    loss = float((weight * (np.logaddexp(0, logit) - y * logit)).sum())
    d_logit = weight * (_sigmoid(logit) - y)
    g["out"], g["out_bias"] = d_logit @ pooled, np.array([d_logit.sum()])
    d_pooled = d_logit[:, None] * w["out"]
    d_share = np.einsum("bh,tbh->tb", d_pooled, both)
    d_strength = share * (d_share - (share * d_share).sum(axis=0))
    g["attention"] = np.einsum("tb,tbh->h", d_strength, both)
    d_both = share[:, :, None] * d_pooled + d_strength[:, :, None] * w["attention"]
    for k, d in enumerate(DIRECTIONS):
        d_out = d_both[:, :, k * HIDDEN : (k + 1) * HIDDEN]
        d_out = d_out if d == "forward" else d_out[::-1]
        order = x if d == "forward" else x[:, ::-1]
        state = w[f"{d}_state"]
        carry = np.zeros((rows, HIDDEN))
        for t in reversed(range(steps)):
            h, update, reset, fresh = kept[d][t]
            d_h = d_out[t] + carry
            d_fresh = d_h * update * (1 - fresh**2)
            d_reset_h = d_fresh @ state[:, 2 * HIDDEN :].T
            d_gates = np.concatenate([d_h * (fresh - h) * update * (1 - update), d_reset_h * h * reset * (1 - reset)], axis=1)
            carry = d_h * (1 - update) + d_reset_h * reset + d_gates @ state[:, : 2 * HIDDEN].T
            g[f"{d}_state"][:, : 2 * HIDDEN] += h.T @ d_gates
            g[f"{d}_state"][:, 2 * HIDDEN :] += (reset * h).T @ d_fresh
            d_x = np.concatenate([d_gates, d_fresh], axis=1)
            g[f"{d}_in"] += order[:, t].T @ d_x
            g[f"{d}_bias"] += d_x.sum(axis=0)
    return loss, g


def train(x: np.ndarray, mask: np.ndarray, y: np.ndarray, weight: np.ndarray, passes: int, batch: int = 128, rate: float = 0.02, seed: int = 0) -> dict[str, np.ndarray]:
    """Weights fitted by Adam over ``passes`` shuffled passes, the step size falling to zero."""
    w, rng = initial(x.shape[2], seed), np.random.default_rng(seed)
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    turns, turn = passes * -(-len(x) // batch), 0
    for _ in range(passes):
        order = rng.permutation(len(x))
        for low in range(0, len(x), batch):
            rows = order[low : low + batch]
            _, g = loss_and_gradient(w, x[rows], mask[rows], y[rows], weight[rows])
            turn += 1
            for k in w:
                first[k] += 0.1 * (g[k] - first[k])
                second[k] += 0.01 * (g[k] ** 2 - second[k])
                w[k] -= rate * (1 - turn / (turns + 1)) * (first[k] / (1 - 0.9**turn)) / (np.sqrt(second[k] / (1 - 0.99**turn)) + 1e-8)
    return w
