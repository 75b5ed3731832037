"""A small two-way gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

import numpy as np

Params = dict[str, np.ndarray]


def new_network(inputs: int, hidden: int, seed: int = 7) -> Params:
    rng = np.random.default_rng(seed)
    normal = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    net = {"attend": normal(2 * hidden), "out": normal(2 * hidden), "bias": np.zeros(1, np.float32)}
    for way in ("ahead", "back"):
        net[f"{way}.in"], net[f"{way}.state"] = normal(inputs, 3 * hidden), normal(hidden, 3 * hidden)
        net[f"{way}.bias"] = np.zeros(3 * hidden, np.float32)
    return net


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _steps(way: str, length: int) -> range:
    return range(length) if way == "ahead" else range(length - 1, -1, -1)


def _run(net: Params, way: str, x: np.ndarray, mask: np.ndarray, keep: list | None) -> np.ndarray:
    """States after each step, (time, row, hidden); ``keep`` collects what training needs."""
    size = net[f"{way}.state"].shape[0]
    given = x @ net[f"{way}.in"] + net[f"{way}.bias"]
    states = np.empty((*x.shape[:2], size), np.float32)
    h = np.zeros((x.shape[1], size), np.float32)
    for t in _steps(way, len(x)):
        own = h @ net[f"{way}.state"]
        gates = _sigmoid(given[t, :, : 2 * size] + own[:, : 2 * size])
        update, reset = gates[:, :size], gates[:, size:]
        fresh = np.tanh(given[t, :, 2 * size :] + reset * own[:, 2 * size :])
        if keep is not None:
            keep.append((t, h, update, reset, fresh, own[:, 2 * size :]))
        h = (fresh + update * (h - fresh)) * mask[t, :, None]
        states[t] = h
    return states


def forward(net: Params, x: np.ndarray, mask: np.ndarray, keep: dict | None = None) -> np.ndarray:
    """Logits of windows ``x`` (time, row, input); ``mask`` is 0 where a window has no word."""
    logs = {way: None if keep is None else [] for way in ("ahead", "back")}
    states = np.concatenate([_run(net, way, x, mask, logs[way]) for way in logs], axis=2)
    weight = np.where(mask > 0, states @ net["attend"], -1e9)
    weight = np.exp(weight - weight.max(axis=0)) * mask
    weight /= np.maximum(weight.sum(axis=0), 1e-9)
    pooled = np.einsum("tn,tnh->nh", weight, states)
    if keep is not None:
        keep.update(states=states, weight=weight, pooled=pooled, logs=logs)
    return pooled @ net["out"] + net["bias"][0]


def gradients(net: Params, x: np.ndarray, mask: np.ndarray, label: np.ndarray) -> tuple[float, Params]:
    """Mean logistic loss and its gradient by every parameter."""
    seen: dict = {}
    p = _sigmoid(forward(net, x, mask, seen))
    loss = float(-np.mean(np.log(np.where(label > 0, p, 1 - p) + 1e-9)))
    d_logit = ((p - label) / len(label)).astype(np.float32)
    states, weight = seen["states"], seen["weight"]
    grad = {"out": d_logit @ seen["pooled"], "bias": d_logit.sum(keepdims=True)}
    d_pooled = d_logit[:, None] * net["out"]
    d_weight = np.einsum("nh,tnh->tn", d_pooled, states)
    d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
    grad["attend"] = np.einsum("tn,tnh->h", d_score, states)
    d_states = weight[:, :, None] * d_pooled + d_score[:, :, None] * net["attend"]
    size = len(net["attend"]) // 2
    for way, part in (("ahead", slice(0, size)), ("back", slice(size, None))):
        kernel = net[f"{way}.state"]
        d_in, d_state, d_bias = (np.zeros_like(net[f"{way}.{k}"]) for k in ("in", "state", "bias"))
        carried = np.zeros((x.shape[1], size), np.float32)
        for t, before, update, reset, fresh, own in reversed(seen["logs"][way]):
            d = (d_states[t, :, part] + carried) * mask[t, :, None]
            d_fresh = d * (1 - update) * (1 - fresh**2)
            d_update = d * (before - fresh) * update * (1 - update)
            d_reset = d_fresh * own * reset * (1 - reset)
            by_state = np.concatenate([d_update, d_reset, d_fresh * reset], axis=1)
            by_input = np.concatenate([d_update, d_reset, d_fresh], axis=1)
            d_state += before.T @ by_state
            d_in += x[t].T @ by_input
            d_bias += by_input.sum(axis=0)
            carried = d * update + by_state @ kernel.T
        grad |= {f"{way}.in": d_in, f"{way}.state": d_state, f"{way}.bias": d_bias}
    return loss, grad


class Adam:
    """Adam steps on a network's parameters."""

    def __init__(self, net: Params, rate: float):
        self.net, self.rate, self.n = net, rate, 0
        self.mean, self.square = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))

    def step(self, grad: Params) -> None:
        self.n += 1
        for k, g in grad.items():
            self.mean[k] = 0.9 * self.mean[k] + 0.1 * g
            self.square[k] = 0.99 * self.square[k] + 0.01 * g * g
            fair = self.mean[k] / (1 - 0.9**self.n), self.square[k] / (1 - 0.99**self.n)
            self.net[k] -= (self.rate * fair[0] / (np.sqrt(fair[1]) + 1e-7)).astype(np.float32)
