"""The profile autoencoder's arithmetic in NumPy: forward, backward and Adam.

Encoder d -> 128 -> 64 -> 32, decoder 32 -> 64 -> 128 -> d, ReLU after every
layer but the 32-unit code and the output, dropout 0.2 after the first
layer in training only. Loss is the Smooth L1 (Huber, beta 1) mean over all
elements. Adam adds the L2 weight decay to the gradient. Everything runs in
float64 on the rows of one shard; the Spark jobs in
:mod:`peerlens.operators.training` distribute the shards and average them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

HIDDEN = (128, 64)
CODE_SIZE = 32
DROPOUT = 0.2
# Index of the layer after whose activation dropout applies, and of the code layer.
DROPOUT_LAYER = 0
CODE_LAYER = 2


def layer_sizes(d: int) -> list[tuple[int, int]]:
    """(fan_in, fan_out) of the six dense layers."""
    widths = [d, *HIDDEN, CODE_SIZE, *reversed(HIDDEN), d]
    return list(zip(widths[:-1], widths[1:]))


def relu_after(index: int, n_layers: int) -> bool:
    return index not in (CODE_LAYER, n_layers - 1)


def parameter_count(d: int) -> int:
    return sum(i * o + o for i, o in layer_sizes(d))


def init_params(d: int, seed: int) -> list[np.ndarray]:
    """Weights and biases, uniform in +/- 1/sqrt(fan_in), as [W0, b0, W1, b1, ...]; W is (out, in)."""
    rng = np.random.default_rng([seed, 0x5EED])
    params: list[np.ndarray] = []
    for fan_in, fan_out in layer_sizes(d):
        bound = 1.0 / np.sqrt(fan_in)
        params.append(rng.uniform(-bound, bound, size=(fan_out, fan_in)))
        params.append(rng.uniform(-bound, bound, size=(fan_out,)))
    return params


def forward(params: list[np.ndarray], x: np.ndarray, dropout_rng: np.random.Generator | None = None):
    """Run the network; returns (code, output, cache). Dropout is active only with ``dropout_rng``."""
    n_layers = len(params) // 2
    h = x
    cache = []
    code = None
    for i in range(n_layers):
        w, b = params[2 * i], params[2 * i + 1]
        z = h @ w.T + b
        a = np.maximum(z, 0.0) if relu_after(i, n_layers) else z
        mask = None
        if i == DROPOUT_LAYER and dropout_rng is not None:
            mask = (dropout_rng.random(a.shape) >= DROPOUT) / (1.0 - DROPOUT)
            a = a * mask
        cache.append((h, z, mask))
        h = a
        if i == CODE_LAYER:
            code = a
    return code, h, cache


def _dense(h: np.ndarray, w: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``h @ w.T + b``, added up in a fixed order: a row's result does not depend on the rows around it."""
    total = np.tile(b, (len(h), 1))
    for j in range(h.shape[1]):
        total += h[:, j, None] * w[:, j]
    return total


def encode(params: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    """The 32-value code of each row, dropout off; equal rows have equal codes."""
    return _run_layers(params, x, CODE_LAYER + 1)


def decode(params: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    """Each row as the whole network reproduces it, dropout off; equal rows have equal results."""
    return _run_layers(params, x, len(params) // 2)


def _run_layers(params: list[np.ndarray], h: np.ndarray, count: int) -> np.ndarray:
    for i in range(count):
        z = _dense(h, params[2 * i], params[2 * i + 1])
        h = np.maximum(z, 0.0) if relu_after(i, len(params) // 2) else z
    return h


def smooth_l1(output: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Element-wise Smooth L1: 0.5 e^2 where |e| < 1, else |e| - 0.5."""
    e = output - target
    a = np.abs(e)
    return np.where(a < 1.0, 0.5 * e * e, a - 0.5)


def loss_and_grads(params: list[np.ndarray], x: np.ndarray, dropout_rng: np.random.Generator | None):
    """Mean Smooth L1 loss of reconstructing ``x`` and its gradients."""
    _, out, cache = forward(params, x, dropout_rng)
    e = out - x
    loss = float(smooth_l1(out, x).mean())
    g = np.where(np.abs(e) < 1.0, e, np.sign(e)) / e.size
    n_layers = len(params) // 2
    grads: list[np.ndarray] = [np.empty(0)] * len(params)
    for i in range(n_layers - 1, -1, -1):
        h, z, mask = cache[i]
        if mask is not None:
            g = g * mask
        if relu_after(i, n_layers):
            g = g * (z > 0.0)
        grads[2 * i] = g.T @ h
        grads[2 * i + 1] = g.sum(axis=0)
        if i > 0:
            g = g @ params[2 * i]
    return loss, grads


@dataclass
class AdamState:
    """Adam moments and step count."""

    m: list[np.ndarray]
    v: list[np.ndarray]
    t: int = 0

    @classmethod
    def zeros_like(cls, params: list[np.ndarray]) -> "AdamState":
        return cls([np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0)


@dataclass(frozen=True)
class AdamSettings:
    lr: float = 1e-3
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-8
    weight_decay: float = 1e-5


def adam_step(params: list[np.ndarray], grads: list[np.ndarray], state: AdamState, s: AdamSettings) -> None:
    """One Adam update in place; weight decay is added to the gradient (L2, not decoupled)."""
    state.t += 1
    bc1 = 1.0 - s.beta1 ** state.t
    bc2 = 1.0 - s.beta2 ** state.t
    for p, g, m, v in zip(params, grads, state.m, state.v):
        g = g + s.weight_decay * p
        m *= s.beta1
        m += (1.0 - s.beta1) * g
        v *= s.beta2
        v += (1.0 - s.beta2) * g * g
        p -= (s.lr / bc1) * m / (np.sqrt(v) / np.sqrt(bc2) + s.eps)


@dataclass
class ShardResult:
    params: list[np.ndarray]
    state: AdamState
    rows: int
    weighted_loss: float = 0.0
    steps: int = field(default=0)


def _views(flat: np.ndarray, like: list[np.ndarray]) -> list[np.ndarray]:
    out, pos = [], 0
    for a in like:
        out.append(flat[pos : pos + a.size].reshape(a.shape))
        pos += a.size
    return out


def train_shard(
    params: list[np.ndarray],
    state: AdamState,
    x: np.ndarray,
    batch_size: int,
    rng: np.random.Generator,
    settings: AdamSettings,
) -> ShardResult:
    """One epoch over ``x`` (rows already in a canonical order) in shuffled mini-batches.

    Parameters, gradients and Adam moments live in flat buffers with one
    view per tensor, so an update is a few whole-vector operations; the
    arithmetic is the same as :func:`adam_step`.
    """
    p_flat = flatten(params)
    m_flat, v_flat = flatten(state.m), flatten(state.v)
    views = _views(p_flat, params)
    g_flat = np.empty_like(p_flat)
    g_views = _views(g_flat, params)
    t = state.t
    s = settings
    order = rng.permutation(x.shape[0])
    weighted = 0.0
    steps = 0
    for start in range(0, len(order), batch_size):
        batch = x[order[start : start + batch_size]]
        loss, grads = loss_and_grads(views, batch, rng)
        for gv, g in zip(g_views, grads):
            gv[...] = g
        t += 1
        bc1 = 1.0 - s.beta1 ** t
        bc2 = 1.0 - s.beta2 ** t
        g_flat += s.weight_decay * p_flat
        m_flat *= s.beta1
        m_flat += (1.0 - s.beta1) * g_flat
        v_flat *= s.beta2
        v_flat += (1.0 - s.beta2) * g_flat * g_flat
        p_flat -= (s.lr / bc1) * m_flat / (np.sqrt(v_flat) / np.sqrt(bc2) + s.eps)
        weighted += loss * batch.shape[0]
        steps += 1
    new_params = [v.copy() for v in views]
    new_state = AdamState(unflatten(m_flat, params), unflatten(v_flat, params), t)
    return ShardResult(new_params, new_state, x.shape[0], weighted, steps)


def flatten(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([a.ravel() for a in arrays])


def unflatten(flat: np.ndarray, like: list[np.ndarray]) -> list[np.ndarray]:
    out, pos = [], 0
    for a in like:
        out.append(flat[pos : pos + a.size].reshape(a.shape).copy())
        pos += a.size
    return out
