"""A character tagger: bidirectional LSTM with CRF transitions, in numpy.

Arrays are time first: ``codes[t, b]`` is character t of window b.
"""

from __future__ import annotations

import numpy as np

ALPHABET, EMBEDDED, HIDDEN = 128, 12, 16


def char_codes(text: str) -> np.ndarray:
    """One code for each character: lower-case ASCII, one digit, one other letter."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    points = np.where((points >= 65) & (points <= 90), points + 32, points)
    return np.where((points >= 48) & (points <= 57), 48, np.minimum(points, ALPHABET - 1)).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _lstm(x, w, u, b):
    """Hidden states for inputs ``x``, and what the backward pass needs."""
    steps, batch, _ = x.shape
    gates, h, c = x @ w + b, np.zeros((batch, HIDDEN), x.dtype), np.zeros((batch, HIDDEN), x.dtype)
    hs, cs, acts = np.zeros((steps + 1, *h.shape), x.dtype), np.zeros((steps + 1, *h.shape), x.dtype), np.empty_like(gates)
    for t in range(steps):
        a = gates[t] + h @ u
        a[:, :3 * HIDDEN] = _sigmoid(a[:, :3 * HIDDEN])
        a[:, 3 * HIDDEN:] = np.tanh(a[:, 3 * HIDDEN:])
        i, f, o, g = np.split(a, 4, axis=1)
        c = f * c + i * g
        h = o * np.tanh(c)
        acts[t], hs[t + 1], cs[t + 1] = a, h, c
    return hs, cs, acts


def _lstm_back(x, w, u, hs, cs, acts, dh_out):
    """Gradients of inputs and weights, given those of the hidden states."""
    da, dh, dc = np.empty_like(acts), np.zeros_like(hs[0]), np.zeros_like(cs[0])
    for t in reversed(range(len(x))):
        i, f, o, g = np.split(acts[t], 4, axis=1)
        dh = dh + dh_out[t]
        tc = np.tanh(cs[t + 1])
        dc = dc + dh * o * (1 - tc * tc)
        da[t] = np.concatenate([dc * g * i * (1 - i), dc * cs[t] * f * (1 - f), dh * tc * o * (1 - o), dc * i * (1 - g * g)], axis=1)
        dc, dh = dc * f, da[t] @ u.T
    flat = da.reshape(-1, da.shape[2])
    return da @ w.T, x.reshape(-1, x.shape[2]).T @ flat, hs[:-1].reshape(-1, HIDDEN).T @ flat, flat.sum(axis=0)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class Tagger:
    def __init__(self, tags: int, seed: int = 5):
        rng = np.random.default_rng(seed)

        def weights(*shape):
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.p = {"embed": weights(ALPHABET, EMBEDDED) * 3, "out": weights(2 * HIDDEN, tags), "bias": np.zeros(tags, np.float32),
                  "moves": np.zeros((tags, tags), np.float32)}
        for side in "fb":
            self.p |= {"w" + side: weights(EMBEDDED, 4 * HIDDEN), "u" + side: weights(HIDDEN, 4 * HIDDEN), "b" + side: np.zeros(4 * HIDDEN, np.float32)}

    def _forward(self, codes):
        p, x = self.p, self.p["embed"][codes]
        ahead, back = _lstm(x, p["wf"], p["uf"], p["bf"]), _lstm(x[::-1], p["wb"], p["ub"], p["bb"])
        both = np.concatenate([ahead[0][1:], back[0][1:][::-1]], axis=2)
        return x, ahead, back, both, both @ p["out"] + p["bias"]

    def emissions(self, codes: np.ndarray) -> np.ndarray:
        return self._forward(codes)[-1]

    def loss(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tag sequences, and its gradients."""
        p, (x, ahead, back, both, emit) = self.p, self._forward(codes)
        steps, batch, k = emit.shape
        moves = p["moves"]
        alpha, beta = np.empty_like(emit), np.zeros_like(emit)
        alpha[0] = emit[0]
        for t in range(1, steps):
            alpha[t] = _log_sum(alpha[t - 1][:, :, None] + moves, 1) + emit[t]
        for t in reversed(range(steps - 1)):
            beta[t] = _log_sum(moves + (emit[t + 1] + beta[t + 1])[:, None, :], 2)
        total = _log_sum(alpha[-1], 1)
        cols = np.arange(batch)
        d_emit = np.exp(alpha + beta - total[None, :, None])
        picked = np.take_along_axis(emit, tags[:, :, None], 2).sum() + moves[tags[:-1], tags[1:]].sum()
        np.put_along_axis(d_emit, tags[:, :, None], np.take_along_axis(d_emit, tags[:, :, None], 2) - 1, 2)
        d_moves = np.exp(alpha[:-1, :, :, None] + moves + (emit[1:] + beta[1:])[:, :, None, :] - total[None, :, None, None]).sum(axis=(0, 1))
        np.subtract.at(d_moves, (tags[:-1].ravel(), tags[1:].ravel()), 1)
        d_emit /= batch
        d_both = d_emit @ p["out"].T
        dx_f, wf, uf, bf = _lstm_back(x, p["wf"], p["uf"], *ahead, d_both[:, :, :HIDDEN])
        dx_b, wb, ub, bb = _lstm_back(x[::-1], p["wb"], p["ub"], *back, d_both[::-1, :, HIDDEN:])
        embed = np.eye(ALPHABET, dtype=x.dtype)[codes.ravel()].T @ (dx_f + dx_b[::-1]).reshape(-1, EMBEDDED)
        grads = {"embed": embed, "out": both.reshape(-1, 2 * HIDDEN).T @ d_emit.reshape(-1, k), "bias": d_emit.sum(axis=(0, 1)),
                 "moves": d_moves / batch, "wf": wf, "uf": uf, "bf": bf, "wb": wb, "ub": ub, "bb": bb}
        return float(total.sum() - picked) / len(cols), grads

    def fit(self, codes: np.ndarray, tags: np.ndarray, steps: int = 160, batch: int = 64, rate: float = 0.02, seed: int = 6) -> float:
        """Adam steps over random batches; the last batch's loss."""
        rng, loss = np.random.default_rng(seed), 0.0
        mean, square = ({n: np.zeros_like(v) for n, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            pick = rng.integers(0, codes.shape[1], batch)
            loss, grads = self.loss(codes[:, pick], tags[:, pick])
            scale = min(1.0, 5.0 / (1e-9 + np.sqrt(sum(float((g * g).sum()) for g in grads.values()))))
            now = rate * (1 - step / (steps + 1))
            for n, g in grads.items():
                mean[n] = 0.9 * mean[n] + 0.1 * scale * g
                square[n] = 0.99 * square[n] + 0.01 * (scale * g) ** 2
                self.p[n] -= (now * mean[n] / (1 - 0.9 ** step) / (np.sqrt(square[n] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
        return loss

    def decode(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best tag sequence of each window, and all emissions."""
        emit, moves = self.emissions(codes), self.p["moves"]
        best, steps = emit[0], len(emit)
        back = np.zeros(emit.shape, np.int64)
        for t in range(1, steps):
            ways = best[:, :, None] + moves
            back[t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + emit[t]
        tags = np.empty(codes.shape, np.int64)
        tags[-1] = best.argmax(axis=1)
        for t in reversed(range(1, steps)):
            tags[t - 1] = np.take_along_axis(back[t], tags[t][:, None], 1)[:, 0]
        return tags, emit
