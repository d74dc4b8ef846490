"""A tied-weight autoencoder trained with distributed full-batch gradients.

Rows are standardised and packed once, each into a single binary value, so that an epoch
does not move hundreds of columns cell by cell.  Each epoch, every partition computes the
gradient of the squared reconstruction error over its rows and emits it as one row; the per-partition gradients (model-sized, not data-sized) are
summed and RMSProp updates the weights, which are shipped with the next
epoch's tasks.  Encoding is then a per-partition map.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .moments import column_moments


def _init(dims: list[int], seed: int) -> list[np.ndarray]:
    rng = np.random.default_rng(seed)
    params = []
    for a, b in zip(dims[:-1], dims[1:]):
        params += [rng.normal(0, np.sqrt(1.0 / a), size=(a, b)), np.zeros(b), np.zeros(a)]
    return params


def _forward(x, params):
    n_layers = len(params) // 3
    hs = [x]
    for i in range(n_layers):
        w, b, _ = params[3 * i: 3 * i + 3]
        hs.append(np.tanh(hs[-1] @ w + b))
    outs = [hs[-1]]
    for i in reversed(range(n_layers)):
        w, _, c = params[3 * i: 3 * i + 3]
        z = outs[-1] @ w.T + c
        outs.append(z if i == 0 else np.tanh(z))
    return hs, outs


def _gradients(x, params):
    """Gradients of the summed squared reconstruction error, and the error."""
    n_layers = len(params) // 3
    hs, outs = _forward(x, params)
    grads = [np.zeros_like(p) for p in params]
    # outs[0] = h_L, outs[s] is the decoder output of layer i = n_layers - s
    recon = outs[-1]
    loss = float(((recon - x) ** 2).sum())
    dz = 2 * (recon - x)                       # output layer is linear
    for i in range(n_layers):                  # decoder, from the output inwards
        w = params[3 * i]
        o_in = outs[n_layers - 1 - i]          # input to decoder layer i
        grads[3 * i + 2] += dz.sum(0)
        grads[3 * i] += dz.T @ o_in
        d_in = dz @ w
        dz = d_in * (1 - o_in ** 2) if i + 1 < n_layers else d_in
    dh = dz                                    # gradient at the code h_L
    for i in reversed(range(n_layers)):        # encoder
        w = params[3 * i]
        da = dh * (1 - hs[i + 1] ** 2)
        grads[3 * i + 1] += da.sum(0)
        grads[3 * i] += hs[i].T @ da
        dh = da @ w.T
    return grads, loss


def standardised_rows(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """``(key, x)``: z-scores with the sample std, as packed doubles.  A missing value, and any value of a column
    without spread, is 0."""
    moments = column_moments(df, cols)
    mean = np.array([np.nan if moments[c].mean is None else moments[c].mean for c in cols])
    std = np.array([moments[c].std or np.nan for c in cols])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.empty((batch.num_rows, len(cols)))
            for i, column in enumerate(batch.columns[1:]):
                x[:, i] = column.to_numpy(zero_copy_only=False)
            x = np.nan_to_num((x - mean) / std)
            yield pa.RecordBatch.from_pydict({key: batch.column(0).cast(pa.int64()), "x": pa.array([row.tobytes() for row in x], pa.binary())})

    return df.select(key, *cols).mapInArrow(packed, f"{key} long, x binary")


def _unpacked(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("x").to_pylist())).reshape(batch.num_rows, -1)


def train_autoencoder(rows: DataFrame, width: int, dims: list[int], epochs: int = 5, lr: float = 1e-3,
                      seed: int = 11) -> tuple[list[np.ndarray], list[float]]:
    """Fit on :func:`standardised_rows` of ``width`` columns; returns weights and losses."""
    params = _init([width] + dims, seed)
    cache = [np.zeros_like(p) for p in params]
    losses = []
    data = rows.select("x")
    n_rows = data.count()
    for _ in range(epochs):
        current = [p.copy() for p in params]

        def part(batches, current=current):
            total, loss = None, 0.0
            for batch in batches:
                if not batch.num_rows:
                    continue
                g, lval = _gradients(_unpacked(batch), current)
                total = g if total is None else [a + b for a, b in zip(total, g)]
                loss += lval
            if total is None:
                return
            flat = np.concatenate([t.ravel() for t in total])
            yield pa.RecordBatch.from_pydict({"grad": [flat.tobytes()], "loss": [loss]})

        sums = data.mapInArrow(part, "grad binary, loss double").collect()
        flat = sum((np.frombuffer(r["grad"], dtype="float64") for r in sums), np.zeros(sum(p.size for p in params))) / max(n_rows, 1)
        losses.append(sum(r["loss"] for r in sums) / max(n_rows, 1))
        offset = 0
        for i, p in enumerate(params):
            g = flat[offset: offset + p.size].reshape(p.shape)
            offset += p.size
            cache[i] = 0.9 * cache[i] + 0.1 * g * g
            params[i] = p - lr * g / (np.sqrt(cache[i]) + 1e-8)
    return params, losses


def encode(rows: DataFrame, key: str, params: list[np.ndarray]) -> DataFrame:
    """key, code_1..code_m and reconstruction_error per row of :func:`standardised_rows`."""
    names = [f"code_{i + 1}" for i in range(params[-3].shape[1])]

    def part(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _unpacked(batch)
            hs, outs = _forward(x, params)
            yield pa.RecordBatch.from_pydict({key: batch.column(key), **dict(zip(names, hs[-1].T.copy(), strict=True)),
                                              "reconstruction_error": ((outs[-1] - x) ** 2).mean(1)})

    return rows.mapInArrow(part, ", ".join([f"{key} long", *[f"{c} double" for c in names], "reconstruction_error double"]))
