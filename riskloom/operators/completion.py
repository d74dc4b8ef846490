"""Filling gaps in numeric columns from the columns that go with them.

What is learned from the rows are columns-by-columns sums: every task adds up its
own rows in NumPy and Spark adds the tasks' sums.  The driver solves small
systems and never sees a row.  Fills depend on a row and its key alone, so a task
that runs again gives the same cells.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .quantiles import column_medians


def summed(df: DataFrame, cols: list[str], measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of what ``measure`` gives for a block of them (null cells are NaN).
    All blocks must give the same number of sums."""
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(measure(block.to_numpy("float64", na_value=np.nan)) for block in batches if len(block))
        if np.ndim(total):
            yield pd.DataFrame({"place": np.arange(len(total)), "total": total})

    found = df.select(*[F.col(c).cast("double") for c in cols]).mapInPandas(sums, "place int, total double") \
        .groupBy("place").agg(F.sum("total").alias("total")).toPandas()
    return found.sort_values("place")["total"].to_numpy()


def alike_columns(df: DataFrame, cols: list[str], most: int) -> np.ndarray:
    """A cluster label for each column, at most ``most`` different ones.  Columns are near when many rows
    have equal values in them, nulls counting as 0; average linkage joins the nearest."""
    def equal(x: np.ndarray) -> np.ndarray:
        x = np.nan_to_num(x)
        return np.concatenate([(x == x[:, [i]]).sum(axis=0) for i in range(x.shape[1])]).astype("float64")

    k = len(cols)
    counts = summed(df, cols, equal)
    distance = (counts.max(initial=0) - counts).reshape(k, k) if len(counts) else np.zeros((k, k))
    np.fill_diagonal(distance, np.inf)
    labels, sizes = np.arange(k), np.ones(k)
    for _ in range(k - most):
        a, b = sorted(divmod(int(distance.argmin()), k))
        distance[a] = distance[:, a] = (sizes[a] * distance[a] + sizes[b] * distance[b]) / (sizes[a] + sizes[b])
        distance[a, a] = distance[b] = distance[:, b] = np.inf
        sizes[a] += sizes[b]
        labels[labels == b] = a
    return np.unique(labels, return_inverse=True)[1]


@dataclass
class Regressions:
    """Chained regressions of columns on their nearest ones; each round's are one matrix."""

    center: np.ndarray
    scale: np.ndarray
    low: np.ndarray
    high: np.ndarray
    rounds: list[np.ndarray] = field(default_factory=list)

    def scaled(self, x: np.ndarray) -> np.ndarray:
        gaps = np.isnan(x)
        z = np.where(gaps, 0.0, (x - self.center) / self.scale)
        for weights in self.rounds:
            z = np.where(gaps, np.clip(weights[0] + z @ weights[1:], self.low, self.high), z)
        return z

    def filled(self, x: np.ndarray) -> np.ndarray:
        return np.where(np.isnan(x), self.center + self.scale * self.scaled(x), x)


def fit_regressions(df: DataFrame, cols: list[str], clusters: np.ndarray, nearest: int = 10, rounds: int = 3,
                    ridge: float = 1e-4) -> Regressions:
    """Regressions that fill each column's gaps from the ``nearest`` columns of its cluster.

    Gaps start at the column's exact median and stay there where nothing can predict them: in a column
    alone in its cluster, or one that never varies.  Fills keep to the range of the column's own values;
    a column without any value stays null.
    """
    stats = df.agg(*[f(F.col(c).cast("double")).alias(f"{name}{i}") for i, c in enumerate(cols) for name, f in
                     (("n", F.count), ("sd", F.stddev_samp), ("low", F.min), ("high", F.max))], F.count(F.lit(1)).alias("rows")).first()
    medians = column_medians(df, cols)

    def each(name: str) -> np.ndarray:
        return np.array([stats[f"{name}{i}"] for i in range(len(cols))], "float64")

    center = np.array([medians[c] for c in cols], "float64")
    scale = np.where(each("sd") > 0, each("sd"), 1.0)
    fits = Regressions(center, scale, np.nan_to_num((each("low") - center) / scale), np.nan_to_num((each("high") - center) / scale))

    def products(x: np.ndarray) -> np.ndarray:
        z = fits.scaled(x)
        return np.concatenate([z.sum(axis=0), (z.T @ z).ravel()])

    gaps = np.flatnonzero((each("n") > 0) & (each("n") < stats["rows"]))
    if not len(gaps):
        return fits
    k, sums = len(cols), summed(df, cols, products)
    covariance = sums[k:].reshape(k, k) / stats["rows"] - np.outer(sums[:k], sums[:k]) / stats["rows"] ** 2
    spread = np.sqrt(np.maximum(np.diag(covariance), 0))
    near = np.abs(np.divide(covariance, np.outer(spread, spread), out=np.zeros((k, k)), where=np.outer(spread, spread) > 1e-12))
    near[clusters[:, None] != clusters] = 0
    np.fill_diagonal(near, 0)
    sources = {int(i): [int(j) for j in np.argsort(-near[i], kind="stable")[:nearest] if near[i, j] > 0] for i in gaps}
    sources = {i: from_ for i, from_ in sources.items() if from_}

    def equations(x: np.ndarray) -> np.ndarray:
        z, out = np.column_stack([np.ones(len(x)), fits.scaled(x)]), []
        for i, from_ in sources.items():
            rows = z[~np.isnan(x[:, i])]
            given = rows[:, [0, *(j + 1 for j in from_)]]
            out.append((given.T @ np.column_stack([given, rows[:, i + 1]])).ravel())
        return np.concatenate(out)

    for _ in range(rounds if sources else 0):
        sums, weights, at = summed(df, cols, equations), np.zeros((k + 1, k)), 0
        for i, from_ in sources.items():
            m = len(from_) + 1
            system = sums[at:at + m * (m + 1)].reshape(m, m + 1)
            at += m * (m + 1)
            weights[[0, *(j + 1 for j in from_)], i] = np.linalg.solve(system[:, :m] + ridge * system[0, 0] * np.eye(m), system[:, m])
        fits.rounds.append(weights)
    return fits


def keyed_normals(seed: int, keys: np.ndarray, n: int) -> np.ndarray:
    """``n`` standard normal numbers for each key, the same wherever the key turns up."""
    def mixed(x: np.ndarray) -> np.ndarray:  # the finalizer of splitmix64
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))

    start = mixed(keys.astype("int64").view("uint64") + np.uint64(0x9E3779B97F4A7C15 * (seed + 1) % 2 ** 64))
    steps = np.uint64(0x9E3779B97F4A7C15) * np.arange(1, 2 * n + 1, dtype="uint64")
    u = ((mixed(start[:, None] + steps) >> np.uint64(11)).astype("float64") + 0.5) / 2.0 ** 53
    return np.sqrt(-2 * np.log(u[:, :n])) * np.cos(2 * np.pi * u[:, n:])


@dataclass
class JointNormal:
    """Means, spreads and correlations of columns, from which gaps are drawn."""

    mean: np.ndarray
    spread: np.ndarray
    correlation: np.ndarray

    def drawn(self, x: np.ndarray, keys: np.ndarray, seed: int) -> np.ndarray:
        """``x`` with each row's gaps drawn together, given the cells that the row has."""
        gaps = np.isnan(x)
        z = np.where(gaps, 0.0, (x - self.mean) / np.where(self.spread > 0, self.spread, 1.0))
        noise = keyed_normals(seed, keys, x.shape[1])
        patterns, of = np.unique(gaps, axis=0, return_inverse=True)
        for p, gap in enumerate(patterns):
            if gap.any():
                rows = np.flatnonzero(of.ravel() == p)
                weights = np.linalg.solve(self.correlation[np.ix_(~gap, ~gap)], self.correlation[np.ix_(~gap, gap)])
                left = self.correlation[np.ix_(gap, gap)] - self.correlation[np.ix_(gap, ~gap)] @ weights
                size, axes = np.linalg.eigh((left + left.T) / 2)
                z[np.ix_(rows, gap)] = z[np.ix_(rows, ~gap)] @ weights + (noise[np.ix_(rows, gap)] * np.sqrt(np.maximum(size, 0))) @ axes.T
        return np.where(gaps, self.mean + self.spread * z, x)


def fit_joint_normal(df: DataFrame, cols: list[str], shrink: float = 0.02) -> JointNormal:
    """Correlations over the rows that have both columns, drawn towards 0 by ``shrink`` and made consistent."""
    stats = df.agg(*[f(F.col(c).cast("double")).alias(f"{name}{i}") for i, c in enumerate(cols)
                     for name, f in (("mean", F.avg), ("sd", F.stddev_samp))]).first()
    k = len(cols)
    mean, spread = (np.array([stats[f"{name}{i}"] for i in range(k)], "float64") for name in ("mean", "sd"))
    spread = np.where(np.isnan(spread) & ~np.isnan(mean), 0.0, spread)
    scale = np.where(spread > 0, spread, 1.0)

    def products(x: np.ndarray) -> np.ndarray:
        has = (~np.isnan(x)).astype("float64")
        z = np.where(has > 0, (x - mean) / scale, 0.0)
        return np.concatenate([m.ravel() for m in (has.T @ has, z.T @ has, (z * z).T @ has, z.T @ z)])

    sums = summed(df, cols, products)
    n, one, square, both = sums.reshape(4, k, k) if len(sums) else np.zeros((4, k, k))
    n = np.maximum(n, 1)
    own = square / n - (one / n) ** 2
    scales = np.sqrt(np.maximum(own * own.T, 0))
    found = np.divide(both / n - one * one.T / n ** 2, scales, out=np.zeros((k, k)), where=scales > 1e-9)
    np.fill_diagonal(found, 1.0)
    size, axes = np.linalg.eigh(np.clip((found + found.T) / 2, -1, 1))
    found = (axes * np.maximum(size, 0)) @ axes.T
    width = np.sqrt(np.maximum(np.diag(found), 1e-12))
    return JointNormal(mean, spread, (1 - shrink) * found / np.outer(width, width) + shrink * np.eye(k))
