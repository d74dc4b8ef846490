"""Codebook compression against plain k-means in whole numbers, on made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from riskloom.llm.vector_codes import CoverTree, compress, squared_distances

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, entries string, error string"


def made_vectors() -> list[tuple]:
    rng = random.Random(8)
    rows = [(i, [rng.gauss(i % 5, 0.3) for _ in range(8)], i % 3 or None) for i in range(400)]
    rows += [(i + 400, rows[7][1], 1) for i in range(50)]  # copies
    rows += [(900, None, 1), (901, [1.0, None, 2.0], 1), (902, [float("nan")] * 8, 2), (903, [float("inf")] * 8, 2),
             (904, [], 2), (905, [3.0], 2), (906, [1e30] * 8, 9), (7, rows[7][1], 1)]
    return rows


def plain(rows: list[tuple], parts: int, entries: int, rounds: int, width: int) -> dict:
    kept = []
    for i, v, label in rows:
        if v is not None and all(x is not None and math.isfinite(x) for x in v):
            whole = [max(-(1 << 22), min(1 << 22, math.floor(256 * float(np.float32(x))))) for x in v]
            kept.append((i, whole + [0] * (parts * width - len(v)), label))
    kept.sort(key=lambda r: r[:2])
    x = np.array([v for _, v, _ in kept]).reshape(len(kept), parts, width)
    books = x[:entries].copy()
    for last in [False] * rounds + [True]:
        gaps = ((x[:, None] - books[None]) ** 2).sum(axis=3)
        codes = gaps.argmin(axis=1)
        if last:
            return {"rows": sorted((i, codes[n].tolist(), int(gaps.min(axis=1)[n].sum())) for n, (i, _, _) in enumerate(kept)), "books": books}
        for p in range(parts):
            for e in range(len(books)):
                own = x[codes[:, p] == e, p]
                if len(own):
                    books[e, p] = own.sum(axis=0) // len(own)


@pytest.mark.parametrize("entries", [16, 1_000])
def test_codes_match_plain_k_means(spark, entries):
    rows = made_vectors()
    df = spark.createDataFrame([(*r, "clash", "clash", "clash") for r in rows], SCHEMA).repartition(3)
    coded, books = compress(df, parts=4, entries=entries, rounds=3)
    wanted = plain(rows, 4, entries, 3, 2)
    assert sorted((r["vec_id"], r["entries"], r["error"]) for r in coded.collect()) == wanted["rows"]
    assert np.array_equal(books.swapaxes(0, 1), wanted["books"])


def test_no_vectors_give_no_codes(spark):
    coded, books = compress(spark.createDataFrame([(1, None, 1, "", "", "")], SCHEMA))
    assert coded.count() == 0 and books.shape[1] == 0


def test_tree_takes_whole_nodes_and_keeps_the_nearest_entry():
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.integers(-9, 9, (2_000, 3)) + 1_000 * k for k in range(3)])
    entries = np.array([[0, 0, 0], [1_000, 1_000, 1_000], [2_000, 2_000, 2_000], [2_000, 2_000, 2_000]], float)
    tree = CoverTree.build(points)
    labels, sums, counts = tree.nearest(entries)
    assert np.array_equal(labels, squared_distances(tree.points, entries).argmin(axis=1)) and counts[3] == 0
    assert np.array_equal(sums[1], points[2_000:4_000].sum(axis=0))
    assert np.array_equal(points[tree.order], tree.points)
    for start, end, radius in zip(tree.start, tree.end, tree.radius, strict=True):
        assert np.sqrt(((tree.points[start:end] - tree.points[start]) ** 2).sum(axis=1)).max() <= radius + 1e-9
