"""Gram joins against all pairs, on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np

from riskloom.llm import gram_join as module
from riskloom.llm.gram_join import GramIndex, gram_join, sampled_overlap

SCHEMA = "doc_id long, text string, gram string, sample string, class string"


def made_rows() -> list[tuple]:
    """Made-up texts: chains of ever more changed copies, a passage that many share, odd rows."""
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(400)]
    passage, rows = rng.choices(words, k=60), []
    for i in range(40):
        text = rng.choices(words, k=rng.choice([3, 8, 40, 90, 300]))
        text = text[:20] + passage + text[20:] if i % 4 == 0 else text
        for j in range(6):
            rows.append((1000 - 10 * i - j, " ".join(text)))
            for _ in range(max(1, len(text) // 90)):
                text = list(text)
                text[rng.randrange(len(text))] = f"changed{i}{j}"
    return rows + [(2000, None), (2001, ""), (2002, " \n"), (2003, "one"), (2004, "ONE"), (2005, "word " * 2_000), (2005, "word " * 2_000),
                   (2005, "another text with this id"), (None, "no id here but words"), (None, "No id here but words")]


def components(rows: list[tuple], percent: int) -> list[tuple]:
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    return sorted(((i, len(s), least[g]) for (i, _), s, g in zip(rows, sets, group, strict=True)), key=str)


def test_components_match_all_pairs(spark, monkeypatch):
    rows = made_rows()
    docs = spark.createDataFrame([(*r, "clash", "clash", "clash") for r in rows], SCHEMA).repartition(3)
    wanted = components(rows, 85)
    assert sorted(map(tuple, gram_join(docs).collect()), key=str) == wanted
    # lists and families in many small blocks
    for name in ("LIST_BLOCK", "FAMILY_BLOCK"):
        monkeypatch.setattr(module, name, 2)
    assert sorted(map(tuple, gram_join(docs).collect()), key=str) == wanted


def test_no_documents_give_no_rows(spark):
    assert gram_join(spark.createDataFrame([], SCHEMA)).count() == 0


def test_search_finds_the_sets_with_enough_common_grams(monkeypatch):
    monkeypatch.setattr(module, "PROBES", 8)
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 60, rng.integers(1, 50)).astype(np.uint64)) for _ in range(80)]
    index = GramIndex(sets)
    for i in range(len(sets)):
        both = np.array([len(np.intersect1d(sets[i], s)) for s in sets])
        for least in range(1, len(sets[i]) + 1):
            found, count = index.search(i, least)
            assert np.array_equal(found, np.flatnonzero(both >= least)) and np.array_equal(count, both[found])


def test_samples_of_linked_sets_share_enough():
    assert sampled_overlap(85) < sampled_overlap(95) < 64
    assert sampled_overlap(100) == 64
