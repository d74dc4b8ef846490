"""The source audit against a plain version, on made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter

from riskloom.llm.source_audit import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, n string, item string, rank string"


def made_rows() -> list[tuple]:
    """Made-up texts in a few languages; some words come in almost enough documents."""
    rng = random.Random(5)
    words = ["the", "Thermal", "therm", "thermals", "ÄRGER", "ärger", "日本語の長い言葉", "o'clock", "under_score", "x", "longwordthatgoeson" * 3,
             "longwordthatgoeson" * 3 + "s", *["".join(rng.choices("abc", k=rng.randint(1, 9))) for _ in range(60)]]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 25))), rng.choice(["en", "en", "de", None, ""]), rng.choice(["a", "b", "c", None, "ü"])) for i in range(400)]
    rows += [(900 + i, None, "en", "empty") for i in range(3)] + [(910, "rare", "xx", "a"), (911, "", "xx", "b")]
    return rows + rows[:5]


def plain(rows: list[tuple], least: int, best: int) -> list[tuple]:
    docs = [(lang or "", source or "", re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
            for _, text, lang, source in rows]
    out = []
    for lang in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == lang]
        seen = Counter(t for _, _, terms in own for t in set(terms))
        kept = {t for t, n in seen.items() if n >= least}

        def shares(terms: list[str], kept=kept) -> dict:
            n = Counter(t for t in terms if t in kept)
            return {t: (1 + 10**9 * (n[t] + 5) // (n.total() + 5 * len(kept)), n[t]) for t in kept}

        usual = shares([t for _, _, terms in own for t in terms])
        groups = {s: shares([t for _, source, terms in own if source == s for t in terms]) for s in {d[1] for d in own}}
        for source, mine in groups.items():
            pairs = [(-sum(abs(mine[t][0] - other[t][0]) for t in kept), item.encode()) for item, other in groups.items() if item != source]
            terms = [(usual[t][0] - mine[t][0], t.encode()) for t in kept if mine[t][1] and mine[t][0] > usual[t][0]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:best])):
                out += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


def test_divergence_matches_a_plain_count(spark):
    rows = made_rows()
    docs = spark.createDataFrame([(*r, "clash", "clash", "clash") for r in rows], SCHEMA).repartition(4)
    got = source_divergence(docs, least=30, best=5)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == plain(rows, 30, 5)


def test_no_documents_give_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
