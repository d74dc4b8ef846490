"""URL rules, exact search, components, SentencePiece ids, personal data and the pipeline."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
import sentencepiece

from riskloom.llm.components import connected_components
from riskloom.llm.personal_data import KINDS, Tagger, all_spans, find_personal_data, pattern_spans, redact, respelled, train_tagger, training_places
from riskloom.llm.pieces import Pieces, decode_pieces, encode_pieces, load_pieces
from riskloom.llm.top_k import top_k
from riskloom.llm.url_rules import UrlRule, alias_links, judge_urls

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_components_match_a_plain_search(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(1_000, i) for i in range(1_001, 1_200)] + [(i, i + 1) for i in range(2_000, 2_060)]
    edges += [(5, None), (7, 7)]
    least = {}
    for a, b in edges * 62:
        if b is not None and a != b:
            m = min(least.get(a, a), least.get(b, b))
            least[a] = least[b] = m
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b")
    assert {r["node"]: r["component"] for r in got.collect()} == least
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_blocks_reach_aliases_but_not_allowed_pages(spark):
    rules = [UrlRule("allow", "org", "/"), UrlRule("block", "bad.com", "/x"), UrlRule("allow", "bad.com", "/x/ok")]
    canonical = '<html><link href="{}" rel="canonical">'
    refresh = '<meta http-equiv="refresh" content="0; url={}">'
    pages = [(1, "http://bad.com/x1", None), (2, "https://mirror.net/a?b=1", canonical.format("https://bad.com/x1")), (3, "http://third.net/", refresh.format("//mirror.net/a?b=1")),
             (4, "http://free.org/p", canonical.format("http://bad.com/x1")), (5, "http://other.net/a", canonical.format("/b")), (6, None, None), (7, "no address", "x"),
             (8, "HTTP://WWW.BAD.com?x", ""), (9, "http://notbad.com/x", None), (10, "http://bad.com/x/ok/1#top", None), (1, "http://bad.com/x1", None), (11, "http://unseen.net/", canonical.format("http://bad.com/x9"))]
    table = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, host string")
    got = sorted((r["page_id"], r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(table, rules, alias_links(table)).fillna("-", "rule").collect())
    assert got == sorted([
        (1, "bad.com", "/x1", "bad.com/x", "block"), (1, "bad.com", "/x1", "bad.com/x", "block"), (2, "mirror.net", "/a", "-", "block"), (3, "third.net", "/", "-", "block"),
        (4, "free.org", "/p", "org/", "allow"), (5, "other.net", "/a", "-", "allow"), (6, "", "", "-", "allow"), (7, "", "", "-", "allow"), (8, "www.bad.com", "", "-", "allow"),
        (9, "notbad.com", "/x", "-", "allow"), (10, "bad.com", "/x/ok/1", "bad.com/x/ok", "allow"), (11, "unseen.net", "/", "-", "block")])
    assert judge_urls(table.limit(0), rules, alias_links(table.limit(0))).count() == 0


def test_aliases_are_found_behind_entities_and_dot_segments(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [(1, "http://a.net/x/y/page?n=1", link.format("../../bad/p?a=1&amp;b=2")), (2, "http://a.net/bad/p?a=1&b=2", None),
             (3, "http://b.net/q", link.format("http://a.net/./x/.././../bad/p?a=1&#38;b=2")), (4, "http://a.net/x/page", link.format("..")), (5, "http://c.net/", None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rules = [UrlRule("block", "a.net", "/bad/")]
    blocked = {r["page_id"] for r in judge_urls(table, rules, alias_links(table)).where("verdict = 'block'").collect()}
    assert blocked == {1, 2, 3}
    assert ("a.net/x/page", "a.net/") in {tuple(r) for r in alias_links(table).collect()}


def test_top_k_matches_scoring_every_row(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.standard_normal(8)]) for i in range(400)] + [(400 + i, [1.0] * 8) for i in range(60)]
    rows += [(600, None), (620, [math.nan] * 8), (640, [1.0, None] * 4), (None, [1.0] * 8), (660, [math.inf] + [0.0] * 7), (680, [2.0, 1.0])]
    ints = {i: [math.floor(64 * float(np.float32(x))) for x in v] + [0] * (8 - len(v)) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    want = {}
    for q in (i for i in ints if i % 20 == 0):
        ranked = sorted((-sum(a * b for a, b in zip(ints[q], v)), i) for i, v in ints.items() if i != q)[:20]
        want |= {(q, n): (i, -s) for n, (s, i) in enumerate(ranked, 1)}
    table = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<float>, score string")
    assert {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in top_k(table, "vec_id % 20 = 0").collect()} == want
    assert top_k(table.where("vec_id < 3"), "vec_id % 20 = 0").count() == 2
    assert top_k(table.limit(0), "vec_id % 20 = 0").count() == 0


def test_piece_ids_match_the_library_and_come_back(spark):
    texts = ["Plain words, and more.", "  two  spaces   ", "日本語 𝒳 \x00 ñ̀", "", None, "aaaaaaaaaaaaaaaa ----====", "line\n\tbreak", "x" * 3_000, "Plain words, and more."]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = encode_pieces(docs, MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    assert {r["doc_id"]: r["ids"] for r in encoded.collect()} == {i: library.encode(t or "") for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["text"] for r in decode_pieces(encoded, MODEL).collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert encode_pieces(docs.limit(0), MODEL).count() == 0


def test_unigram_paths_have_the_best_score():
    vocabulary = {"a": -2.0, "b": -2.5, "c": -3.0, "ab": -3.1, "bc": -4.0, "abc": -6.5, "ca": -4.9, "▁": -1.0, "▁a": -2.2}
    pieces = Pieces(list(vocabulary), list(vocabulary.values()), set(), {}, merging=False)

    def best(text):
        return max(((vocabulary[text[:n]] + best(text[n:])) for n in range(1, len(text) + 1) if text[:n] in vocabulary), default=0.0 if not text else -math.inf)

    rng = random.Random(1)
    for _ in range(200):
        text = "▁" + "".join(rng.choices("abc", k=rng.randint(0, 9)))
        path = [pieces.pieces[i] for i in pieces.best_path(text)]
        assert "".join(path) == text and math.isclose(sum(vocabulary[p] for p in path), best(text))


# Made-up persons and numbers.
PRIVATE = ["write to ann.lee7@mail3.example.com today", "host 10.20.30.250 is down", "paid with 4111 1111 1111 1111 again", "call +1 (415) 555-0123 at noon",
           "my new address bob_k@web.example.org works", "from 172.16.0.9 to here", "card 5500005555555559 expired", "ring +44 20 7946 0958 please"]


@pytest.fixture(scope="module")
def tagger():
    rng = random.Random(8)
    words = ["the", "word", "einen", "sehr", "para", "cosas", "nous", "avons", "it", "works", "la,", "und."]
    return train_tagger([" ".join([*rng.choices(words, k=9), text, *rng.choices(words, k=9)]) for text in PRIVATE * 25])


def test_patterns_find_the_usual_forms():
    assert [(s.kind, t[s.start:s.end]) for t in PRIVATE for s in pattern_spans(t)] == [
        ("email", "ann.lee7@mail3.example.com"), ("ip", "10.20.30.250"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (415) 555-0123"),
        ("email", "bob_k@web.example.org"), ("ip", "172.16.0.9"), ("card", "5500005555555559"), ("phone", "+44 20 7946 0958")]
    assert pattern_spans("300.1.1.1 4111111111111112 +123 a@b @ x@ @c.de") == []
    assert [tuple(s) for s in pattern_spans("a@b.c@d.e 1.2.3.4.5.6.7.8")][:1] == [("email", 0, 5)]


def test_tagger_gradients():
    rng = np.random.default_rng(0)
    model, codes, tags = Tagger(5), rng.integers(0, 128, (7, 3)), rng.integers(0, 5, (7, 3))
    model.p = {n: v.astype(np.float64) for n, v in model.p.items()}
    _, grads = model.loss(codes, tags)
    for name in model.p:
        at = np.unravel_index(np.abs(grads[name]).argmax(), grads[name].shape)
        old, costs = model.p[name][at], []
        for step in (1e-5, -1e-5):
            model.p[name][at] = old + step
            costs.append(model.loss(codes, tags)[0])
        model.p[name][at] = old
        assert math.isclose((costs[0] - costs[1]) / 2e-5, grads[name][at], rel_tol=1e-3), name


def test_tagger_finds_respelled_data_and_leaves_clean_texts(tagger):
    rng, found, total = np.random.default_rng(11), 0, 0
    for text in PRIVATE * 6:
        span = pattern_spans(text)[0]
        other = respelled(span.kind, text[span.start:span.end], rng)
        base, added = all_spans([f"einen sehr {text[:span.start]}{other}{text[span.end:]} la, und."], tagger)[0]
        start = 11 + span.start
        found += any((s.start, s.end) == (start, start + len(other)) for s in base + added)
        total += 1
    assert found >= 0.8 * total
    clean = ["Version 2.0 came out in 2024.", "It costs 1,299.00 in total, 15% less.", "no number here", "key 9f86d081884c7d659a2feaa0c55ad015", "at 12:45 we met @ home"]
    assert all(base + added == [] for base, added in all_spans(clean, tagger))


def test_long_respelled_addresses_are_found_at_every_offset(tagger):
    # made-up persons
    for address in ("christopher.montgomery [at] example [dot] com", "maximiliane.von.hohenstein-oberndorf.archive (at) mail (dot) research (dot) example (dot) org"):
        texts = [f"{lead}{'la und ' * 20}"[:n] + f" {address} sehr einen" for lead in ("", "room 7 ") for n in range(70)]
        got = all_spans(texts, tagger)
        assert [t for t, (base, added) in zip(texts, got, strict=True) if [t[s.start:s.end] for s in base + added] != [address]] == []


def test_addresses_are_found_in_any_case_and_in_words(tagger):
    # made-up persons
    for address in ("john.smith [AT] example [DOT] com", "john dot smith at example dot com", "John.Smith (At) Example (Dot) Com", "JOHN DOT SMITH AT EXAMPLE DOT COM",
                    "ann_lee{at}mail{dot}example{dot}org", "bob.ray at example dot net", "ann.lee <at> example.org"):
        for text in (f"einen sehr {address} la, und.", f"Write to {address}.", address, f"the word works: {address}, it works"):
            base, added = all_spans([text], tagger)[0]
            assert [text[s.start:s.end] for s in base + added] == [address], text
    clean = ["Look at the dot on the map.", "We met at noon (at home) and left.", "See more at example.com today.", "It stood at 5 dot 3 in 2019."]
    assert [t for t, (base, added) in zip(clean, all_spans(clean, tagger), strict=True) if base + added] == []


def test_training_places_hold_each_kind_however_rare(spark):
    # numbers before the made-up data, and many texts with numbers only
    texts = [f"{'in 2019 it works ' * 60}{text}" for text in PRIVATE] + [f"room {i} of 9" for i in range(3_000)]
    places = training_places(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), per_kind=2, others=50)
    kinds = [kind for kind, _ in places]
    assert {kind: kinds.count(kind) for kind in (*KINDS, "none")} == {"email": 2, "ip": 2, "card": 2, "phone": 2, "none": 50}
    assert all(kind in [s.kind for s in pattern_spans(part)] for kind, part in places if kind != "none")


def test_personal_data_in_odd_rows(spark, tagger):
    texts = [None, "", PRIVATE[0], "a " * 5_000 + PRIVATE[3], PRIVATE[0], "7" * 5_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["by_pattern"]] for r in find_personal_data(docs, tagger).collect()}
    assert got == {i: [tuple(s) for s in pattern_spans(t or "")] for i, t in enumerate(texts)}
    hidden = {r["doc_id"]: r["text"] for r in redact(docs, tagger).collect()}
    assert hidden[0] is None and hidden[1] == "" and hidden[2] == "write to [EMAIL] today" and hidden[3].endswith("call [PHONE] at noon")
    assert find_personal_data(docs.limit(0), tagger).count() == 0 and set(got[3][0][:1]) <= set(KINDS)


def test_pipeline_stages_keep_the_columns_and_clean_texts(spark, small_dir):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (-1, "", "en", None, 0), (-2, "short", None, "s", 5)], docs.schema)
    columns, ids = docs.columns, []
    docs = docs.union(odd)
    for _, stage in pipeline.STAGES:
        docs = stage(spark, docs, small_dir).cache()
        ids.append({r["doc_id"] for r in docs.select("doc_id").collect()})
        assert docs.columns == (columns if len(ids) < len(pipeline.STAGES) else ["doc_id", "ids"])
    assert ids[0] >= ids[1] == ids[2] >= ids[3] == ids[4] and len(ids[4]) > 100 and not ids[0] & {None, -1, -2}
    empty = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for _, stage in pipeline.STAGES[:4]:
        empty = stage(spark, empty, small_dir)
    assert empty.count() == 0


def test_junctions_agree_with_plain_merging():
    pieces, rng = load_pieces(MODEL), random.Random(8)
    whole = sorted({piece for _, (_, i) in pieces.automaton.iter("".join(pieces.ids)) for piece in [pieces.pieces[i]]})
    short = [p for p in whole if len(p) < 4]
    pairs = [(rng.choice(whole), rng.choice(whole)) for _ in range(3_000)] + [(rng.choice(short), rng.choice(short)) for _ in range(3_000)]
    pairs += [(a, a) for a in rng.sample(short, 500)]
    apart = [pieces.merged(a + b) == [a, b] for a, b in pairs]
    assert [pieces.stay_apart(a, b) for a, b in pairs] == apart
    assert 0 < sum(apart) < len(apart)
