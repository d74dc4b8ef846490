"""Personal data in whole texts: patterns, and a tagger for other spellings.

Patterns find e-mail addresses, IP addresses, card and phone numbers in their
usual forms.  A character tagger (:mod:`.tagger`), trained on spans that the
patterns label and on respelled ones, adds the same data in forms that they do
not cover.  It reads overlapping windows around every digit, ``@`` and
spelled-out at sign: a span of these kinds always holds one.  Addresses with a
spelled-out dot are taken in any case; on others the tagger's score decides.  The windows' tags are
joined over the whole text before spans are cut, and of spans that overlap the
best-scored set without overlaps stays.
"""

from __future__ import annotations

import heapq
import random
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .tables import texts_of, written
from .tagger import Tagger, char_codes

KINDS = ("email", "ip", "card", "phone")
WIDTH, STEP, MARGIN = 64, 32, 20
SURE = 4.0  # mean log-odds from which the tagger alone decides on an unknown spelling
REACH = 320  # an e-mail address has up to 254 characters, and more when respelled
BATCH = 1_024

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# A digit, or an at sign in some spelling.  A plain "at" needs a spelled-out dot near it,
# or a dot or underscore in the word before: "look at example.com" is no address.
_NO_HOST = "(?!(?:the|an?|this|that|each|every|one|my|your|his|her|its|our|their|any|no|some) )"
ANCHOR = (r"[0-9@]|(?i:[\[({<] ?at ?[\])}>]|\bat +" + _NO_HOST + r"[a-z0-9-]+(?: +dot +| ?[\[({<] ?dot ?[\])}>] ?)[a-z0-9]|\bdot +[a-z0-9_-]+ +at +" + _NO_HOST + r"[a-z0-9-]"
          r"|[a-z0-9][._][a-z0-9]+ +at +[a-z0-9-]+\.[a-z]|[_-]at[_-][a-z0-9-]+(?:\.|[_-]dot[_-])[a-z])")
_ANCHOR = re.compile(ANCHOR)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def _byte_parts(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in re.findall("[0-9]+", text))


def _card_digits(text: str) -> bool:
    digits = re.sub("[^0-9]", "", text)
    return 13 <= len(digits) <= 19 and luhn(digits)


def _phone_digits(text: str) -> bool:
    return 9 <= len(re.sub("[^0-9]", "", text)) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Spans in their usual forms, by kind and start."""
    found, at, free = [], text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            found.append(Span("email", start, match.end()))
            free = match.end()
        at = text.find("@", max(at + 1, free))
    for kind, pattern, holds in (("ip", _IP, _byte_parts), ("card", _CARD, _card_digits), ("phone", _PHONE, _phone_digits)):
        found += [Span(kind, *m.span()) for m in pattern.finditer(text) if holds(m[0])]
    return found


def respelled(kind: str, text: str, rng: np.random.Generator) -> str:
    """The same datum in a form that the patterns do not match."""
    pick = lambda *forms: forms[rng.integers(len(forms))]
    if kind == "email":
        name, host = text.split("@", 1)
        at, dot = pick((" [at] ", " [dot] "), (" (at) ", " (dot) "), ("[at]", "[dot]"), ("(at)", "."), (" @ ", "."), (" at ", " dot "), (" at ", " dot "), ("{at}", "{dot}"))
        return (name.replace(".", dot) if rng.integers(2) else name) + at + host.replace(".", dot)
    if kind == "ip":
        return text.replace(".", pick("[.]", "(.)", "[dot]"))
    digits = re.sub("[^0-9]", "", text)
    if kind == "card":
        return pick(".", "/", "_").join(digits[i:i + 4] for i in range(0, len(digits), 4))
    area, mid, last = digits[-10:-7] or "555", digits[-7:-4], digits[-4:]
    return pick(f"({area}) {mid}-{last}", f"{area}-{mid}-{last}", f"{area}.{mid}.{last}", f"({area}) {mid} {last}")


def _harmless(rng: np.random.Generator) -> str:
    """Numbers and signs that are no personal data."""
    n = rng.integers(0, 10, 12)
    return (f"20{n[0]}{n[1]}-0{n[2]}-1{n[3]}", f"1{n[0]}:{n[1] % 6}{n[2]}:{n[3] % 6}{n[4]}", f"{n[0]},{n[1]}{n[2]}{n[3]}.{n[4]}{n[5]}", f"v{n[0]}.{n[1]}.{n[2]}",
            f"({n[0]}{n[1]}{n[2]})", "".join(map(str, n[:rng.integers(1, 9)])), f"{n[0]}{n[1]}%", "@ home", f"pp. {n[0]}{n[1]}-{n[2]}{n[3]}{n[4]}",
            "".join("0123456789abcdef"[i] for i in rng.integers(0, 16, 32)), f"ISBN 978-{n[0]}-{n[1]}{n[2]}{n[3]}-{n[4]}{n[5]}{n[6]}{n[7]}{n[8]}-{n[9]}",
            "(at last)", "@media", "@name", "at noon", f"{n[0]} @ {n[1]}.{n[2]}{n[3]}")[rng.integers(16)]


def train_tagger(texts: list[str], copies: int = 3, seed: int = 3) -> Tagger:
    """A tagger fitted to windows of ``texts`` around the spans that patterns label:
    as they stand, ``copies`` times respelled, and with harmless numbers instead."""
    rng, codes, tags = np.random.default_rng(seed), [], []

    def add(text: str, spans: list[Span], around: int) -> None:
        start = around - int(rng.integers(0, WIDTH))
        row, tag = np.zeros(WIDTH, np.int64), np.zeros(WIDTH, np.int64)
        low = max(0, start)
        part = char_codes(text[low:max(low, start + WIDTH)])
        row[low - start:low - start + len(part)] = part
        for kind, a, b in spans:
            tag[max(0, a - start):max(0, b - start)] = 2 + 2 * KINDS.index(kind)
            if 0 <= a - start < WIDTH:
                tag[a - start] -= 1
        codes.append(row)
        tags.append(tag)

    for text in texts:
        spans = pattern_spans(text)
        for kind, a, b in spans:
            left, right = text[max(0, a - WIDTH):a], text[b:b + WIDTH]
            if _ANCHOR.search(left + right):
                continue
            for other in [text[a:b], *(respelled(kind, text[a:b], rng) for _ in range(copies))]:
                # some stand at a text's start or end
                before, after = left if rng.integers(4) else "", right if rng.integers(4) else ""
                add(before + other + after, [Span(kind, len(before), len(before) + len(other))], len(before) + int(rng.integers(0, len(other))))
            for _ in range(copies):
                add(left + _harmless(rng) + right, [], len(left) + 2)
        others = [m.start() for m in _ANCHOR.finditer(text) if not any(s.start <= m.start() < s.end for s in spans)]
        for at in others[::16]:
            near = [s for s in spans if s.end > at - WIDTH and s.start < at + WIDTH]
            add(text, near, at)
    tagger = Tagger(1 + 2 * len(KINDS))
    if codes:
        tagger.fit(np.array(codes).T, np.array(tags).T)
    else:
        tagger.p["bias"][0] = 100.0  # no labelled span: nothing to add
    return tagger


# An address that the tagger found reaches over all words that dots join, however these
# are spelled; a sentence's stop is no part of it.
_AT = rf"(?: ?@ ?| ?[\[({{<] ?at ?[\])}}>] ?| +at +{_NO_HOST}|[_-]at[_-])"
_SPELLED_DOT = r"(?: ?[\[({<] ?dot ?[\])}>] ?| +dot +|[_-]dot[_-])"
_ADDRESS = re.compile(rf"(?<![\w.%+-])(?:(?!{_AT}|{_SPELLED_DOT})[\w.%+-])++(?:{_SPELLED_DOT}(?:(?!{_AT}|{_SPELLED_DOT})[\w.%+-])++){{0,20}}{_AT}"
                      rf"(?:(?!{_SPELLED_DOT})[\w-])++(?:(?:\.| \. |{_SPELLED_DOT})(?:(?!{_SPELLED_DOT})[\w-])++){{1,20}}", re.IGNORECASE)
# A spelled-out dot, or a dotted name before the at sign, leaves no doubt that it is one.
_CERTAIN = re.compile(rf"(?:.*{_SPELLED_DOT}|\w+[._]\w[\w.]*{_AT}).*[^\W\d_]{{2}}", re.IGNORECASE)
_FORMS = {
    "ip": re.compile(r"[0-9]{1,3}(?:[^0-9A-Za-z\s]{1,3}[0-9]{1,3}| ?[\[({<]? ?dot ?[\])}>]? ?[0-9]{1,3}){3}", re.IGNORECASE),
    "card": re.compile(r"[0-9](?:[ ._/-]?[0-9])+"),
    "phone": re.compile(r"\(?[0-9][0-9 ().-]+[0-9]"),
}
_HOLDS = {"ip": _byte_parts, "card": _card_digits, "phone": _phone_digits}


def regions(text: str) -> list[tuple[int, int]]:
    """The parts of a text that the tagger reads: each anchor with as much around it
    as a span can reach.  Every digit is an anchor, so numbers need little."""
    out: list[tuple[int, int]] = []
    for match in _ANCHOR.finditer(text):
        reach = MARGIN if match[0] in "0123456789" else REACH
        low, high = max(0, match.start() - reach), min(len(text), match.end() + reach)
        while out and low <= out[-1][1]:
            before = out.pop()
            low, high = min(low, before[0]), max(high, before[1])
        out.append((low, high))
    return out


def _best_apart(spans: dict[Span, float]) -> list[Span]:
    """The spans without overlaps that have the highest total score."""
    ordered = sorted(spans, key=lambda s: (s.end, s.start, s.kind))
    ends, best = np.array([s.end for s in ordered]), [(0.0, None, 0)]
    for i, span in enumerate(ordered):
        before = int(np.searchsorted(ends[:i], span.start, side="right"))
        take = best[before][0] + spans[span]
        best.append((take, span, before) if take > best[i][0] else (best[i][0], None, i))
    out, i = [], len(ordered)
    while i:
        _, span, before = best[i]
        out += [span] if span else []
        i = before
    return out


def _spans_in(text: str, kind: str, start: int, end: int, sure: float) -> list[Span]:
    """The data in a run of characters that the tagger gave one kind, with a mean score of ``sure``."""
    if kind == "email":
        low = max(0, start - REACH)
        near = [(m.start() + low, m.end() + low) for m in _ADDRESS.finditer(text[low:end + REACH])]
        if whole := [Span(kind, a, b) for a, b in near if a < end and b > start]:
            return whole
        if sure < SURE:
            return []
        # another spelling: whole words, if there is something on both sides of a sign or space
        while start > 0 and not text[start - 1].isspace() and not text[start].isspace():
            start -= 1
        while end < len(text) and not text[end].isspace() and not text[end - 1].isspace():
            end += 1
        word = text[start:end].strip(" \t\r\n.,;:!?")
        start = text.index(word, start)
        return [Span(kind, start, start + len(word))] if re.search(r"\w\W+\w", word) else []
    spelled = text[start:end]
    return [Span(kind, start, end)] if _FORMS[kind].fullmatch(spelled) and _HOLDS[kind](spelled) else []


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """What the tagger finds in each text.  The tags of overlapping windows are joined
    before spans are cut, each character's from a window that does not end near it."""
    found: list[dict[Span, float]] = [{} for _ in texts]
    parts = [(n, low, high) for n, text in enumerate(texts) for low, high in regions(text)]
    tags, scores = ([np.zeros(high - low, kind) for _, low, high in parts] for kind in (np.int8, np.float32))
    places = [(i, start) for i, (_, low, high) in enumerate(parts) for start in range(0, max(1, high - low - STEP), STEP)]
    for first in range(0, len(places), BATCH):
        some = places[first:first + BATCH]
        codes = np.zeros((WIDTH, len(some)), np.int64)
        for b, (i, start) in enumerate(some):
            n, low, _ = parts[i]
            row = char_codes(texts[n][low + start:low + start + WIDTH])
            codes[:len(row), b] = row
        best, emit = tagger.decode(codes)
        score = emit.max(axis=2) - emit[:, :, 0]
        for b, (i, start) in enumerate(some):
            skip = (WIDTH - STEP) // 2 if start else 0
            room = len(tags[i]) - start
            tags[i][start + skip:start + WIDTH] = best[skip:room, b]
            scores[i][start + skip:start + WIDTH] = score[skip:room, b]
    for (n, low, high), tag, score in zip(parts, tags, scores, strict=True):
        for match in _ADDRESS.finditer(texts[n][low:high]):
            if _CERTAIN.fullmatch(match[0]):
                found[n][Span("email", low + match.start(), low + match.end())] = float(len(match[0]))
        kinds = (tag + 1) // 2
        cuts = [0, *(np.flatnonzero(np.diff(kinds)) + 1).tolist(), len(kinds)]
        for begin, end in zip(cuts, cuts[1:]):
            if kinds[begin]:
                for span in _spans_in(texts[n], KINDS[kinds[begin] - 1], low + begin, low + end, float(score[begin:end].mean())):
                    found[n][span] = found[n].get(span, 1e-6) + float(score[begin:end].sum())
    return [_best_apart(spans) for spans in found]


def all_spans(texts: list[str], tagger: Tagger) -> list[tuple[list[Span], list[Span]]]:
    """For each text the pattern's spans, and the tagger's that overlap none of them."""
    out = []
    for base, added in zip(map(pattern_spans, texts), tagged_spans(texts, tagger), strict=True):
        out.append((base, [s for s in added if not any(s.start < b.end and b.start < s.end for b in base)]))
    return out


def _places(text: str, order: int) -> Iterator[tuple[str, str]]:
    """The surroundings of every span that patterns label, with its kind, and of a few
    other anchors from anywhere in the text, with the kind ``none``."""
    spans, rng = pattern_spans(text), random.Random(order)
    for kind, a, b in spans:
        yield kind, text[max(0, a - WIDTH):b + WIDTH]
    for _ in range(4):
        match = _ANCHOR.search(text, rng.randrange(len(text)))
        if match and not any(s.start < match.end() and match.start() < s.end for s in spans):
            yield "none", text[max(0, match.start() - WIDTH):match.end() + WIDTH]


def training_places(docs: DataFrame, per_kind: int = 300, others: int = 600, id_col: str = "doc_id", text_col: str = "text") -> list[tuple[str, str]]:
    """``(kind, text)`` for a pseudorandom choice among all places in ``docs``: at most
    ``per_kind`` that patterns label with each kind, and ``others`` without personal data."""
    most = {kind: per_kind for kind in KINDS} | {"none": others}

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # each task keeps no more than the whole choice can take from it
        kept: dict[str, list[tuple[int, str]]] = {kind: [] for kind in most}
        for batch in batches:
            for text, order in zip(batch.column("text").to_pylist(), batch.column("order").to_pylist(), strict=True):
                rng = random.Random(order)
                for kind, part in _places(text, order):
                    item, heap = (-rng.getrandbits(62), part), kept[kind]
                    if len(heap) < most[kind]:
                        heapq.heappush(heap, item)
                    else:
                        heapq.heappushpop(heap, item)
        rows = [(kind, -order, part) for kind, heap in kept.items() for order, part in heap]
        yield pa.RecordBatch.from_pylist([dict(zip(("kind", "order", "part"), row, strict=True)) for row in rows],
                                         pa.schema([("kind", pa.string()), ("order", pa.int64()), ("part", pa.string())]))

    texts = texts_of(docs, id_col, text_col).where(F.col("text").rlike(ANCHOR)).select("text", F.xxhash64("doc_id", "text").alias("order"))
    places = written(texts.mapInArrow(chosen, "kind string, order long, part string"), "tagger_places")
    return [(r["kind"], r["part"]) for kind, n in most.items() for r in places.where(F.col("kind") == kind).orderBy("order", "part").limit(n).collect()]


def tagger_for(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Tagger:
    """A tagger trained on :func:`training_places` of ``docs``: up to 300 places for each
    kind and 600 without personal data."""
    return train_tagger([part for _, part in training_places(docs, id_col=id_col, text_col=text_col)])


_SPANS = "doc_id {id}, spans array<struct<kind string, start int, end int, by_pattern boolean>>"


def find_personal_data(docs: DataFrame, tagger: Tagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, spans)`` for each row of ``docs``: spans in code points, end exclusive,
    by kind as in ``KINDS`` and start.  A null or empty text has none."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = batch.column("text"), [[] for _ in range(batch.num_rows)]
            some = [i for i in range(batch.num_rows) if batch.column("anchored")[i].as_py()]
            for i, (base, added) in zip(some, all_spans([texts[i].as_py() for i in some], tagger), strict=True):
                rows = [(*s, True) for s in base] + [(*s, False) for s in added]
                spans[i] = [dict(zip(("kind", "start", "end", "by_pattern"), r, strict=True)) for r in sorted(rows, key=lambda r: (KINDS.index(r[0]), r[1]))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    anchored = F.col("text").rlike(ANCHOR)
    texts = texts_of(docs, id_col, text_col).select("doc_id", F.when(anchored, F.col("text")).alias("text"), anchored.alias("anchored"))
    return texts.mapInArrow(find, _SPANS.format(id=texts.schema["doc_id"].dataType.simpleString()))


def redact(docs: DataFrame, tagger: Tagger, text_col: str = "text") -> DataFrame:
    """``docs`` with each span in ``text_col`` replaced by its kind in brackets; null stays null."""
    @F.pandas_udf(StringType())
    def replaced(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            out = batch.copy()
            some = [i for i, t in enumerate(batch) if t is not None and _ANCHOR.search(t)]
            for i, (base, added) in zip(some, all_spans([batch.iloc[i] for i in some], tagger), strict=True):
                text, end, parts = batch.iloc[i], 0, []
                for kind, a, b in sorted(base + added, key=lambda s: s.start):
                    parts += [text[end:a], f"[{kind.upper()}]"] if a >= end else []
                    end = max(end, b)
                out.iloc[i] = "".join([*parts, text[end:]])
            yield out

    return docs.withColumn(text_col, replaced(text_col))
