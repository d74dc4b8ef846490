"""Document operators against brute-force versions, on rows built here."""

from __future__ import annotations

import os
import random
import re
import zlib
from array import array
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm.licenses import scan_licenses
from riskloom.llm.mixing import BLOCK_WORDS, mixed_texts, permuted, plan_mix, shard_counts, source_targets
from riskloom.llm.near_duplicates import near_duplicates, shingles, similar_sets
from riskloom.llm.quality import RULES, ablation, ledger, passes
from riskloom.llm.subwords import load
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.token_frames import read_frames, write_frames

SCHEMA = "doc_id long, text string, source string, n_tokens string, size string, class string"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_texts() -> list[tuple]:
    """Made-up texts: near and exact copies, nulls, a repeated row, odd white space."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(300)]
    rows = []
    for i in range(60):
        text = rng.choices(words, k=rng.randint(1, 160))
        rows.append((i, " ".join(text)))
        if i % 3 == 0:
            for j in range(5):
                copy = list(text)
                for _ in range(j):
                    copy[rng.randrange(len(copy))] = "changed"
                rows.append((100 + 10 * i + j, " ".join(copy).replace(" ", "\n", j)))
    rows += [(900, None), (901, ""), (902, " \t\n"), (903, "one two"), (904, "One  two"), (None, "no id at all"), (905, "x " * 3_000), (905, "x " * 3_000),
             (906, "Ünï  cödé 日本 don't <|endoftext|> a   b \n  c"), (907, "a,b.. c.d 12 3.5 " * 9)]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i is None else f"s{i % 3}", "clash", "clash", "clash") for i, t in made_texts()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_all_pairs(docs, no_docs):
    got = {(r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(docs).collect()}
    rows = made_texts()
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    assert got == {(i, len(s), least[g], i == least[g]) for (i, _), s, g in zip(rows, sets, group)}
    assert near_duplicates(no_docs).count() == 0


def test_spanning_links_reach_what_all_pairs_reach():
    base = list(range(100))
    sets = [shingles(" ".join(f"w{x}" for x in base[i:i + 60])) for i in range(20)]
    assert len(similar_sets(sets, 85)) == 19  # a chain: each shifted text is close to the next only


def test_quality_ledger_matches_plain_python(docs, no_docs):
    got = {r["doc_id"]: r for r in ledger(docs).collect()}
    for doc_id, text in made_texts():
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[doc_id]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated)), doc_id
        assert (r["n_symbols"], r["n_dup_lines"]) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert bool(r["failures"] & 1) == (len(words) < 20)
    assert ledger(no_docs).count() == 0


def test_ablation_counts_what_each_rule_alone_removes(docs):
    rows = ledger(docs).cache()
    found = {r["rule"]: (r["failed"], r["only"]) for r in ablation(rows, "v1").collect()}
    failures = [r["failures"] for r in rows.collect()]
    assert found == {rule: (sum(f >> i & 1 for f in failures), sum(f == 1 << i for f in failures)) for i, rule in enumerate(RULES)}
    assert rows.where(passes("v1")).count() == failures.count(0)


def test_token_counts_match_the_library(docs, no_docs):
    path = tokenizer("byte_bpe_50k.json")
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in count_tokens(docs, path).collect()}
    for doc_id, text in made_texts():
        text = text or ""
        assert got[doc_id] == (len(text.encode()), len(load(path).encode(text, add_special_tokens=False).ids)), doc_id
    assert count_tokens(no_docs, path).count() == 0


def test_spaces_at_the_end_are_one_pre_token(spark, tmp_path):
    from tokenizers import Tokenizer, decoders, models, pre_tokenizers

    letters = sorted(pre_tokenizers.ByteLevel.alphabet())
    model = Tokenizer(models.BPE({t: i for i, t in enumerate([*letters, "ĠĠ"])}, [("Ġ", "Ġ")]))
    model.pre_tokenizer, model.decoder = pre_tokenizers.ByteLevel(add_prefix_space=False), decoders.ByteLevel()
    path = str(tmp_path / "spaces.json")
    model.save(path)
    texts = ["a  ", "a ", "  ", "a  b", "a   b  ", "a \n  ", "a  \n"]
    got = count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in got} == {i: len(model.encode(t).ids) for i, t in enumerate(texts)}


def test_token_files_hold_the_library_s_ids_in_id_order(docs, no_docs, tmp_path):
    path, folder = tokenizer("word_bpe_49k.json"), f"file://{tmp_path}/tokens"
    files = write_frames(docs, folder, path, 2)
    got = sorted(((r["start"], r["doc_id"], bytes(r["ids"])) for r in read_frames(files, folder).collect()))
    at, last = 0, None
    wanted = {i: array("I", [*load(path).encode(t or "", add_special_tokens=False).ids, 2]).tobytes() for i, t in made_texts()}
    for start, doc_id, ids in got:
        assert (start, ids) == (at, wanted[doc_id])
        assert last is None or doc_id >= last
        at, last = at + len(ids) // 4, doc_id
    assert len(got) == len(made_texts())
    some = read_frames(files, folder, [903, 905]).select("doc_id", F.crc32("ids").alias("crc")).collect()
    assert sorted((r["doc_id"], r["crc"]) for r in some) == [(i, zlib.crc32(wanted[i])) for i in (903, 905, 905)]
    assert read_frames(write_frames(no_docs, folder, path, 2), folder).count() == 0


def test_a_damaged_token_file_is_noticed(docs, tmp_path):
    folder = f"file://{tmp_path}/tokens"
    files = write_frames(docs.where("doc_id = 905").coalesce(1), folder, tokenizer("word_bpe_49k.json"), 2)
    path = files.where("n_docs > 0").first()["path"]
    data = bytearray(open(path, "rb").read())
    data[12] ^= 0xFF  # corrupted on purpose
    with open(path, "wb") as out:
        out.write(data)
    with pytest.raises(Exception, match="checksum|decompress|[Cc]orrupt"):
        read_frames(files, folder).collect()


def test_mix_meets_targets_without_overuse(docs, no_docs):
    placed, taken = plan_mix(docs, (3, 1, 2))
    rows = placed.join(taken.groupBy("source_no", "start").agg(F.sum(F.col("last") - F.col("first")).alias("taken")), ["source_no", "start"], "left").collect()
    sizes, drawn, target = Counter(), Counter(), {}
    for r in rows:
        sizes[r["source"]] += r["size"]
        drawn[r["source"]] += (r["taken"] or 0) if r["size"] else 0
        target[r["source"]] = r["target"]
        assert r["size"] == 0 or (r["taken"] or 0) <= 2 * r["size"]
    assert abs(sum(target.values()) - 1.5 * sum(sizes.values())) < 1e-6
    for source, words in drawn.items():
        assert abs(words - target[source]) <= 2 * BLOCK_WORDS, source
    assert plan_mix(no_docs, (3, 1, 2))[0].count() == 0
    again = plan_mix(docs.repartition(3), (3, 1, 2))[1]
    assert sorted(map(str, again.collect())) == sorted(map(str, taken.collect()))


def test_mix_of_many_shards_takes_what_one_shard_takes(docs):
    def blocks(shard_blocks: int) -> tuple[int, list]:
        taken = plan_mix(docs, (3, 1, 2), shard_blocks=shard_blocks)[1]
        rows = taken.select("shard", "source_no", "pass", "block", "start").collect()
        return len({r["shard"] for r in rows}), sorted((r["source_no"], r["pass"], r["block"], r["start"]) for r in rows)

    (one, whole), (many, parts) = blocks(1 << 20), blocks(10)
    assert one == 1 and many > 5 and whole == parts


def test_mixed_texts_hold_the_drawn_words(docs):
    whole = {(r["doc_id"], w) for r in docs.collect() for w in re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")}
    mixed = mixed_texts(docs, (3, 1, 2))
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert {(r["doc_id"], w) for r in rows for w in re.findall(r"[^\x20\x09-\x0D]+", r["text"])} <= whole
    _, taken = plan_mix(docs, (3, 1, 2))
    words = taken.agg(F.sum(F.col("last") - F.col("first"))).first()[0]
    assert abs(sum(len(re.findall(r"[^\x20\x09-\x0D]+", r["text"])) for r in rows) - words) <= 0.1 * words


def test_mixed_texts_are_unbroken_passages(spark):
    long = {i: " ".join(f"w{i}_{n}" for n in range(3_000)) for i in range(6)}
    table = spark.createDataFrame([(i, text, f"s{i % 3}") for i, text in long.items()], "doc_id long, text string, source string")
    rows = mixed_texts(table, (3, 1, 2), share=0.7).collect()
    assert len(rows) > len(long) and all(r["text"] in long[r["doc_id"]] for r in rows)


def test_mixing_parts():
    assert source_targets([100, 100, 100], [1, 1, 10], 450, 2) == [125.0, 125.0, 200.0]
    before, sizes = np.zeros(4, np.int64), []
    for shard in range(7):
        given, n = shard_counts([7_000, 500, 0, 20_000], 7, shard, 1)
        assert np.array_equal(given, before)
        before, sizes = before + n, [*sizes, n.sum()]
    assert before.tolist() == [7_000, 500, 0, 20_000] and max(sizes) < 1.1 * min(sizes)
    for n in (1, 2, 3, 100, 1_025):
        out = permuted(np.arange(n), np.full(n, n), np.full(n, 7))
        assert sorted(out.tolist()) == list(range(n))


def test_license_rules_need_their_sentences_in_order(spark, no_docs):
    gpl = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
           "Free Software Foundation, either version 3 of the License, or (at your option) any later version.")
    warranty = ("This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
                "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.")
    texts = ["Some prose.\nLicensed under the Apache License, Version 2.0.\nMore prose.", "Released under the MIT\nLicense.", f"{gpl}\n\n{warranty}",
             f"{warranty}\n\n{gpl}", None, "", "We talked about the MIT License.", "Licensed under CC BY-NC 4.0."]
    got = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["licenses"] for r in got.collect()} == {
        0: ["Apache-2.0"], 1: ["MIT"], 2: ["GPL-3.0"], 3: [], 4: [], 5: [], 6: [], 7: ["CC-BY-NC-4.0"]}
    assert scan_licenses(no_docs).count() == 0


def test_license_line_is_found_however_long_its_sentence(spark):
    prose = "some words of prose " * 2_500
    texts = [f"{prose}and this project is licensed under the MIT License.", f"This project is licensed under the MIT License, and {prose}", f"{prose}license {prose}"]
    assert licenses_of(spark, texts) == [["MIT"], ["MIT"], []]


APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
BSD2 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer."""
BSD3 = f"""{BSD2}

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""


def licenses_of(spark, texts: list[str]) -> list[list[str]]:
    got = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [r["licenses"] for r in sorted(got, key=lambda r: r["doc_id"])]


def laid_out(notice: str) -> list[str]:
    """The notice as it stands, in one line for each paragraph, and behind comment marks."""
    joined = "\n\n".join(" ".join(p.split()) for p in notice.split("\n\n"))
    return [notice, joined, *("\n".join(f"{mark}{line}".rstrip() for line in ["Copyright 2020 Ann Lee", "", *notice.split("\n")]) for mark in ("# ", " * ", "// "))]


def test_standard_notices_are_found_wrapped_and_commented(spark):
    notices = {"Apache-2.0": APACHE, "MIT": MIT, "GPL-3.0": GPL, "BSD-2-Clause": BSD2, "BSD-3-Clause": BSD3}
    cases = [(name, text) for name, notice in notices.items() for text in laid_out(notice)]
    assert licenses_of(spark, [text for _, text in cases]) == [[name] for name, _ in cases]


def test_common_licenses_are_known_by_notice_and_by_title(spark):
    def gnu(kind: str, version: str) -> str:
        return GPL.replace("GNU General", f"GNU {kind}General").replace("version 3", f"version {version}")

    fee = "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted"
    notices = [
        ("GPL-2.0", gnu("", "2")), ("LGPL-2.1", gnu("Lesser ", "2.1").replace("This program", "This library")), ("LGPL-3.0", gnu("Lesser ", "3")), ("AGPL-3.0", gnu("Affero ", "3")),
        ("GPL-3.0", GPL.replace("This program", "Tool Box")), ("ISC", f"{fee}, provided that the above\ncopyright notice and this permission notice appear in all copies."), ("0BSD", f"{fee}."),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/."),
        ("CC0-1.0", "To the extent possible under law, Ann Lee has waived all copyright and\nrelated or neighboring rights to Tool Box."),
        ("Unlicense", "This is free and unencumbered software released into the public domain."),
        ("BSD-3-Clause", BSD3.replace("the copyright holder", "Tools Inc.")),
        ("GPL-2.0", "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License version 2 as\npublished by the Free Software Foundation."),
        ("Apache-2.0", APACHE.replace("Licensed under", "The ASF licenses this file to You under")),
    ]
    cases = [([name], text) for name, notice in notices for text in laid_out(notice)]
    cases += [([name], f"{opening} {title}{end}") for name, title in [
        ("MIT", "MIT License"), ("Apache-2.0", "Apache License, Version 2.0"), ("GPL-3.0", "GNU General Public License v3.0"), ("GPL-2.0", "GNU GPLv2 or later"),
        ("LGPL-2.1", "GNU Lesser General Public License, version 2.1"), ("AGPL-3.0", "AGPL-3.0 license"), ("BSD-3-Clause", "BSD 3-Clause License"), ("MPL-2.0", "Mozilla Public License 2.0"),
        ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"), ("GPL", "GPL")]
        for opening in ("This project is licensed under the", "This work is released under the terms of the", "Tool Box is distributed under the", "Some prose\nThis software is licensed\nunder the")
        for end in (".", " - see the [LICENSE.md](LICENSE.md) file for details.")]
    cases += [(["Apache-2.0", "MIT"], "Licensed under either of Apache License, Version 2.0 or MIT license at your option."), (["GPL-2.0"], "// SPDX-License-Identifier: GPL-2.0-only\n#include <a.h>"),
              ([], "This project is not licensed under the MIT License."), ([], "None of it is licensed under the MIT License."), ([], "It is released under an MIT-style license."),
              ([], "Copies must be licensed under the GPL."), ([], "We like the Apache License, Version 2.0.")]
    got = licenses_of(spark, [text for _, text in cases])
    assert [(want, found, text) for (want, text), found in zip(cases, got, strict=True) if want != found] == []
