"""Licence notices, recognised sentence by sentence.

Normalised sentences are looked up among the sentences of known notices.  A
sentence that says what something is licensed under gives a name for each licence
title in it.  Each document's sequence of sentence names is matched against
ordered rules.  All steps are DataFrame operations; texts without a word that
every notice has cost one search.

"Or any later version" gives the licence of the version named.  A title without
a version or form gives the family: GPL, LGPL, AGPL, Apache, BSD or MPL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import texts_of

_FREE = "this program is free software you can redistribute it and or modify it under the terms of the gnu"
_FSF = "as published by the free software foundation"
_LATER = "of the license or at your option any later version"
_ENDORSE = "may be used to endorse or promote products derived from this software without specific prior written permission"
_FEE = "software for any purpose with or without fee is hereby granted"
_KEPT = "provided that the above copyright notice and this permission notice appear in all copies"
_COMPLY = "the license you may not use this file except in compliance with the license"

# Sentences of common licence notices, in normalised form.
SENTENCES = {
    "apache2_header": f"licensed under the apache license version 2 0 {_COMPLY}",
    "apache2_foundation": f"the asf licenses this file to you under the apache license version 2 0 {_COMPLY}",
    "apache2_basis": ("unless required by applicable law or agreed to in writing software distributed under the license is distributed on an "
                      "as is basis without warranties or conditions of any kind either express or implied"),
    "apache2_title": "apache license version 2 0 january 2004 http www apache org licenses",
    "mit_grant": ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation "
                  "files the software to deal in the software without restriction including without limitation the rights to use copy modify "
                  "merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is "
                  "furnished to do so subject to the following conditions"),
    "mit_notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "gpl_warranty": ("this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty "
                     "of merchantability or fitness for a particular purpose"),
    "gpl2_title": "gnu general public license version 2 june 1991",
    "gpl3_title": "gnu general public license version 3 29 june 2007",
    "lgpl2_1_title": "gnu lesser general public license version 2 1 february 1999",
    "lgpl3_title": "gnu lesser general public license version 3 29 june 2007",
    "agpl3_title": "gnu affero general public license version 3 19 november 2007",
    "bsd_grant": ("redistribution and use in source and binary forms with or without modification are permitted provided that the following "
                  "conditions are met"),
    "bsd_adverts": "all advertising materials mentioning features or use of this software must display the following acknowledgement",
    "bsd_endorse": _ENDORSE,
    "isc_grant": f"permission to use copy modify and or distribute this {_FEE} {_KEPT}",
    "isc_grant_and": f"permission to use copy modify and distribute this {_FEE} {_KEPT}",
    "bsd0_grant": f"permission to use copy modify and or distribute this {_FEE}",
    "mpl2_header": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "mpl2_title": "mozilla public license version 2 0",
    "mpl1_1_header": f"the contents of this file are subject to the mozilla public license version 1 1 {_COMPLY}",
    "cc0_waiver": "to the extent possible under law all copyright and related or neighboring rights are waived",
    "unlicense_grant": "this is free and unencumbered software released into the public domain",
    "zlib_grant": ("permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and "
                   "redistribute it freely subject to the following restrictions"),
    "boost_grant": ("permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying "
                    "documentation covered by this license the software to use reproduce display distribute execute and transmit the software and "
                    "to prepare derivative works of the software and to permit third parties to whom the software is furnished to do so all "
                    "subject to the following"),
    "wtfpl_grant": ("everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it is allowed "
                    "as long as the name is changed"),
}

# Sentences that must occur in this order, whatever stands between them.
RULES = [
    ("Apache-2.0", ["apache2_header", "apache2_basis"]), ("Apache-2.0", ["apache2_foundation", "apache2_basis"]), ("MIT", ["mit_grant", "mit_notice"]),
    ("BSD-4-Clause", ["bsd_grant", "bsd_adverts"]), ("BSD-3-Clause", ["bsd_grant", "bsd_endorse"]),
]
# Sentences that are enough by themselves.
ENOUGH = {
    "apache2_title": "Apache-2.0", "gpl2_title": "GPL-2.0", "gpl3_title": "GPL-3.0", "lgpl2_1_title": "LGPL-2.1", "lgpl3_title": "LGPL-3.0", "agpl3_title": "AGPL-3.0",
    "bsd_grant": "BSD-2-Clause", "bsd0_grant": "0BSD", "isc_grant": "ISC", "isc_grant_and": "ISC", "mpl1_1_header": "MPL-1.1", "mpl2_header": "MPL-2.0", "mpl2_title": "MPL-2.0",
    "cc0_waiver": "CC0-1.0", "unlicense_grant": "Unlicense", "zlib_grant": "Zlib", "boost_grant": "BSL-1.0", "wtfpl_grant": "WTFPL",
}
# Licence titles as `_titles` leaves them, by the name of the sentence that holds them.
TITLES: dict[str, list[str]] = {}


def _title(name: str, license_: str, *forms: str) -> None:
    ENOUGH[name], TITLES[name] = license_, list(forms)


_title("apache_short", "Apache", "apache")
_title("apache2_short", "Apache-2.0", "apache 2", "apache 2 0", "apache software 2 0")
_title("mit_short", "MIT", "mit", "expat", "mit expat")
_title("isc_short", "ISC", "isc")
_title("bsd_short", "BSD", "bsd")
_title("bsd0_short", "0BSD", "0bsd", "zero clause bsd", "bsd zero clause")
_title("bsd2_short", "BSD-2-Clause", "bsd 2 clause", "2 clause bsd", "simplified bsd", "freebsd")
_title("bsd3_short", "BSD-3-Clause", "bsd 3 clause", "3 clause bsd", "new bsd", "modified bsd", "revised bsd")
_title("bsd4_short", "BSD-4-Clause", "bsd 4 clause", "4 clause bsd", "original bsd")
_title("mpl_short", "MPL", "mozilla public", "mpl")
_title("mpl1_1_short", "MPL-1.1", "mozilla public 1 1", "mpl 1 1")
_title("mpl2_short", "MPL-2.0", "mozilla public 2", "mozilla public 2 0", "mpl 2", "mpl 2 0")
_title("epl1_short", "EPL-1.0", "eclipse public 1 0", "epl 1 0")
_title("epl2_short", "EPL-2.0", "eclipse public 2", "eclipse public 2 0", "epl 2", "epl 2 0")
_title("cc0_short", "CC0-1.0", "cc0", "cc0 1 0", "creative commons zero", "creative commons zero 1 0", "creative commons cc0", "creative commons cc0 1 0")
_title("unlicense_short", "Unlicense", "unlicense")
_title("zlib_short", "Zlib", "zlib", "zlib libpng")
_title("boost_short", "BSL-1.0", "boost software", "boost software 1 0", "boost", "bsl 1 0")
_title("artistic2_short", "Artistic-2.0", "artistic 2 0")
_title("wtfpl_short", "WTFPL", "wtfpl")
for _family, _kinds, _versions in (("GPL", ["general public"], ["2", "3"]), ("LGPL", ["lesser general public", "library general public"], ["2", "2 1", "3"]),
                                   ("AGPL", ["affero general public"], ["3"])):
    _title(f"{_family.lower()}_short", _family, *_kinds, _family.lower())
    for _v in _versions:
        _name, _license = _family.lower() + _v.replace(" ", "_"), f"{_family}-{_v.replace(' ', '.') if ' ' in _v else _v + '.0'}"
        _title(f"{_name}_short", _license, *[form for kind in [*_kinds, _family.lower()] for v in {_v, _v if " " in _v else f"{_v} 0"} for form in (f"{kind} {v}", f"{v} of {kind}")])
        for _i, _kind in enumerate(_kinds):
            SENTENCES[f"{_name}_grant{_i or ''}"] = f"{_FREE} {_kind} license {_FSF} either version {_v} {_LATER}"
            RULES.append((_license, [f"{_name}_grant{_i or ''}", "gpl_warranty"]))
            # a grant for one version only often stands without the warranty's sentence
            for _j, _end in enumerate((f"version {_v} {_FSF}", f"{_FSF} version {_v}", f"{_FSF} version {_v} of the license")):
                SENTENCES[f"{_name}_only{3 * _i + _j}"] = f"{_FREE} {_kind} license {_end}"
                ENOUGH[f"{_name}_only{3 * _i + _j}"] = _license
for _short, _long in (("by", "attribution"), ("by sa", "attribution sharealike"), ("by nc", "attribution noncommercial"), ("by nd", "attribution noderivatives"),
                      ("by nc sa", "attribution noncommercial sharealike"), ("by nc nd", "attribution noncommercial noderivatives")):
    for _v in ("2 0", "2 5", "3 0", "4 0"):
        _title(f"cc_{_short} {_v.removesuffix(' 0')}".replace(" ", "_"), f"CC-{_short.upper().replace(' ', '-')}-{_v.replace(' ', '.')}",
               f"cc {_short} {_v}", f"creative commons {_short} {_v}", f"creative commons {_long} {_v}")

# The first licence replaces the others: fewer clauses, or the family without a version.
STRONGER = {name: [family] for name in sorted(set(ENOUGH.values())) for family in ("GPL", "LGPL", "AGPL", "Apache", "MPL", "BSD") if name.startswith(f"{family}-")}
STRONGER |= {"BSD-3-Clause": ["BSD", "BSD-2-Clause"], "BSD-4-Clause": ["BSD", "BSD-2-Clause", "BSD-3-Clause"]}

# A sentence ends at a mark before white space (but not in "v. 2"), at a line without
# words (empty but for comment marks), after a colon at a line's end, or before a line
# that begins like a known sentence; other line breaks only wrap it.
_FIRST_WORDS = "This|These|The|Licensed|Released|Distributed|Dual|Permission|Redistribution|Neither|Unless|Everyone|To the extent|All advertising|SPDX"
_ENDS = rf"(?<!\bv)[.!?]+(?=\s|$)|\n[^\p{{L}}\p{{N}}\n]*(?=\n)|:\s*\n|\n(?=\W*(?:{_FIRST_WORDS})\b)"
# Every known sentence holds one of these.
_HINTS = (r"(?i)licen[sc]|permission|permitted|free\W+software|warranty|unencumbered|advertising\W+materials|neighboring\W+rights"
          r"|(?:released|distributed|available|published|provided|covered)\W+under|governed\W+by")
# Parts of known sentences that differ from notice to notice, and what stands for them.
_VARYING = [
    (r"^(?:[a-z0-9]+ ){1,6}?(?=is free software you can|is distributed in the hope)", "this program "),
    (r"^.* may (?:not )?(?=be used to endorse or promote products)", "may "),
    (r"^.*to the extent possible under law .* waived all copyright and related or neighboring rights to .*$", SENTENCES["cc0_waiver"]),
]
# What something is licensed under; "would be" or "not licensed under" says nothing.
_UNDER = (r"^(?!(?:none|nothing|neither|whether|if|no) )(?:(?:.* )?(?:is|are|s)(?: (?:also|now|hereby|freely|dual|free software|open source|made))* |dual |made )?"
          r"(?:(?:licen[sc]ed|released|distributed|available|published|provided|covered|governed) (?:under|by)|spdx licen[sc]e identifier) (.*)$")
# In a longer sentence than the known ones, the words around what says so.
_NEAR = (r"(?is)(?<!\S)(?:\S+\s+){0,12}?(?:licen[sc]ed|released|distributed|available|published|provided|covered|governed)\W+(?:under|by)\b.{0,400}(?!\S)"
         r"|spdx\W+licen[sc]e\W+identifier.{0,400}(?!\S)")
_FORMS = "|".join(sorted((form for forms in TITLES.values() for form in forms), key=lambda form: (-len(form), form)))
_TITLE = rf"(?:^|\G |\b(?:or|and|of|both|either) )({_FORMS})\b(?! (?:[0-9]|style|like|type|compatible|based))"


def normalised(sentence: Column) -> Column:
    """Lower-case words of ASCII letters and digits, single spaces between them."""
    return F.btrim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))


def _map(pairs: dict[str, str | list[str]]) -> Column:
    return F.create_map(*[F.array(*map(F.lit, x)) if isinstance(x, list) else F.lit(x) for pair in pairs.items() for x in pair])


def _titles(sentence: Column) -> Column:
    """The licence titles that a sentence says something is licensed under."""
    said = F.regexp_extract(normalised(F.regexp_replace(sentence, r"https?://[^\s)]+|\([^()0-9]*\)", " ")), _UNDER, 1)
    for varying, same in ((r"(?<=gpl|mpl|epl)v?(?=[0-9])|\bv(?=[0-9])|\b(?:the|an?|gnu|licen[sc]es?|version|v)\b", " "), (" +", " "),
                          (r"\b(share|non|no) (?=alike|commercial|deriv)", "$1"), (r"noderivs?\b", "noderivatives")):
        said = F.regexp_replace(said, varying, same)
    return F.regexp_extract_all(F.btrim(said), F.lit(_TITLE), F.lit(1))


def _known(sentence: Column) -> Column:
    """The names of a sentence: its own, or one for each licence title in it."""
    plain = normalised(sentence)
    for varying, same in _VARYING:
        plain = F.regexp_replace(plain, varying, same)
    own = F.try_element_at(_map({text: name for name, text in SENTENCES.items()}), plain)
    by_title = _map({form: name for name, forms in TITLES.items() for form in forms})
    return F.coalesce(F.when(own.isNotNull(), F.array(own)), F.transform(_titles(sentence), lambda title: F.try_element_at(by_title, title)))


def _in_order(names: Column, wanted: list[str]) -> Column:
    steps = F.array(*map(F.lit, wanted))
    seen = F.aggregate(names, F.lit(0), lambda k, name: k + F.when(F.get(steps, k) == name, 1).otherwise(0))
    return seen == len(wanted)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, sentences, licenses)`` for each row: the known sentences in text
    order, each once for each time it occurs, and the sorted licences whose
    rules hold.  Both are empty for null, empty and other texts.  Of a sentence far longer
    than any known one, the passages that say what something is licensed under are read."""
    longest = max(map(len, SENTENCES.values()))
    parts = F.filter(F.split("text", _ENDS), lambda s: s.rlike(_HINTS))
    parts = F.flatten(F.transform(parts, lambda s: F.when(F.length(s) <= 4 * longest, F.array(s)).otherwise(F.regexp_extract_all(s, F.lit(_NEAR), F.lit(0)))))
    known = F.when(F.col("text").rlike(_HINTS), F.flatten(F.transform(parts, _known)))
    found = texts_of(docs, id_col, text_col).select("doc_id", F.coalesce(known, F.array().cast("array<string>")).alias("sentences"))
    alone = F.transform("sentences", lambda name: F.try_element_at(_map(ENOUGH), name))
    in_order = [F.when(_in_order(F.col("sentences"), names), F.lit(license_)) for license_, names in RULES]
    held = found.withColumn("licenses", F.when(F.size("sentences") > 0, F.array_distinct(F.array_compact(F.concat(alone, F.array(*in_order)))))
                            .otherwise(F.col("sentences")))
    replaced = F.flatten(F.array_compact(F.transform("licenses", lambda name: F.try_element_at(_map(STRONGER), name))))
    return held.withColumn("licenses", F.array_sort(F.array_except("licenses", replaced)))
