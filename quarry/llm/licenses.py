"""Find licence notices in texts with ordered signature rules.

Each rule is a pattern over a text's words, a priority and the words without
which it can't match. A text is searched only with the rules whose words it
holds. Where detections overlap, the one of higher priority wins and suppresses
those inside it: a full notice hides the bare licence name it contains.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that always count, with their labels.
PHRASES = (
    ("mit license", "mit"),
    ("apache license", "apache"),
    ("general public license", "gpl"),
)

#: Label; words that name the licence, in full or as its SPDX identifier does, as a pattern over words in
#: lower case; words any match must hold.
LICENCES = (
    ("0bsd", r"(zero clause bsd|0bsd|bsd zero clause)", "bsd|0bsd"),
    ("afl", r"(academic free|afl)", "academic|afl"),
    ("agpl", r"(gnu )?(affero general public|agpl(v3)?)", "affero|agpl|agplv3"),
    ("apache", r"apache( software)?", "apache"),
    ("apsl", r"(apple public source|apsl)", "apple|apsl"),
    ("artistic", r"(the )?artistic", "artistic"),
    ("beerware", r"beer ?ware", "beerware|beer"),
    ("blueoak", r"(blue oak model|blueoak)", "oak|blueoak"),
    ("bsd", r"bsd( [234] clause)?( new| simplified| revised)?", "bsd"),
    ("bsl", r"(boost software|bsl)", "boost|bsl"),
    ("busl", r"(business source|busl)", "business|busl"),
    ("cc-by", r"(creative commons attribution( [0-9] [0-9])?( international| unported)?|cc by)", "commons|cc"),
    ("cc-by-nc", r"(creative commons attribution non ?commercial|cc by nc)", "commons|cc"),
    ("cc-by-nd", r"(creative commons attribution no ?deriv(ative|ative works|s)|cc by nd)", "commons|cc"),
    ("cc-by-sa", r"(creative commons attribution share ?alike|cc by sa)", "commons|cc"),
    ("cc0", r"(creative commons zero|cc0( 1 0)?( universal)?)", "commons|cc0"),
    ("cddl", r"(common development and distribution|cddl)", "distribution|cddl"),
    ("cecill", r"cecill( [abc])?", "cecill"),
    ("cpal", r"(common public attribution|cpal)", "attribution|cpal"),
    ("cpl", r"(common public|cpl)", "common|cpl"),
    ("curl", r"curl", "curl"),
    ("ecl", r"(educational community|ecl)", "educational|ecl"),
    ("efl", r"(eiffel forum|efl)", "eiffel|efl"),
    ("elastic", r"elastic", "elastic"),
    ("epl", r"(eclipse public|epl)", "eclipse|epl"),
    ("eupl", r"(european union public|eupl)", "european|eupl"),
    ("fdl", r"(gnu )?(free documentation|g?fdl)", "documentation|gfdl|fdl"),
    ("gpl", r"(gnu )?(general public|gpl(v[23])?)", "general|gpl|gplv2|gplv3"),
    ("hpnd", r"(historical permission notice and disclaimer|hpnd)", "historical|hpnd"),
    ("icu", r"icu", "icu"),
    ("ipl", r"(ibm public|ipl)", "ibm|ipl"),
    ("isc", r"isc", "isc"),
    ("lgpl", r"(gnu )?((lesser|library) general public|lgpl(v[23])?)", "lesser|library|lgpl|lgplv2|lgplv3"),
    ("lppl", r"(latex project public|lppl)", "latex|lppl"),
    ("lucent", r"(lucent public|lpl)", "lucent|lpl"),
    ("mit-0", r"mit (no attribution|0)", "mit"),  # before mit, which also takes the 0 as a version
    ("mit", r"(mit|expat|mit x11)", "mit|expat"),
    ("mpl", r"(mozilla public|mpl)", "mozilla|mpl"),
    ("ms-pl", r"(microsoft public|ms pl)", "microsoft|ms"),
    ("ms-rl", r"(microsoft reciprocal|ms rl)", "microsoft|ms"),
    ("mulan", r"(mulan (psl|permissive software)|mulanpsl|mulanpubl)", "mulan|mulanpsl|mulanpubl"),
    ("ncsa", r"(university of illinois ncsa|ncsa)( open source)?", "ncsa"),
    ("odbl", r"(open (data commons open )?database|odbl)", "database|odbl"),
    ("odc-by", r"(open data commons attribution|odc by)", "commons|odc"),
    ("ofl", r"((sil )?open font|(sil )?ofl)", "font|ofl"),
    ("openssl", r"openssl", "openssl"),
    ("osl", r"(open software|osl)", "software|osl"),
    ("php", r"php", "php"),
    ("postgresql", r"postgresql", "postgresql"),
    ("psf", r"(python software foundation|psf)", "python|psf"),
    ("qpl", r"(q public|qpl)", "q|qpl"),
    ("ruby", r"ruby", "ruby"),
    ("sleepycat", r"sleepycat", "sleepycat"),
    ("sspl", r"(server side public|sspl)", "server|sspl"),
    ("unlicense", r"(the )?unlicense", "unlicense"),
    ("upl", r"(universal permissive|upl)", "universal|upl"),
    ("vim", r"vim", "vim"),
    ("w3c", r"w3c( software)?( notice and)?", "w3c"),
    ("wtfpl", r"(do what the fuck you want to public|wtfpl)", "wtfpl|fuck"),
    ("x11", r"x11", "x11"),
    ("zlib", r"zlib( libpng)?", "zlib"),
    ("zpl", r"(zope public|zpl)", "zope|zpl"),
)

#: How a licence is declared: pattern around its name, word it needs, priority, how sure it is. A name alone
#: can be a company's or a program's, so it counts only where the rest speaks of a licence.
FORMS = (
    (r"(released|distributed|available|covered|provided|licen[cs]ed) (under|by) (the )?(terms of )?(the )?{}( licen[cs]e( version [0-9]+( [0-9]+)?)?| version [0-9]+( [0-9]+)?)", "under|by", 40, 0.95),
    (r"licen[cs]ed under (the )?(terms of )?(the )?{}", "licensed|licenced", 35, 0.9),
    (r"spdx licen[cs]e identifier {}( [0-9]+)*( only| or later)?", "spdx", 50, 1.0),
    (r"subject to (the )?(terms of )?(the )?{} licen[cs]e( version [0-9]+( [0-9]+)?)?", "subject", 40, 0.9),
    (r"{} licen[cs]e version [0-9]+( [0-9]+)?", "version", 30, 0.85),
    (r"{} licen[cs]e", "license|licence", 20, 0.7),
)

#: Short names that stand for nothing but a licence, so "released under the GPLv3" is enough.
SHORT_NAMES = (
    ("0bsd", "0bsd"), ("agpl", "agpl|agplv3"), ("cc0", "cc0"), ("cddl", "cddl"), ("cecill", "cecill"), ("eupl", "eupl"),
    ("fdl", "gfdl"), ("gpl", "gpl|gplv2|gplv3"), ("lgpl", "lgpl|lgplv2|lgplv3"), ("lppl", "lppl"), ("mpl", "mpl"),
    ("odbl", "odbl"), ("sspl", "sspl"), ("unlicense", "unlicense"), ("wtfpl", "wtfpl"),
)
SHORT_FORM = r"(released|distributed|available|covered|provided) (under|by) (the )?(terms of )?(the )?(gnu )?({})"

#: Notices known by their wording, without the licence's name.
WORDINGS = (
    ("mit", r"permission is hereby granted free of charge to any person obtaining a copy", "hereby", 60, 1.0),
    ("mit", r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software", "substantial", 60, 1.0),
    ("bsd", r"redistribution and use in source and binary forms with or without modification", "redistribution", 60, 1.0),
    ("bsd", r"redistributions (of source code must retain|in binary form must reproduce) the above copyright notice", "redistributions", 60, 1.0),
    ("bsd", r"neither the names? of .{1,120}? may be used to endorse or promote products derived from this software", "endorse", 60, 0.9),
    ("isc", r"permission to use copy modify and or distribute this software for any purpose", "distribute", 60, 1.0),
    ("postgresql", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee", "fee", 60, 0.9),
    ("gpl", r"under the terms of the gnu general public license as published by the free software foundation", "gnu", 60, 1.0),
    ("gpl", r"you should have received a copy of the gnu general public license", "received", 60, 1.0),
    ("lgpl", r"under the terms of the gnu lesser general public license as published by", "lesser", 61, 1.0),
    ("lgpl", r"you should have received a copy of the gnu lesser general public license", "lesser", 61, 1.0),
    ("agpl", r"under the terms of the gnu affero general public license as published by", "affero", 61, 1.0),
    ("agpl", r"you should have received a copy of the gnu affero general public license", "affero", 61, 1.0),
    ("fdl", r"under the terms of the gnu free documentation license", "documentation", 61, 1.0),
    ("mpl", r"this source code form is subject to the terms of the mozilla public license", "mozilla", 60, 1.0),
    ("apache", r"unless required by applicable law or agreed to in writing software distributed under the license", "applicable", 60, 1.0),
    ("apache", r"you may not use this file except in compliance with the license", "compliance", 60, 0.9),
    ("epl", r"made available under the terms of the eclipse public license", "eclipse", 60, 1.0),
    ("cddl", r"subject to the terms of the common development and distribution license", "distribution", 60, 1.0),
    ("bsl", r"permission is hereby granted free of charge to any person or organization obtaining a copy", "organization", 60, 1.0),
    ("zlib", r"this software is provided as is without any express or implied warranty in no event will the authors", "warranty", 55, 0.8),
    ("zlib", r"altered source versions must be plainly marked as such", "altered", 60, 1.0),
    ("unlicense", r"this is free and unencumbered software released into the public domain", "unencumbered", 60, 1.0),
    ("wtfpl", r"everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it is allowed", "verbatim", 60, 1.0),
    ("ofl", r"this font software is licensed under the sil open font license", "font", 60, 1.0),
    ("cc0", r"to the extent possible under law .{1,120}? waived all copyright", "waived", 60, 1.0),
    ("cc-by", r"this work is licensed under a creative commons attribution( [0-9] [0-9])?( international| unported)? license", "commons", 60, 1.0),
    ("psf", r"spdx licen[cs]e identifier python 2 0( 1)?", "spdx", 50, 1.0),
    ("public-domain", r"(released|placed|dedicated) (in|into|to) the public domain", "domain", 30, 0.8),
    ("proprietary", r"all rights reserved", "reserved", 10, 0.4),
)

# Bytes to words: A-Z in lower case, any other ASCII character but letters and digits is a gap.
_GAPS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)


@dataclass(frozen=True)
class LicenceRule:
    label: str
    pattern: re.Pattern[bytes]
    needs: tuple[frozenset[bytes], ...]
    priority: int
    weight: float


def _words(alternatives: str) -> frozenset[bytes]:
    return frozenset(alternatives.encode().split(b"|"))


def licence_rules() -> list[LicenceRule]:
    """All rules, the highest priority first."""
    whole = r"(?<![^ ]){}(?![^ ])"
    rules = [
        LicenceRule(label, re.compile(whole.format(form.format(name)).encode()), (_words(words), _words(need)), priority, weight)
        for label, name, words in LICENCES
        for form, need, priority, weight in FORMS
    ]
    rules += [
        LicenceRule(
            label, re.compile(whole.format(SHORT_FORM.format(names)).encode()), (_words(names), _words("under|by")), 40, 0.95
        )
        for label, names in SHORT_NAMES
    ]
    rules += [
        LicenceRule(label, re.compile(whole.format(wording).encode()), (_words(need),), priority, weight)
        for label, wording, need, priority, weight in WORDINGS
    ]
    return sorted(rules, key=lambda rule: -rule.priority)


def detect(text: bytes, words: set[bytes], rules: list[LicenceRule]) -> list[tuple[int, int, LicenceRule]]:
    """Detections that no other suppresses, by position: byte positions in ``text`` and the rule.

    A match inside one of a higher priority is dropped, and so is one inside a
    longer match of its own priority; of equal matches the first rule's stays.
    """
    found = sorted(
        (-rule.priority, match.start(), -match.end(), rank)
        for rank, rule in enumerate(rules)
        if all(not need.isdisjoint(words) for need in rule.needs)
        for match in rule.pattern.finditer(text)
    )
    kept: list[tuple[int, int, LicenceRule]] = []
    outer: list[tuple[list[int], list[int]]] = []  # for each priority, starts and ends of its outermost matches
    for _, group in groupby(found, key=itemgetter(0)):
        starts: list[int] = []
        ends: list[int] = []
        for _, start, minus_end, rank in group:
            if ends and ends[-1] >= -minus_end:
                continue
            starts.append(start)
            ends.append(-minus_end)
            before = ((above, bisect_right(first, start)) for first, above in outer)
            if not any(at and above[at - 1] >= -minus_end for above, at in before):
                kept.append((start, -minus_end, rules[rank]))
        outer.append((starts, ends))
    return sorted(kept, key=itemgetter(0, 1))


def phrase_places(text: bytes, phrase: bytes) -> list[int]:
    """Word numbers at which the phrase's words stand one after another."""
    spaced, wanted = b" " + text + b" ", b" " + phrase + b" "
    places, at = [], spaced.find(wanted)
    word = counted = 0
    while at >= 0:
        word += spaced.count(b" ", counted, at)
        counted = at
        places.append(word)
        at = spaced.find(wanted, at + 1)
    return places


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its words, phrase places and licence labels.

    ``n_base, first_word, last_word, base_labels`` describe the places of
    ``PHRASES``; ``labels`` adds those of the rules' detections and ``score`` is
    the weight of the surest detection, a phrase counting 0.7. A null or empty
    text has no words, no labels and score 0.
    """
    rules = licence_rules()
    phrases = [(phrase.encode(), frozenset(phrase.encode().split()), label) for phrase, label in PHRASES]
    gates = frozenset().union(*(rule.needs[0] for rule in rules), *(words for _, words, _ in phrases))
    schema = (
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )
    names = ["doc_id", *[column.split()[0] for column in schema.split(", ")]]

    def scan_text(text: str | None) -> tuple:
        words = (text or "").encode("utf-8", "replace").translate(_GAPS).split()
        held = gates.intersection(words)
        if not held:
            return len(words), 0, None, None, "", "", 0.0
        joined, known = b" ".join(words), set(words)
        places: list[int] = []
        base = set()
        for phrase, needed, label in phrases:
            if needed <= known and (found := phrase_places(joined, phrase)):
                places += found
                base.add(label)
        kept = detect(joined, known, rules)
        labels = base | {rule.label for _, _, rule in kept}
        return (
            len(words),
            len(places),
            min(places, default=None),
            max(places, default=None),
            ",".join(sorted(base)),
            ",".join(sorted(labels)),
            max([0.7 * bool(base), *(rule.weight for _, _, rule in kept)]),
        )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        for batch in batches:
            columns = list(zip(*map(scan_text, (text.as_py() for text in batch["text"])), strict=True)) or [()] * 7
            yield pa.record_batch(
                [batch["doc_id"], *map(pa.array, columns, types)], names=names
            )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(scan, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {schema}")
