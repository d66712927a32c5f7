"""License notices in texts, found by patience alignment with templates.

Where a rare word of a template occurs, the text around it is aligned with the template:
words that occur once in both are anchors, the longest increasing run of them is kept, and
the gaps between are aligned in the same way.  The share of the template's words that
found their place is its coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrow_text import pieces

#: Notices by licence; the wording is that of the licences themselves and of common short forms.
TEMPLATES = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
    "files (the \"Software\"), to deal in the Software without restriction",
    "MIT (named)": "Released under the MIT License",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
TEMPLATES |= {
    f"{short}-{version}": f"This work is licensed under the GNU {name} Public License, version {version.removesuffix('.0')}"
    for short, name, versions in (
        ("GPL", "General", ("2.0", "3.0")),
        ("LGPL", "Library General", ("2.0",)),
        ("LGPL", "Lesser General", ("2.1", "3.0")),
        ("AGPL", "Affero General", ("3.0",)),
    )
    for version in versions
}
TEMPLATES |= {
    f"CC-{kind}-{version}": f"Licensed under CC {kind} {version}"
    for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
    for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
}

#: Words that tell one licence from another of nearly the same wording; version numbers do too, but for a zero.
_TELLING = frozenset("mit apache mozilla gnu library lesser affero cc nc sa nd".split())

_WORD = re.compile(r"[^\W_]+")
FOUND_TYPE = "array<struct<license:string,coverage:double,start:int,end:int>>"
_FOUND = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))


def _increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, sorted by the first number, in which the second rises too."""
    tails, ends, before = [], [], []
    for i, (_, b) in enumerate(pairs):
        at = bisect_left(tails, b)
        before.append(ends[at - 1] if at else -1)
        tails[at : at + 1], ends[at : at + 1] = [b], [i]
    run, i = [], ends[-1] if ends else -1
    while i >= 0:
        run.append(pairs[i])
        i = before[i]
    return run[::-1]


def align(template: list[str], text: list[str]) -> list[tuple[int, int]]:
    """Pairs of places (in the template, in the text) that patience alignment matches."""
    matched, gaps = [], [(0, len(template), 0, len(text))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and template[a] == text[b]:
            matched.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and template[a_end - 1] == text[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matched.append((a_end, b_end))
        once = Counter(template[a:a_end])
        there = Counter(text[b:b_end])
        place = {word: i for i, word in enumerate(text[b:b_end], b) if there[word] == 1}
        anchors = _increasing([(i, place[w]) for i, w in enumerate(template[a:a_end], a) if once[w] == 1 and w in place])
        matched += anchors
        if anchors:
            gaps += [(i + 1, j, k + 1, m) for (i, k), (j, m) in zip([(a - 1, b - 1), *anchors], [*anchors, (a_end, b_end)]) if j > i + 1 and m > k + 1]
    return sorted(matched)


def _tells(word: str) -> bool:
    return word in _TELLING or word.isdigit() and word != "0"


def _same_licence(template: list[str], words: list[str], matched: list[tuple[int, int]], text: str, tokens: list[re.Match]) -> bool:
    """Whether the telling words of a template all found their place, with no other telling word between them."""
    telling = [i for i, word in enumerate(template) if _tells(word)]
    if not telling:
        return True
    place = dict(matched)
    if any(i not in place for i in telling):
        return False
    start, stop = place[telling[0]], place[telling[-1]] + 1
    # The rest of a version number belongs to it.
    while words[stop - 1].isdigit() and stop < len(words) and words[stop].isdigit() and text[tokens[stop - 1].end() : tokens[stop].start()] == ".":
        stop += 1
    return [word for word in words[start:stop] if _tells(word)] == [template[i] for i in telling]


def find_notices(text: str, templates: Mapping[str, list[str]], least: int) -> list[dict]:
    """Every notice in a text that covers `least` per cent of its template, in order of place.

    The words that tell licences apart must all be there, and no others between them.

    Where notices of several templates overlap, the one with the most matched words stays.
    """
    vocabulary = {word for template in templates.values() for word in template}
    words = text.lower() if text.isascii() else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    tokens = list(_WORD.finditer(words))
    spelled = [t[0] for t in tokens]
    known = Counter(w for w in spelled if w in vocabulary)
    found = []
    for name, template in templates.items():
        needed = -(-least * len(template) // 100)
        if sum(w in known for w in template) < needed:
            continue
        # A notice with the needed words holds one of any so many different words.
        spare = len(template) - needed + 1
        rare = set(sorted(set(template), key=lambda w: (known[w], w))[:spare])
        past = -1
        for at in (i for i, w in enumerate(spelled) if w in rare):
            if at <= past:
                continue
            first = max(at - len(template), past + 1, 0)
            matched = [(i, first + k) for i, k in align(template, spelled[first : at + len(template)])]
            if len(matched) >= needed and _same_licence(template, spelled, matched, words, tokens):
                start, past = matched[0][1], matched[-1][1]
                found.append((len(matched), {"license": name, "coverage": len(matched) / len(template), "start": tokens[start].start(), "end": tokens[past].end()}))
    kept: list[dict] = []
    for _, notice in sorted(found, key=lambda f: (-f[0], -f[1]["coverage"], f[1]["start"])):
        if all(notice["end"] <= other["start"] or notice["start"] >= other["end"] for other in kept):
            kept.append(notice)
    return sorted(kept, key=lambda notice: notice["start"])


def scan_licenses(
    documents: DataFrame, templates: Mapping[str, str] = TEMPLATES, least: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, notices) for every row: the licence notices in its whole text.

    A notice has at least `least` per cent of the words of its template.

    Positions count code points; the end is exclusive.  A null or empty text has no
    notices; repeated rows each give a row.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    cut = {name: _WORD.findall(text.lower()) for name, text in templates.items()}

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "text"):
                found = [find_notices(text, cut, least) if text else [] for text in batch.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, _FOUND)], ["id", "notices"])

    return rows.mapInArrow(scanned, f"id {rows.schema['id'].dataType.simpleString()}, notices {FOUND_TYPE}")


def license_report(spark, root: str) -> DataFrame:
    """Per document: the licences it names or quotes, and where."""
    found = scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), F.size("notices").cast("long").alias("n_notices"), F.array_distinct("notices.license").alias("licenses"), "notices")
