"""License notices in documents, found by MinHash over overlapping windows.

A window of shingles of a template and the same window in a text have equal
MinHash values; an edited window shares each value with a chance of its
similarity. With eight values a similarity of one half is found with a chance
of 99.6 percent at a single place, and a notice has many. Every place found is
then decided by how many of the template's shingles the text really has there.
A notice shorter than a shingle is one shingle of its own length.

Related licenses share most of their notices. The words that tell them apart
must be there, and of notices that overlap in a text only the fullest counts.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.word_arrays import folded_bytes, gram_hashes, mix, text_slices, word_hashes, word_spans
from stationflow.session import table

#: Name of the notice that stands before license identifiers; the identifiers are the licenses found.
SPDX = "SPDX"
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met")
#: Licenses of the GNU family: title, the word after "GNU" that tells it apart, and versions.
_GNU = {
    "GPL": ("General Public License", r"(?!lesser|library|affero)\w+", ("1.0", "2.0", "3.0")),
    "LGPL": ("Lesser General Public License", "(?:lesser|library)", ("2.0", "2.1", "3.0")),
    "AGPL": ("Affero General Public License", "affero", ("3.0",)),
}
_GNU_GRANT = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published "
              "by the Free Software Foundation")


def _gnu_notices() -> Iterator[tuple[str, str]]:
    """Notices with each version, then those without: on equal terms the first one counts."""
    for name, (title, _, versions) in _GNU.items():
        for version in versions:
            number = version.removesuffix(".0")
            yield f"{name}-{version}", f"Licensed under the GNU {title}, version {number}."
            yield f"{name}-{version}", f"{_GNU_GRANT.format(title)}, either version {number} of the License"
    for name, (title, _, _) in _GNU.items():
        yield name, f"Licensed under the GNU {title}."
        yield name, _GNU_GRANT.format(title)


#: License identifiers and the notices that declare them. A family's name stands for a notice
#: that does not say which of its licenses it means.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "You may not use this file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-3-Clause", _BSD),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
                "License as published by the Free Software Foundation, either version 3 of the License"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("All-Rights-Reserved", "All rights reserved."),
    (SPDX, "SPDX-License-Identifier:"),
    ("BSD-4-Clause", _BSD), ("BSD-2-Clause", _BSD), ("BSD", _BSD),
    *_gnu_notices(),
)


def _gnu_words(word: str, version: str) -> str:
    """Pattern for the first GNU license named and its version, on either side of the name."""
    number = version.replace(".0", "(?! [1-9])").replace(".", " ")
    return (rf"(?:(?!\bgnu\b).)*(?:\bversion {number}(?: 0)?(?: only)? of the gnu {word}|"
            rf"\bgnu {word}(?: (?!version\b|v\d)\w+){{0,14}}? (?:version |v ?){number}\b)")


#: What the words from a notice's beginning on must match, where its shingles do not tell the license.
TELLING_WORDS = {
    "BSD-4-Clause": "(?=.*advertising materials mentioning).*endorse or promote",
    "BSD-3-Clause": "(?!.*advertising materials mentioning).*endorse or promote",
    "BSD-2-Clause": "(?!.*endorse or promote).*this software is provided",
    **{name: rf"(?:(?!\bgnu\b).)*\bgnu {word}" for name, (_, word, _) in _GNU.items()},
    **{f"{name}-{v}": _gnu_words(word, v) for name, (_, word, versions) in _GNU.items() for v in versions},
}
#: Words after a notice's beginning that may tell the license: the conditions of the BSD licenses have about 200.
_TELLING_SPAN = 250
_IDENTIFIER = r"\(* *[A-Za-z0-9][A-Za-z0-9.+-]* *\)*"
_TAG = re.compile(rf"(?i:SPDX-License-Identifier) *:[ \t]*({_IDENTIFIER}(?: *\b(?:AND|OR|WITH) +{_IDENTIFIER})*)")
_WORD_START = re.compile("(?<![A-Za-z0-9\x80-\U0010ffff])[A-Za-z0-9\x80-\U0010ffff]")
SHINGLE_WORDS = 5
LEAST_CONTAINMENT = 0.75
_VALUES = 8
_SALTS = mix(np.arange(1, _VALUES + 1, dtype=np.uint64))


class _Words:
    """The folded words of texts: bytes, hashes and the first word of each text."""

    def __init__(self, texts: pa.Array):
        self.data, bounds = folded_bytes(texts, digits=True)
        self.starts, self.first = word_spans(self.data, bounds)
        self.hashes = word_hashes(self.data, self.starts)

    def between(self, a: int, b: int) -> str:
        end = self.starts[b] if b < len(self.starts) else len(self.data)
        return self.data[self.starts[a]:end].tobytes().decode("utf-8", "replace")


def declared_identifiers(text: str) -> Iterator[tuple[str, int]]:
    """License identifiers after SPDX tags, and the word at which each tag begins.

    All licenses of an expression count, exceptions to them do not. ``-only``,
    ``-or-later`` and ``+`` are left out, as other notices do not tell them.
    """
    word = counted = 0
    for tag in _TAG.finditer(text):
        word += sum(1 for _ in _WORD_START.finditer(text, counted, tag.start()))
        counted = tag.start()
        expression = re.sub(r"\bWITH +[^\s()]+", " ", tag[1])
        for name in re.findall(r"[^\s()]+", expression):
            if name not in ("AND", "OR"):
                yield re.sub(r"(?:-only|-or-later|\+)?\.?$", "", name, count=1), word


def _window_values(shingles: np.ndarray, widths: Sequence[int]) -> Iterator[tuple[int, int, np.ndarray]]:
    """``(width, value number, MinHash of the window from each shingle on)``; widths are powers of two."""
    for k, salt in enumerate(_SALTS):
        least, width = mix(shingles ^ salt), 1
        while len(least):
            if width in widths and (width > 1 or k == 0):
                yield width, k, least
            if width >= max(widths):
                break
            least, width = np.minimum(least[:-width], least[width:]), 2 * width


def _stretches(places: list[int], shingles: list[int], size: int) -> Iterator[tuple[int, int, int]]:
    """``(distinct shingles, first place, last place)`` of every stretch that holds enough of a notice's ``size`` shingles."""
    for i, begin in enumerate(places):
        seen, last = set(), begin
        for place, shingle in zip(places[i:], shingles[i:]):
            if place > begin + 2 * size or len(seen) == size:
                break
            if shingle not in seen:
                seen.add(shingle)
                last = place
        if len(seen) >= LEAST_CONTAINMENT * size:
            yield len(seen), begin, last


class Templates:
    """Shingle sets of notices, and an index from window values to notices."""

    def __init__(self, notices: Sequence[tuple[str, str]]):
        self.names, self.sets, self.short, index = [], [], {}, {}
        for name, text in notices:
            words = _Words(pa.array([text], pa.string())).hashes
            if not len(words):
                raise ValueError(f"notice without a word: {text!r}")
            shingles = gram_hashes(words, min(SHINGLE_WORDS, len(words)))
            if len(words) < SHINGLE_WORDS:
                self.short.setdefault(len(words), []).append((shingles[0], len(self.names)))
            else:
                width = 1 << (len(shingles).bit_length() - 1)
                for w, k, least in _window_values(shingles, [width]):
                    for value in least.tolist():
                        index.setdefault((w, k), []).append((value, len(self.names)))
            self.names.append(name), self.sets.append(np.unique(shingles))
        self.telling = [re.compile(TELLING_WORDS.get(name, "")) for name in self.names]
        self.widths = sorted({w for w, _ in index})
        self.index = {}
        for key, entries in index.items():
            values, owners = zip(*sorted(set(entries)))
            cells = np.zeros(1 << 16, dtype=bool)
            cells[np.array(values, dtype=np.uint64) >> np.uint64(48)] = True
            self.index[key] = np.array(values, dtype=np.uint64), np.array(owners), cells

    def _candidates(self, words: _Words) -> Iterator[tuple[int, int, float, int, int]]:
        """``(text, notice, containment, first word, end)`` of every place that holds enough of a notice."""
        first = words.first
        for n, notices in self.short.items():
            grams = gram_hashes(words.hashes, n)
            for value, owner in notices:
                for at in np.flatnonzero(grams == value).tolist():
                    text = int(np.searchsorted(first, at, side="right")) - 1
                    if at + n <= first[text + 1]:
                        yield text, owner, 1.0, at, at + n
        shingles = gram_hashes(words.hashes, SHINGLE_WORDS)
        places: set[tuple[int, int]] = set()
        for width, k, least in _window_values(shingles, self.widths) if self.widths else ():
            values, owners, cells = self.index[width, k]
            near = np.flatnonzero(cells[least >> np.uint64(48)])
            low, high = (np.searchsorted(values, least[near], side) for side in ("left", "right"))
            for at, a, b in zip(near[low < high].tolist(), low[low < high].tolist(), high[low < high].tolist()):
                # Neighbouring windows point to one place.
                places.update((int(owner), at // (1 + len(self.sets[owner]) // 2)) for owner in owners[a:b])
        for owner, cell in places:
            size = len(self.sets[owner])
            middle = cell * (1 + size // 2)
            for text in {int(np.searchsorted(first, m, side="right")) - 1 for m in (middle, middle + size // 2)}:
                if not 0 <= text < len(first) - 1:
                    continue
                a = max(int(first[text]), middle - size)
                b = max(a, min(int(first[text + 1]) - SHINGLE_WORDS + 1, middle + 2 * size + 1))
                hits = a + np.flatnonzero(np.isin(shingles[a:b], self.sets[owner]))
                for n, begin, last in _stretches(hits.tolist(), shingles[hits].tolist(), size):
                    yield text, owner, n / size, begin, last + SHINGLE_WORDS

    def found(self, texts: pa.Array) -> Iterator[tuple[int, int, float, int]]:
        """``(text, notice, containment, first word)``, the best place of each notice in each text."""
        words = _Words(texts)
        by_text: dict[int, list[tuple]] = {}
        for text, owner, share, begin, end in set(self._candidates(words)):
            context = words.between(begin, min(int(words.first[text + 1]), max(end, begin + _TELLING_SPAN)))
            if self.telling[owner].match(context):
                size = len(self.sets[owner])
                by_text.setdefault(text, []).append((-round(share * size), -share, owner, begin, end))
        for text, candidates in sorted(by_text.items()):
            taken: list[tuple[int, int]] = []
            best: dict[int, tuple[float, int]] = {}
            for _, share, owner, begin, end in sorted(candidates):
                i = bisect_left(taken, (begin, end))
                if (i == 0 or taken[i - 1][1] <= begin) and (i == len(taken) or end <= taken[i][0]):
                    taken.insert(i, (begin, end))
                    best[owner] = min(best.get(owner, (0.0, 0)), (share, begin - int(words.first[text])))
            for owner, (share, word) in sorted(best.items()):
                yield text, owner, -share, word


def scan_licenses(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES) -> DataFrame:
    """``id, license, notice, containment, first_word`` for every notice in ``docs`` (``id, text``).

    ``notice`` counts the notices from 0. Case and punctuation do not matter. A
    notice named :data:`SPDX` gives a row for every license identifier that follows
    it. A null or empty text has no notice; repeated rows are scanned each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Templates(notices))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = shared.value
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows = []
                for text, owner, share, word in templates.found(part.column("text")):
                    licenses = {templates.names[owner]: word}
                    if templates.names[owner] == SPDX:
                        # Reversed, so that the first place of each identifier stays.
                        licenses = dict(reversed([*declared_identifiers(part.column("text")[text].as_py())]))
                    rows += [(part.column("id")[text].as_py(), name, owner, share, at) for name, at in licenses.items()]
                columns = list(zip(*rows)) or [[]] * 5
                kinds = (pa.int64(), pa.string(), pa.int64(), pa.float64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 ["id", "license", "notice", "containment", "first_word"])
    return docs.select("id", "text").mapInArrow(
        run, "id long, license string, notice long, containment double, first_word long")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in every document: ``doc_id, license, notice, containment, first_word``."""
    docs = table(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return scan_licenses(docs).withColumnRenamed("id", "doc_id")
