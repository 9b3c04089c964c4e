"""Recognition of software and content licences in texts by their sentences.

Known licence sentences have identifiers; a rule is an ordered sequence of them. A
text is cut wherever a sentence may begin or end, and a known sentence is found as a
run of such parts, so it does not matter where its lines are wrapped. A rule matches
where its identifiers follow one another, with other sentences in between allowed up to
a gap.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Normalised sentences that licences and licence notices consist of, with their identifiers.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-notice",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement": "mit-warranty",
    "released under the mit license": "mit-reference",
    "licensed under the mit license": "mit-reference",
    "this project is licensed under the mit license": "mit-reference",
    "licensed under the apache license version 2 0": "apache-2-reference",
    "licensed under the apache license version 2 0 the license": "apache-2-reference",
    "you may not use this file except in compliance with the license": "apache-2-compliance",
    "you may obtain a copy of the license at http www apache org licenses license 2 0": "apache-2-copy",
    "you may obtain a copy of the license at http www apache org licenses license 2 0 unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied": "apache-2-copy",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-endorsement",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2-reference",
    "if a copy of the mpl was not distributed with this file you can obtain one at http mozilla org mpl 2 0": "mpl-2-copy",
    "if a copy of the mpl was not distributed with this file you can obtain one at https mozilla org mpl 2 0": "mpl-2-copy",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "0bsd-grant",
    "the software is provided as is and the author disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness": "isc-warranty",
    "to the extent possible under law the author s have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide": "cc0-dedication",
    "you should have received a copy of the cc0 public domain dedication along with this software": "cc0-copy",
    "this work is licensed under cc0 1 0": "cc0-reference",
    "licensed under cc0 1 0": "cc0-reference",
    "this is free and unencumbered software released into the public domain": "unlicense-dedication",
    "this software is provided as is without any express or implied warranty": "zlib-warranty",
    "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions": "zlib-grant",
}

# Ordered rules: a licence and the sentences that, in this order, show it. A longer rule wins over its parts.
RULES = [
    ("MIT", ("mit-grant", "mit-notice", "mit-warranty")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-reference",)),
    ("Apache-2.0", ("apache-2-reference", "apache-2-compliance", "apache-2-copy")),
    ("Apache-2.0", ("apache-2-reference",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-endorsement")),
    ("BSD-2-Clause", ("bsd-grant",)),
    ("MPL-2.0", ("mpl-2-reference", "mpl-2-copy")),
    ("MPL-2.0", ("mpl-2-reference",)),
    ("ISC", ("isc-grant", "isc-warranty")),
    ("ISC", ("isc-grant",)),
    ("0BSD", ("0bsd-grant", "isc-warranty")),
    ("0BSD", ("0bsd-grant",)),
    ("CC0-1.0", ("cc0-dedication", "cc0-copy")),
    ("CC0-1.0", ("cc0-dedication",)),
    ("CC0-1.0", ("cc0-reference",)),
    ("Unlicense", ("unlicense-dedication",)),
    ("Zlib", ("zlib-warranty", "zlib-grant")),
]

# The GNU licences by short name, with their full names and versions.
GNU_LICENSES = {
    "GPL": ("gnu general public license", ["2.0", "3.0"]),
    "LGPL": ("gnu lesser general public license", ["2.1", "3.0"]),
    "AGPL": ("gnu affero general public license", ["3.0"]),
}
# The Creative Commons licences by short name, with the terms in their full names, and their versions.
CREATIVE_COMMONS = {
    "BY": "attribution",
    "BY-SA": "attribution sharealike",
    "BY-ND": "attribution noderivatives",
    "BY-NC": "attribution noncommercial",
    "BY-NC-SA": "attribution noncommercial sharealike",
    "BY-NC-ND": "attribution noncommercial noderivatives",
}
CREATIVE_COMMONS_VERSIONS = {"3.0": "unported", "4.0": "international"}

# Sentences that may stand between two of a rule's sentences, such as copyright lines.
LARGEST_GAP = 3

MATCHES = "doc_id long, license string, first_sentence int, last_sentence int, sentence_ids array<string>"


# Where a part ends: at . ! ? ; or : before white space, and at every line break.
_BREAK = re.compile(r"(?<=[.!?;:])\s+|[\r\n]\s*")
_LINE_END = re.compile(r"\r\n?|\n")
# Number or letter of a list item, such as "1.", "2)" or "(a)", with its text on the same line.
_ITEM = re.compile(r"[^\w\r\n]*(?:\d{1,3}|[a-z]|[ivx]+)(?:\)|\.(?=\s))[^\S\r\n]+(?=\S)", re.IGNORECASE)


def normalised(text: str) -> str:
    """Lower-case runs of letters and digits, joined by single spaces."""
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def _add_gnu_notices() -> None:
    for subject in ("program", "library", "software"):
        SENTENCES[
            f"this {subject} is distributed in the hope that it will be useful but without any warranty without even "
            "the implied warranty of merchantability or fitness for a particular purpose"
        ] = "gpl-warranty"
    for short, (name, versions) in GNU_LICENSES.items():
        for version in versions:
            number = normalised(version.removesuffix(".0"))
            key = f"{short.lower()}-{version.removesuffix('.0')}"
            for start in ("", "this work is ", "this project is "):
                SENTENCES[f"{start}licensed under the {name} version {number}"] = f"{key}-reference"
            for subject in ("program", "library", "software"):
                terms = f"this {subject} is free software you can redistribute it and or modify it under the terms of the {name}"
                publisher = "as published by the free software foundation"
                later = f"{terms} {publisher} either version {number} of the license or at your option any later version"
                SENTENCES[later] = f"{key}-later-grant"
                SENTENCES[f"{terms} version {number} {publisher}"] = f"{key}-only-grant"
                SENTENCES[f"{terms} {publisher} version {number} of the license"] = f"{key}-only-grant"
            for kind in ("later", "only"):
                license_name = f"{short}-{version}-{'or-later' if kind == 'later' else 'only'}"
                RULES.append((license_name, (f"{key}-{kind}-grant", "gpl-warranty")))
                RULES.append((license_name, (f"{key}-{kind}-grant",)))
            RULES.append((f"{short}-{version}-only", (f"{key}-reference",)))


def _add_creative_commons_notices() -> None:
    for short, terms in CREATIVE_COMMONS.items():
        for version, scope in CREATIVE_COMMONS_VERSIONS.items():
            key = f"cc-{short.lower()}-{version.removesuffix('.0')}-reference"
            names = [f"cc {normalised(short)} {normalised(version)}"]
            names += [f"{article} creative commons {terms} {normalised(version)} {scope} license" for article in ("a", "the")]
            for name in names:
                SENTENCES[f"licensed under {name}"] = SENTENCES[f"this work is licensed under {name}"] = key
            RULES.append((f"CC-{short}-{version}", (key,)))


def _add_identifier_lines() -> None:
    """Lines such as ``SPDX-License-Identifier: MIT``, for every licence with a rule."""
    for name in sorted({name for name, _ in RULES}):
        key = f"{name.lower()}-identifier"
        SENTENCES[f"spdx license identifier {normalised(name)}"] = key
        RULES.append((name, (key,)))


_add_gnu_notices()
_add_creative_commons_notices()
_add_identifier_lines()


def parts_of(text: str) -> list[tuple[str, bool, bool]]:
    """Normalised parts of a text, each with whether it counts as text and whether a sentence ends with it.

    A single line break may be a wrapped line and ends no sentence; an empty line does.
    Numbers of list items are parts that do not count.
    """
    parts, at = [], 0
    while at < len(text):
        item = _ITEM.match(text, at)
        if item:
            parts.append((normalised(item[0]), False, False))
            at = item.end()
        gap = _BREAK.search(text, at)
        end, stop = gap.span() if gap else (len(text), len(text))
        words = normalised(text[at:end])
        closed = text[end - 1:end] in tuple(".!?;:") or len(_LINE_END.findall(text[end:stop])) > 1
        if words:
            parts.append((words, not words.isdigit(), closed))
        elif parts:
            parts[-1] = (*parts[-1][:2], True)
        at = stop
    return parts


@lru_cache(maxsize=8)
def _index(sentences: tuple[str, ...]) -> tuple[list[str], list[str]]:
    """The sentences in order, and a few long words of which every sentence has at least one."""
    left, words = [set(sentence.split()) for sentence in sentences], []
    while left:
        counts: dict[str, int] = {}
        for sentence in left:
            longest = max(map(len, sentence))
            for word in sentence:
                if len(word) >= min(longest, 7):
                    counts[word] = counts.get(word, 0) + 1
        words.append(max(counts, key=lambda word: (counts[word], word)))
        left = [sentence for sentence in left if words[-1] not in sentence]
    return sorted(sentences), words


def _known_from(parts: list[tuple[str, bool, bool]], at: int, sentences: dict[str, str], ordered: list[str]) -> tuple[int, str] | None:
    """End and identifier of the longest known sentence that begins with a part."""
    words, found = "", None
    for end in range(at, len(parts)):
        words = f"{words} {parts[end][0]}" if words else parts[end][0]
        if words in sentences:
            found = end + 1, sentences[words]
        following = bisect_left(ordered, words)
        if following == len(ordered) or not ordered[following].startswith(words):
            break
    return found


def known_sentences(text: str, sentences: dict[str, str]) -> list[tuple[int, str]]:
    """Number (from 0) and identifier of every known sentence of a text."""
    ordered, words = _index(tuple(sentences))
    lower = text.lower()
    if not any(word in lower for word in words):
        return []
    whole = normalised(text)
    if not any(sentence in whole for sentence in sentences):
        return []
    parts, known = parts_of(text), []
    number, begun, at = 0, False, 0
    while at < len(parts):
        found = _known_from(parts, at, sentences, ordered)
        if found:
            number += begun  # what stands on the lines before is a sentence of its own
            known.append((number, found[1]))
            number, begun, at = number + 1, False, found[0]
            continue
        _, counts, closed = parts[at]
        begun |= counts
        if closed and begun:
            number, begun = number + 1, False
        at += 1
    return known


def recognised(text: str, sentences: dict[str, str], rules: list[tuple[str, tuple[str, ...]]]) -> list[tuple]:
    """Licences that a text shows: name, first and last sentence (from 0) and the sentence identifiers.

    Known sentences are read from the front; at each, the longest rule that matches from
    there on wins, and reading goes on behind it.
    """
    known = known_sentences(text, sentences)
    found, at = [], 0
    while at < len(known):
        best = max((r for r in rules if _matches(known, at, r[1])), key=lambda r: len(r[1]), default=None)
        if best:
            part = known[at:at + len(best[1])]
            found.append((best[0], part[0][0], part[-1][0], [name for _, name in part]))
        at += len(best[1]) if best else 1
    return found


def _matches(known: list[tuple[int, str]], at: int, rule: tuple[str, ...]) -> bool:
    part = known[at:at + len(rule)]
    near = all(b[0] - a[0] <= LARGEST_GAP + 1 for a, b in zip(part, part[1:]))
    return near and tuple(name for _, name in part) == rule


def scan_licenses(
    documents: DataFrame, sentences: dict[str, str] = SENTENCES, rules: list[tuple[str, tuple[str, ...]]] = RULES,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Every licence found in every text, one row per match.

    Returns ``doc_id``, ``license``, ``first_sentence`` and ``last_sentence`` (counted
    from 0) and ``sentence_ids``. ``sentences`` maps normalised sentences to
    identifiers. Wrapped lines count as one sentence, a known sentence as one even if it
    holds a colon or semicolon, and numbers of list items as none. A text that repeats a notice has a row for each; null and empty texts
    have none. Other columns are ignored.
    """

    def scan(batches):
        for batch in batches:
            rows = [
                (doc_id, *match)
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"])
                for match in recognised(text.as_py() or "", sentences, rules)
            ]
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.list_(pa.string())]
            names = ["doc_id", "license", "first_sentence", "last_sentence", "sentence_ids"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    chosen = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return chosen.mapInArrow(scan, MATCHES)
