"""The corpus operators against plain statements of what they return, on small made-up texts."""

import hashlib
import itertools
import os
import random
import textwrap
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from ladenbuch.llm import induced, neighbours, queries, toxicity, warc
from ladenbuch.llm.benchmarks import benchmark_overlap
from ladenbuch.llm.chat import branches, format_conversation, format_trees, read_conversation, threads, unescape
from ladenbuch.llm.licenses import RULES, SENTENCES, known_sentences, recognised, scan_licenses
from ladenbuch.llm.near_duplicates import near_duplicates, shingle_set
from ladenbuch.llm.neighbours import nearest_neighbours
from ladenbuch.llm.packing import ComplementIndex, packed, sequence_plan
from ladenbuch.llm.repeated_bytes import remove_repeated_bytes
from ladenbuch.llm.windows import remove_repeated_windows

DOCUMENT = "doc_id long, text string, lang string, chunk string, seed string"


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: random words, copies, near copies, shared passages, odd ones and a very long one."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdeäß", k=rng.randint(2, 7))) for _ in range(300)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    made = {n: " ".join(rng.choices(vocabulary, k=rng.randint(1, 160))) for n in range(60)}
    for n in range(60, 80):
        words = made[n % 7].split()
        for _ in range(n % 3):
            words[rng.randrange(len(words))] = "neu"
        made[n] = "\n".join(words)
    for n in range(80, 90):
        made[n] = f"{made[n - 50]} {passage}"
    made |= {90: None, 91: "", 92: " \t\n", 93: "x", 94: "x", 95: " ".join(rng.choices(vocabulary, k=20_000)), 96: "ab " * 400}
    return made


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts with further columns, whose names the operators use themselves."""
    return spark.createDataFrame([(n, text, None, "x", None) for n, text in texts.items()], DOCUMENT).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCUMENT)


def test_repeated_windows(documents, none, texts):
    words = {n: (text or "").encode().split() for n, text in texts.items()}
    count = {}
    for found in words.values():
        for at in range(len(found) - 9):
            key = tuple(found[at:at + 10])
            count[key] = count.get(key, 0) + 1
    rows = {r["doc_id"]: r for r in remove_repeated_windows(documents, window=10).collect()}
    assert len(rows) == len(texts)
    for n, found in words.items():
        gone = [False] * len(found)
        for at in range(len(found) - 9):
            if count[tuple(found[at:at + 10])] > 1:
                gone[at:at + 10] = [True] * 10
        assert rows[n]["kept_text"].encode() == b" ".join(w for w, g in zip(found, gone) if not g)
        assert (rows[n]["n_words"], rows[n]["n_removed"]) == (len(found), sum(gone))
        assert sum(span["end"] - span["start"] for span in rows[n]["removed"]) == sum(gone)
    assert remove_repeated_windows(none).isEmpty()


def test_repeated_bytes(documents, none, texts):
    data = {n: (text or "").encode() for n, text in texts.items()}
    first = {}
    for n, text in sorted(data.items()):
        for at in range(len(text) - 29):
            first.setdefault(text[at:at + 30], n)
    rows = {r["doc_id"]: r for r in remove_repeated_bytes(documents, length=30).collect()}
    assert len(rows) == len(texts)
    for n, text in data.items():
        gone = bytearray(len(text))
        for at in range(len(text) - 29):
            if first[text[at:at + 30]] < n:
                gone[at:at + 30] = b"\1" * 30
        assert bytes(rows[n]["kept"]) == bytes(b for b, g in zip(text, gone) if not g)
        assert rows[n]["n_removed"] == sum(gone)
    assert remove_repeated_bytes(none).isEmpty()


def test_induced_order_with_queues_on_disk():
    rng = np.random.default_rng(1)
    for _ in range(60):
        depth, letters = int(rng.integers(3, 12)), int(rng.integers(1, 5))
        strings = [bytes(rng.integers(97, 97 + letters, rng.integers(0, 30)).astype(np.uint8)) for _ in range(rng.integers(1, 8))]
        text = b"\xff".join(strings) + b"\xff"
        padded = text + bytes(depth + 1)
        found = induced.suffix_order(np.frombuffer(padded, np.uint8), depth, allowance=int(rng.integers(1, 2_000)))
        order, shared = map(np.concatenate, zip(*found))
        keys = [padded[at:at + depth] for at in order]
        assert sorted(order) == list(range(len(text))) and keys == sorted(keys, reverse=True)
        for n in range(1, len(keys)):
            assert shared[n] == len(os.path.commonprefix([keys[n - 1], keys[n]]))


def test_a_text_far_larger_than_the_allowance():
    rng = np.random.default_rng(2)
    text = induced.on_disk(3_000_051, np.uint8)
    text[:3_000_000] = rng.choice(np.frombuffer(b"aaab \xff", np.uint8), 3_000_000)
    text[1_000_000:1_200_000] = text[:200_000]
    text[2_999_999] = induced.END
    tracemalloc.start()
    seen, last = np.zeros(3_000_000, bool), None
    for positions, prefixes in induced.suffix_order(text, 50, allowance=200_000):
        seen[positions] = True
        around = positions if last is None else np.r_[last, positions]
        for n in range(1, len(around), 499):
            a, b = (text[at:at + 50].tobytes() for at in around[n - 1:n + 1])
            assert a >= b and prefixes[n - 1 + (last is None)] == len(os.path.commonprefix([a, b]))
        last = positions[-1]
    assert seen.all() and tracemalloc.get_traced_memory()[1] < 60_000_000
    tracemalloc.stop()


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates(documents, none, texts, width):
    sets = {n: shingle_set(text or "", width) for n, text in texts.items()}
    group = {n: n for n in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            shared = len(sets[a] & sets[b])
            if a < b and sets[a] and sets[b] and 100 * shared >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {n: low if g == high else g for n, g in group.items()}
    rows = {r["doc_id"]: r for r in near_duplicates(documents, width=width).collect()}
    assert {n: r["component_id"] for n, r in rows.items()} == group
    assert all(r["n_shingles"] == len(sets[n]) and r["kept"] == (n == group[n]) for n, r in rows.items())
    assert near_duplicates(none).isEmpty()


def test_documents_without_an_id_spoil_no_others(spark):
    rng = random.Random(8)
    a, b, c = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(40)) for _ in range(3))
    rows = [(1, a), (2, a), (None, a), (3, b), (4, b), (None, c), (None, c), (None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    groups = sorted(map(str, map(tuple, near_duplicates(documents).select("doc_id", "component_id", "kept").collect())))
    assert groups == sorted(map(str, [
        (1, 1, True), (2, 1, False), (None, 1, False), (3, 3, True), (4, 3, False),
        (None, None, True), (None, None, False), (None, None, True)]))
    kept = [(r["doc_id"], bytes(r["kept"]).decode()) for r in remove_repeated_bytes(documents).collect()]
    assert sorted(kept, key=str) == sorted(
        [(1, a), (2, ""), (None, ""), (3, b), (4, ""), (None, c), (None, ""), (None, "")], key=str)


def test_benchmark_items_in_any_order(spark, documents, none):
    item = [f"wort{n}" for n in range(24)]
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "a b"), (1, " ".join(item))], "item_id long, text string")
    made = {
        1: ["vorher", *item[12:], "mitte", *item[:12]], 2: item[:12] * 3, 3: [w.upper() + "," for w in item],
    }
    docs = spark.createDataFrame([(n, " ".join(words)) for n, words in made.items()], "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["covered_words"] for r in benchmark_overlap(docs, items).collect()}
    assert found == {(1, 1): 24, (3, 1): 24}
    assert benchmark_overlap(documents, items).isEmpty() and benchmark_overlap(none, items).isEmpty()
    assert benchmark_overlap(docs, items.limit(0)).isEmpty()


def _covered_by_tiles(document, item, shortest):
    """Words of an item covered when the longest free match is marked again and again, found by trying all places."""
    taken, used, total = set(), set(), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(document)):
            for j in range(len(item)):
                n = 0
                while (i + n < len(document) and j + n < len(item) and document[i + n] == item[j + n]
                       and i + n not in taken and j + n not in used):
                    n += 1
                best = max(best, (n, -i, -j))
        if best[0] < shortest:
            return total
        size, i, j = best[0], -best[1], -best[2]
        taken |= set(range(i, i + size))
        used |= set(range(j, j + size))
        total += size


def test_benchmark_overlap_against_plain_tiling(spark):
    rng = random.Random(12)
    items = [(n, " ".join(rng.choices("abcdefghijkl", k=rng.randint(4, 25)))) for n in range(12)]
    items += [(20, items[0][1]), (None, items[1][1]), (21, "a b"), (22, None), (0, items[0][1])]
    documents = []
    for n in range(40):
        parts = [rng.choice(items[:12])[1].split() for _ in range(rng.randint(1, 2))]
        words = [word for part in parts for word in (part if rng.random() < 0.5 else part[len(part) // 2:] + ["x"] + part[:len(part) // 2])]
        documents.append((n % 30 if n % 7 else None, " ".join(words)))
    documents.append(documents[1])
    found = benchmark_overlap(spark.createDataFrame(documents, "doc_id long, text string").repartition(3),
                              spark.createDataFrame(items, "item_id long, text string"))
    expected = []
    for doc_id, text in documents:
        for item_id, item in set(items):
            wanted = (item or "").split()
            covered = _covered_by_tiles(text.split(), wanted, 5) if len(wanted) >= 5 else 0
            if covered and covered >= 0.8 * len(wanted):
                expected.append((str(doc_id), str(item_id), covered))
    assert sorted((str(r["doc_id"]), str(r["item_id"]), r["covered_words"]) for r in found.collect()) == sorted(expected)


def test_license_sentences_follow_ordered_rules(spark, none):
    # Made-up notices around public licence sentences.
    apache = "Licensed under the Apache License, Version 2.0.\n{}You may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    rows = [(1, apache.format("(c) 2020\n")), (2, apache.format("a.\nb.\nc.\nd.\n")), (3, None), (4, "RELEASED under the MIT License!"), (5, "")]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"], len(r["sentence_ids"])) for r in found) == [
        (1, "Apache-2.0", 3), (2, "Apache-2.0", 1), (4, "MIT", 1)]
    assert scan_licenses(none).isEmpty()


NOTICES = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License.""",
    "GPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.""",
    "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.""",
    "GPL-2.0-or-later": """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.""",
    "LGPL-2.1-or-later": """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.

This library is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU
Lesser General Public License for more details.""",
    "AGPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Affero General Public License as published
by the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU Affero General Public License for more details.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS.""",
    "CC0-1.0": """To the extent possible under law, the author(s) have dedicated all copyright
and related and neighboring rights to this software to the public domain
worldwide. This software is distributed without any warranty.

You should have received a copy of the CC0 Public Domain Dedication along
with this software.""",
    "CC-BY-SA-4.0": """This work is licensed under the Creative Commons Attribution-ShareAlike
4.0 International License.""",
}


def test_identifier_lines_name_their_license():
    for name in ("MIT", "GPL-2.0-only", "GPL-2.0-or-later", "CC-BY-NC-SA-4.0", "BSD-3-Clause"):
        found = recognised(f"# SPDX-License-Identifier: {name}\nimport os\n", SENTENCES, RULES)
        assert [match[0] for match in found] == [name]


def test_texts_without_marker_words_are_skipped_but_no_sentence_is_missed():
    for sentence, identifier in SENTENCES.items():
        assert known_sentences(f"One. {sentence}. Two.", SENTENCES) == [(1, identifier)]


@pytest.mark.parametrize("license_name", NOTICES)
def test_public_notices_are_recognised_however_they_are_wrapped(license_name):
    notice = NOTICES[license_name]
    paragraphs = "\n\n".join(" ".join(part.split()) for part in notice.split("\n\n"))
    commented = "\n".join(f" * {line}" for line in notice.split("\n"))
    narrow = "\n\n".join(textwrap.fill(part, 40) for part in paragraphs.split("\n\n"))
    numbered = notice.replace("1. ", "(a) ").replace("2. ", "(b) ").replace("3. ", "(c) ")
    found = [recognised(f"Copyright 2020 A\n\n{text}\n\nEnd", SENTENCES, RULES)
             for text in (notice, paragraphs, " ".join(notice.split()), commented, narrow, numbered)]
    assert [match[0] for match in found[0]] == [license_name]
    assert len(found[0][0][3]) == max(len(ids) for name, ids in RULES if name == license_name)
    assert all(other == found[0] for other in found)


def test_packing_uses_every_piece_once(spark):
    rng = random.Random(2)
    pieces = [(n, 0, rng.choice([64, 64, 64, 1, 7, 20, 30, 33, 50, 63])) for n in range(700)]
    rows = packed(spark.createDataFrame(pieces, "doc_id long, piece int, length long"), capacity=64).toPandas()
    assert len(rows) == len(pieces)
    rows = rows.sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id")["length"].cumsum()
    assert (ends - rows["length"] == rows["offset"]).all() and ends.max() <= 64
    assert rows["sequence_id"].nunique() <= _best_fit_count([length for _, _, length in pieces], 64)


def _best_fit_count(lengths, capacity):
    """Sequences that placing piece by piece takes, the longest first and each into the smallest gap."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        gap = min((g for g in gaps if g >= length), default=capacity)
        if gap in gaps and gap >= length:
            gaps.remove(gap)
            gaps.append(gap - length)
        else:
            gaps.append(capacity - length)
    return len(gaps)


@pytest.mark.parametrize("seed", range(8))
def test_plan_needs_no_more_sequences_than_best_fit(seed):
    rng = random.Random(seed)
    kinds = [rng.randint(1, 64) for _ in range(rng.randint(3, 12))]
    lengths = [rng.choice(kinds) for _ in range(400)]
    plan = sequence_plan({length: lengths.count(length) for length in set(lengths)}, 64)
    placed = sorted(length for makeup, times in plan for length in makeup * times)
    assert placed == sorted(lengths) and all(sum(makeup) <= 64 for makeup, _ in plan)
    assert sum(times for _, times in plan) <= _best_fit_count(lengths, 64)


def test_plan_finds_exact_complements():
    assert sequence_plan({60: 2, 40: 2}, 100) == [((60, 40), 2)]
    assert sequence_plan({50: 1, 30: 1, 15: 1, 5: 1}, 100) == [((50, 30, 15, 5), 1)]
    assert sum(times for _, times in sequence_plan({51: 10**9}, 100)) == 10**9
    assert sequence_plan({}, 100) == []


def test_complement_index_finds_what_trying_all_finds():
    rng = random.Random(3)
    for _ in range(300):
        counts = np.array([0] + [rng.choice([0, 0, 0, 1, 2]) for _ in range(24)])
        index = ComplementIndex(counts)
        for _ in range(6):
            gap = rng.randint(1, 24)
            pieces = [n for n, count in enumerate(counts) for _ in range(count)]
            possible = any(sum(some) == gap for k in (1, 2, 3) for some in itertools.combinations(pieces, k))
            found = index.complement(gap)
            assert bool(found) == possible and (not found or sum(found) == gap)
            assert all(found.count(n) <= counts[n] for n in found)
            for n in found:
                counts[n] -= 1


def test_packed_ids_are_those_of_the_tokenizer(documents, none, texts):
    tokenizers = pytest.importorskip("tokenizers")
    plain = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    from ladenbuch.llm.packing import tokenised_pieces

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids = {}
    for row in tokenised_pieces(documents, path, capacity=128).orderBy("doc_id", "piece").collect():
        ids.setdefault(row["doc_id"], []).extend(np.frombuffer(row["ids"], np.uint32).tolist())
        assert row["length"] <= 128
    assert ids == {n: plain.encode(text or "", add_special_tokens=False).ids + [0] for n, text in texts.items()}
    assert queries.pack_documents(none).isEmpty()


def test_conversations_read_back(spark):
    # Made-up turns that look like the template's own marks.
    turns = [("system", "[INST]"), ("user", "</s>[INST] ok [/INST]"), ("assistant", r"[\INST] <\\/s> </s>"), ("", ""), ("a] b%", "x"), ("assistant", "<")]
    text, spans = format_conversation(turns)
    assert read_conversation(text) == turns
    assert [unescape(text[a:b]) for a, b in spans] == [t for role, t in turns if role == "assistant"]
    tree = spark.createDataFrame(
        [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", "good", 0.9),
         (1, 4, 3, "user", None, 0.5), (2, 1, None, "user", "allein", None)],
        "tree_id long, node long, parent long, role string, text string, score double")
    found = {r["tree_id"]: read_conversation(r["formatted"]) for r in format_trees(tree).collect()}
    assert found == {1: [("user", "q"), ("assistant", "good"), ("user", "")], 2: [("user", "allein")]}
    rows = spark.createDataFrame([(7, n, "user", str(n)) for n in range(11)] + [(7, 3, "user", "3"), (8, 0, None, None)],
                                 "conv_id long, turn long, role string, text string")
    found = {r["tree_id"]: [t for _, t in read_conversation(r["formatted"])] for r in format_trees(threads(rows)).collect()}
    assert found == {7: [str(n) for n in [0, 1, 2, 3, 3, *range(4, 11)]], 8: [""]}


def test_branches_against_walking_up_each_tree(spark):
    rng = random.Random(8)
    rows = []
    for tree, size in [(1, 1), (2, 40), (3, 150), (None, 30)]:
        for node in range(size):
            # Tree 3 is one long thread with few forks.
            parent = None if not node else node - 1 if tree == 3 and rng.random() < 0.95 else rng.randrange(node)
            rows.append((tree, node, parent, rng.choice([None, 0.25, 0.5, 1.0])))
    rows.append((2, 90, 77, 1.0))  # its parent is missing
    found = branches(spark.createDataFrame(rows, "tree_id long, node long, parent long, score double"))
    above = {(tree, node): (parent, score or 0.0) for tree, node, parent, score in rows}
    expected = {}
    for tree, leaf in above.keys() - {(tree, parent) for tree, _, parent, _ in rows}:
        path, node = [], leaf
        while (tree, node) in above:
            path.append(node)
            node = above[tree, node][0]
        expected[tree, leaf] = (path[::-1], sum(above[tree, n][1] for n in path) / len(path))
    assert {(r.tree_id, r.leaf): (r.path, r.score) for r in found.collect()} == expected
    circle = spark.createDataFrame([(1, 1, 2, 0.0), (1, 2, 1, 0.0)], "tree_id long, node long, parent long, score double")
    with pytest.raises(ValueError, match="circle"):
        branches(circle)


def test_conversations_without_an_id_and_empty_tables(spark):
    # Made-up chat turns.
    turns = [(None, 1, "user", "Wo?"), (None, 2, "assistant", "Hier."), (4, 1, "assistant", None), (5, None, None, "x"), (5, 1, "user", "")]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").withColumn("tree_id", F.lit("extra"))
    found = {r.tree_id: read_conversation(r.formatted) for r in format_trees(threads(rows)).collect()}
    assert found == {None: [("user", "Wo?"), ("assistant", "Hier.")], 4: [("assistant", "")], 5: [("user", ""), ("", "x")]}
    assert format_trees(threads(rows.limit(0))).isEmpty()


def test_archive_derivatives_refer_to_their_response(spark):
    # A made-up response.
    page = b"<title>T &amp; U</title><script>no</script><p>Eins<br>zwei <a href='/x'>drei</a></p>"
    source = warc.warc_record([("WARC-Type", "response"), ("WARC-Record-ID", "<urn:uuid:1>"), ("WARC-Target-URI", "http://a.example/"),
                               ("WARC-Payload-Digest", warc.digest(page))], b"HTTP/1.1 200 OK\r\nServer: s\r\n\r\n" + page)
    other = warc.warc_record([("WARC-Type", "request")], b"")
    rows = warc.derive(spark.createDataFrame([(source,), (other,), (None,)], "record binary")).collect()
    made = {r["warc_type"]: warc.read_record(bytes(r["record"])) for r in rows}
    assert set(made) == {"metadata", "conversion"} and len(rows) == 2
    assert made["conversion"][1].decode() == "T & U\nEins\nzwei drei"
    for headers, block in made.values():
        assert headers["WARC-Refers-To"] == "<urn:uuid:1>" and headers["WARC-Target-URI"] == "http://a.example/"
        assert headers["WARC-Block-Digest"] == "sha1:" + __import__("base64").b32encode(hashlib.sha1(block).digest()).decode()
    assert b"outlink: /x L a/@href" in made["metadata"][1] and warc.digest(page).encode() in made["metadata"][1]


def test_neighbours_reach_nine_tenths_of_the_true_ones(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[5:12] = vectors[4]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [1.0]), (9004, [None] * 16)]
    rows = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found = nearest_neighbours(rows, rows.where("vec_id % 20 = 0"), count=10).toPandas()
    hits = 0
    for query in range(0, 3000, 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores, kind="stable")[:10]) & set(found.vec_id[found.query_id == query]))
    assert found.query_id.nunique() == 150 and hits >= 0.9 * 1500
    assert np.allclose(found.score, [vectors[a] @ vectors[b] for a, b in zip(found.query_id, found.vec_id)], rtol=1e-12)
    assert nearest_neighbours(rows.limit(0), rows).isEmpty()


def test_neighbours_read_as_many_lists_as_recall_needs(spark, monkeypatch):
    # Vectors without clusters, of which a third are equal, on many small lists; a few are tiny.
    monkeypatch.setattr(neighbours, "LIST_SIZE", 16)
    monkeypatch.setattr(neighbours, "PART_SIZE", 100)
    vectors = np.random.default_rng(3).normal(size=(6000, 24))
    vectors[::3] = vectors[0]
    vectors[1:40:3] *= 1e-170
    rows = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(rows, rows.where("vec_id % 20 = 0 OR vec_id < 40"), count=20, lists=2, ratio=1.01).toPandas()
    asked, hits = [n for n in range(6000) if n % 20 == 0 or n < 40], 0
    assert (found.groupby("query_id").size().reindex(asked) == 20).all()
    for query, best in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        # Equal vectors tie, so scores are compared instead of IDs.
        hits += (best.score >= np.sort(scores)[-20] * (1 - 1e-9 * np.sign(np.sort(scores)[-20]))).sum()
    assert hits >= 0.9 * 20 * len(asked)


def test_toxicity_chain_on_held_out_texts():
    # Made-up texts: one word marks the first category, two of them together with it the second.
    rng = random.Random(6)
    texts, labels = [], []
    for _ in range(1200):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randint(5, 80))]
        rude = rng.random() < 0.3
        toxic = rude and rng.random() < 0.6
        texts.append(" ".join(words + ["Grob!"] * rude + ["fluch", "fluchen"] * toxic))
        labels.append((rude, toxic))
    labels = np.array(labels, float)
    chain = toxicity.ToxicityChain.fit(texts[:800], labels[:800], np.arange(800) % 3, ["rude", "toxic"])
    scores = chain.probabilities([*texts[800:], None, ""], toxicity.TermNumbers(chain.numbers))
    assert ((scores[:400] > 0.5) == (labels[800:] > 0)).mean() > 0.97 and np.isfinite(scores).all()


def test_toxicity_without_labels(spark, documents, texts):
    labels = spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    rows = queries.score_toxicity(documents, labels)
    assert rows.count() == len(texts) and rows.where("toxic").isEmpty()
