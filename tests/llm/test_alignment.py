"""Token alignment against all pairs of tokens of a text."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ladenbuch.llm.alignment import PieceTokenizer, aligned, merge_path, with_link_counts
from ladenbuch.llm.tokens import byte_letters

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def plain():
    """A text's groups and links by comparing every token with every other."""
    first = Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    byte_of = {letter: byte for byte, letter in byte_letters().items()}
    with open(FILES[1], "rb") as file:
        second = PieceTokenizer(file.read())

    def spans(tokens):
        at, found = 0, []
        for number, content in tokens:
            found.append((number, at, at + len(content)))
            at += len(content)
        return found

    def compare(text):
        a = first.encode(f" {text}", add_special_tokens=False) if text else None
        a = [(n, bytes(byte_of.get(ord(c), ord(c)) for c in t)) for n, t in zip(a.ids, a.tokens)] if a else []
        b = [(n, second.tokens.joined(np.array([n])).tobytes()) for n in second.ids([text])[0]] if text else []
        if not a or any(b"".join(t for _, t in side) != f" {text}".encode() for side in (a, b)):
            return 0, 0, "", Counter()
        a, b = spans(a), spans(b)
        links = Counter((x, y) for x, s, e in a for y, t, f in b if s < f and t < e)
        groups, start = [], 0
        for cut in sorted({e for *_, e in a} & {e for *_, e in b}):
            groups.append("|".join(",".join(str(n) for n, _, e in side if start < e <= cut) for side in (a, b)))
            start = cut
        return len(a), len(b), ";".join(groups), links

    return compare


def made_up_texts():
    rng = random.Random(11)
    parts = ["a", "the ", "tion", " ", "  ", "é", "ü", "ß", "123", "...", "\n", "Ñ", "'s", "中", "🙂"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 50))) for _ in range(150)]
    return texts + [None, "", " ", "a▁b", "<s></s>", "<|endoftext|>", "\x00", "x", "x", "x" * 400, "the " * 60]


@pytest.mark.parametrize("work", [1, 3, 64])
def test_merge_takes_every_end_in_order(work):
    rng = random.Random(work)
    for _ in range(100):
        a, b = (np.array(sorted(rng.sample(range(60), rng.randint(1, 30)))) for _ in range(2))
        i, j = merge_path(a, b, work)
        expected, at = [], [0, 0]
        for _ in range(len(a) + len(b)):
            expected.append(tuple(at))
            at[int(at[0] == len(a) or (at[1] < len(b) and b[at[1]] < a[at[0]]))] += 1
        assert list(zip(i.tolist(), j.tolist())) == expected


def test_alignment(spark, plain):
    texts = made_up_texts()
    rows = [(n if n % 9 else None, text, "x", n) for n, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, links string, row long").repartition(3)
    found = aligned(table, *FILES)
    expected = [plain(text) for text in texts]
    assert Counter((r["doc_id"], r["n_a"], r["n_b"], r["groups"], tuple(map(tuple, r["links"]))) for r in found.collect()) == Counter(
        (doc_id, a, b, groups, tuple(sorted((*pair, n) for pair, n in links.items())))
        for (doc_id, *_), (a, b, groups, links) in zip(rows, expected)
    )
    counts = sum((links for *_, links in expected), Counter())
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    scored = with_link_counts(found.withColumn("row", F.monotonically_increasing_id())).collect()
    assert Counter((r["doc_id"], r["groups"], r["n_links"], r["n_best"], r["count_sum"]) for r in scored) == Counter(
        (doc_id, groups, links.total(), sum(n for (a, b), n in links.items() if counts[a, b] == best[b]),
         sum(n * counts[pair] for pair, n in links.items()))
        for (doc_id, *_), (_, _, groups, links) in zip(rows, expected)
    )
    assert with_link_counts(aligned(table.limit(0), *FILES).withColumn("row", F.lit(1))).collect() == []


def test_very_long_white_space(spark):
    table = spark.createDataFrame([(1, " " * 1_200_000 + "x")], "doc_id long, text string")
    row = aligned(table, *FILES).first()
    assert row["groups"].count(";") == row["n_groups"] - 1 and sum(link["n"] for link in row["links"]) >= row["n_b"]
