"""The language network: its gradients, its reading of whole texts, and held-out accuracy on made-up languages."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ladenbuch.llm.languages import GatedUnit, LanguageNetwork, fit_languages, predicted_languages
from ladenbuch.llm.text import column_bytes

SYLLABLES = {"aa": ["ka", "lo", "mi"], "bb": ["str", "ung", "ö"], "cc": ["lo", "ung", "é"]}


def written(language, words, rng):
    """A made-up text of a made-up language."""
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(words))


def network(hidden=4, languages=3):
    rng = np.random.default_rng(3)
    units = [GatedUnit(languages, hidden, rng) for _ in range(2)]
    return LanguageNetwork(["a", "b", "c"][:languages], *units, rng.normal(size=languages).astype(np.float32))


def test_gradients_follow_the_loss():
    found = network()
    for unit in (found.forwards, found.backwards):
        for name in ("inputs", "memory", "output"):
            setattr(unit, name, getattr(unit, name).astype(np.float64))
    rng = np.random.default_rng(5)
    data, wanted = rng.integers(97, 103, (6, 5)).astype(np.uint8), np.array([0, 1, 2, 1, 0])

    def loss():
        values = np.einsum("lh,thn->tln", found.forwards.output, found.forwards.forward(data)[0][1:])
        values += np.einsum("lh,thn->tln", found.backwards.output, found.backwards.forward(data[::-1])[0][1:])[::-1]
        values += found.bias[:, None]
        values -= np.log(np.exp(values).sum(1, keepdims=True))
        return -values[:, wanted, np.arange(5)].mean()

    slopes = found._slopes(data, wanted)
    for (owner, name), slope in slopes.items():
        weights = found.bias if owner == 2 else getattr((found.forwards, found.backwards)[owner], name)
        for index in zip(*(rng.integers(0, size, 8) for size in weights.shape)):
            index = (index[0], 97 + index[1] % 6) if name == "inputs" else index
            kept = weights[index]
            around = []
            for change in (1e-3, -1e-3):
                weights[index] = kept + change
                around.append(loss())
            weights[index] = kept
            assert abs((around[0] - around[1]) / 2e-3 - slope[index]) < 1e-3


def test_every_byte_counts_once():
    found = network()
    texts = ["x", "", None, "kalomi" * 3, "ung " * 200, "é"]
    data, offsets = column_bytes(pa.array(texts))
    together = found.probabilities(data, offsets)
    for text, row in zip(texts, together):
        own = (text or "").encode()
        sums = np.zeros(3)
        for at in range(0, len(own), 256):
            part = np.frombuffer(own[at:at + 256], np.uint8)[:, None]
            ahead, back = found.forwards.forward(part)[0][1:], found.backwards.forward(part[::-1])[0][1:][::-1]
            values = (ahead.transpose(0, 2, 1) @ found.forwards.output.T + back.transpose(0, 2, 1) @ found.backwards.output.T)[:, 0]
            values = np.exp(values + found.bias)
            sums += (values / values.sum(1, keepdims=True)).sum(0)
        assert np.allclose(row, sums / max(1, len(own)), atol=1e-4)


def test_held_out_texts(spark):
    rng = random.Random(8)
    rows = [(n, written(language, rng.randint(3, 80), rng), language, "x") for n, language in enumerate(list(SYLLABLES) * 100)]
    odd = [(None, None, "aa", "x"), (1000, "", "bb", "x"), (1000, "123 \n", None, "x"), (1001, written("bb", 9000, rng), None, "x")]
    schema = "doc_id long, text string, lang string, score string"
    table = spark.createDataFrame(rows[150:] + odd, schema).repartition(3)
    learned = fit_languages(spark.createDataFrame(rows[:150] + odd[:3], schema))
    assert learned.languages == list(SYLLABLES)
    found = predicted_languages(table, learned, carried={"lang": F.col("lang")}).collect()
    assert len(found) == len(rows) - 150 + len(odd)
    known = [r for r in found if r["doc_id"] is not None and r["doc_id"] < 1000]
    assert sum(r["language"] == r["lang"] for r in known) > 0.95 * len(known)
    assert all(0 <= r["score"] <= 1 for r in found)
    others = sorted((str(r["doc_id"]), r["language"]) for r in found if r["doc_id"] is None or r["doc_id"] >= 1000)
    assert others == [("1000", "und"), ("1000", "und"), ("1001", "bb"), ("None", "und")]


def test_without_labels_or_rows(spark):
    table = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert fit_languages(table) is None
    row = predicted_languages(table, None).first()
    assert (row["doc_id"], row["language"], row["score"]) == (1, "und", 0.0)
    assert predicted_languages(table.where("doc_id > 1"), network()).collect() == []
