"""Language identification by a bidirectional recurrent network over bytes.

Two gated recurrent units read a text's UTF-8 bytes, one forwards and one backwards, and
together label every byte with a language; a document's probabilities are the mean over
its bytes. The network is small enough to be trained with NumPy, by backpropagation
through time on segments of labelled texts.

Texts are read in segments, many at once, so that one step of NumPy serves thousands of
bytes. Every byte of a text is read, whatever its length.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladenbuch.llm.text import blocks

UNKNOWN = "und"
HIDDEN = 8
# Labelled texts a language is learned from, about; the bound of what one task is given.
TEXTS_PER_LANGUAGE = 1_500
# Bytes of a segment in training and in reading.
TRAINED_SEGMENT, READ_SEGMENT = 48, 256
STEPS, BATCH, RATE = 300, 384, 0.012


class GatedUnit:
    """One direction: a gated recurrent unit whose output is weighed into one value per language."""

    def __init__(self, languages: int, hidden: int, random: np.random.Generator) -> None:
        self.hidden = hidden
        self.inputs = random.normal(0, 0.3, (3 * hidden, 256)).astype(np.float32)  # one column per byte, biases included
        self.memory = random.normal(0, hidden ** -0.5, (3 * hidden, hidden)).astype(np.float32)
        self.output = random.normal(0, hidden ** -0.5, (languages, hidden)).astype(np.float32)

    def step(self, data: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The next state of many sequences, after one byte each, with the gates that led to it."""
        h = self.hidden
        given, kept = self.inputs[:, data], self.memory @ state
        gates = given[:2 * h] + kept[:2 * h]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        reset, update = gates[:h], gates[h:]
        fresh = np.tanh(given[2 * h:] + reset * kept[2 * h:])
        return fresh + update * (state - fresh), reset, update, fresh, kept[2 * h:]

    def scores(self, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Values per language, step and sequence. ``data`` is steps by sequences, longest sequences first."""
        found = np.zeros((len(self.output), *data.shape), np.float32)
        state = np.zeros((self.hidden, data.shape[1]), np.float32)
        running = np.searchsorted(-sizes, -np.arange(len(data)), "left")
        for at, count in enumerate(running):
            state = self.step(data[at, :count], state[:, :count])[0]
            found[:, at, :count] = self.output @ state
        return found

    def forward(self, data: np.ndarray) -> tuple[np.ndarray, list]:
        """States after every step, and what ``gradients`` needs of the steps."""
        states, passed = [np.zeros((self.hidden, data.shape[1]), np.float32)], []
        for row in data:
            state, *gates = self.step(row, states[-1])
            passed.append(gates)
            states.append(state)
        return np.array(states), passed

    def gradients(self, data: np.ndarray, states: np.ndarray, passed: list, errors: np.ndarray) -> dict[str, np.ndarray]:
        """Backpropagation through time from the ``errors`` of the languages' values at every step."""
        h = self.hidden
        later = np.zeros_like(states[0])
        changes = np.empty((len(data), 3 * h, data.shape[1]), np.float32)
        memory = np.zeros_like(self.memory)
        for at in range(len(data) - 1, -1, -1):
            reset, update, fresh, kept = passed[at]
            before = states[at]
            slope = later + self.output.T @ errors[at]
            of_fresh = slope * (1 - update) * (1 - fresh * fresh)
            of_update = slope * (before - fresh) * update * (1 - update)
            of_reset = of_fresh * kept * reset * (1 - reset)
            changes[at] = np.concatenate([of_reset, of_update, of_fresh])
            through = np.concatenate([of_reset, of_update, of_fresh * reset])
            memory += through @ before.T
            later = slope * update + self.memory.T @ through
        flat = changes.transpose(1, 0, 2).reshape(3 * h, -1)
        seen = np.zeros((data.size, 256), np.float32)
        seen[np.arange(data.size), data.ravel()] = 1
        return {"inputs": flat @ seen, "memory": memory, "output": np.einsum("tln,thn->lh", errors, states[1:])}


@dataclass
class LanguageNetwork:
    """A trained network and the languages it tells apart."""

    languages: list[str]
    forwards: GatedUnit
    backwards: GatedUnit
    bias: np.ndarray

    @classmethod
    def train(
        cls, texts: list[str], labels: list[str], hidden: int = HIDDEN, steps: int = STEPS, batch: int = BATCH, seed: int = 1
    ) -> LanguageNetwork:
        """Learn from random segments of the texts, equally many of every language."""
        random = np.random.default_rng(seed)
        languages = sorted(set(labels))
        units = [GatedUnit(len(languages), hidden, random) for _ in range(2)]
        network = cls(languages, *units, np.zeros(len(languages), np.float32))
        if len(languages) == 1:
            return network
        streams = [np.frombuffer(" ".join(t for t, own in zip(texts, labels) if own == language).encode() + b" " * TRAINED_SEGMENT, np.uint8)
                   for language in languages]
        moments: dict[tuple[int, str], list[np.ndarray]] = {}
        for number in range(1, steps + 1):
            wanted = random.integers(0, len(languages), batch)
            starts = (random.random(batch) * [len(streams[n]) - TRAINED_SEGMENT + 1 for n in wanted]).astype(np.int64)
            data = np.array([streams[n][at:at + TRAINED_SEGMENT] for n, at in zip(wanted, starts)]).T
            for key, slope in network._slopes(data, wanted).items():
                owner, name = (network, "bias") if key[0] == 2 else (units[key[0]], key[1])
                mean, square = moments.setdefault(key, [np.zeros_like(slope), np.zeros_like(slope)])
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                rate = RATE * (1 - number / (steps + 1))
                change = mean / (1 - 0.9 ** number) / (np.sqrt(square / (1 - 0.99 ** number)) + 1e-8)
                setattr(owner, name, (getattr(owner, name) - rate * change).astype(np.float32))
        return network

    def _slopes(self, data: np.ndarray, wanted: np.ndarray) -> dict[tuple[int, str], np.ndarray]:
        """Gradients of the mean loss over all bytes of equally long segments."""
        ahead, back = self.forwards.forward(data), self.backwards.forward(data[::-1])
        values = np.einsum("lh,thn->tln", self.forwards.output, ahead[0][1:])
        values += np.einsum("lh,thn->tln", self.backwards.output, back[0][1:])[::-1] + self.bias[:, None]
        errors = _shares(values, 1)
        errors[:, wanted, np.arange(len(wanted))] -= 1
        errors /= data.size
        found = {(0, name): slope for name, slope in self.forwards.gradients(data, *ahead, errors).items()}
        found |= {(1, name): slope for name, slope in self.backwards.gradients(data[::-1], *back, errors[::-1]).items()}
        return found | {(2, "bias"): errors.sum((0, 2))}

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """One row per text with a probability per language: the mean over the text's bytes.

        ``data`` holds the texts' bytes, ``offsets`` where they begin and end.
        """
        lengths = np.diff(offsets)
        pieces = -(-lengths // READ_SEGMENT)
        row = np.repeat(np.arange(len(lengths)), pieces)
        within = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * READ_SEGMENT
        starts, sizes = offsets[row] + within, np.minimum(READ_SEGMENT, lengths[row] - within)
        order = np.argsort(-sizes, kind="stable")
        row, starts, sizes = row[order], starts[order], sizes[order]
        if not len(row):
            return np.zeros((len(lengths), len(self.languages)))
        at = np.arange(sizes[0])[:, None]
        inside = at < sizes
        mirrored = np.maximum(sizes - 1 - at, 0)
        values = self.backwards.scores(data[starts + mirrored], sizes)
        values = np.take_along_axis(values, mirrored[None], 1)
        values += self.forwards.scores(data[np.minimum(starts + at, len(data) - 1)], sizes) + self.bias[:, None, None]
        sums = (_shares(values, 0) * inside).sum(1, dtype=np.float64)
        found = np.array([np.bincount(row, own, len(lengths)) for own in sums]).T
        return found / np.maximum(lengths, 1)[:, None]


def _shares(values: np.ndarray, axis: int) -> np.ndarray:
    """Probabilities from the languages' values along ``axis``."""
    values = np.exp(values - values.max(axis, keepdims=True))
    values /= values.sum(axis, keepdims=True)
    return values


def fit_languages(
    documents: DataFrame, label_column: str = "lang", text_column: str = "text", texts_per_language: int = TEXTS_PER_LANGUAGE
) -> LanguageNetwork | None:
    """Train a network on labelled documents, about ``texts_per_language`` of each language, drawn at random.

    One task trains on this bounded sample. Rows without a label or text take no part;
    returns None if there are no others.
    """
    rows = documents.select(F.col(label_column).cast("string").alias("label"), F.col(text_column).cast("string").alias("text"))
    rows = rows.where("label IS NOT NULL AND text <> ''")
    counts = rows.groupBy("label").count().withColumnRenamed("label", "counted")
    drawn = rows.join(F.broadcast(counts), F.col("label") == F.col("counted")).where(  # one row per language
        F.rand(17) * F.col("count") < texts_per_language
    ).select("label", "text", F.lit(0).alias("sample"))

    def learn(table: pa.Table) -> pa.Table:
        network = LanguageNetwork.train(table["text"].to_pylist(), table["label"].to_pylist())
        return pa.table({"network": pa.array([pickle.dumps(network)], pa.binary())})

    found = drawn.groupBy("sample").applyInArrow(learn, "network binary").collect()
    return pickle.loads(found[0]["network"]) if found else None


def predicted_languages(
    documents: DataFrame, network: LanguageNetwork | None, id_column: str = "doc_id", text_column: str = "text",
    carried: dict[str, Column] | None = None,
) -> DataFrame:
    """``doc_id``, the ``carried`` columns, ``language``, ``score`` and ``probabilities`` per language, for every document.

    The score is the language's probability. A text that is null or has no letter is
    ``und`` with score 0, as is everything without a network. Repeated rows are scored
    each; other columns are ignored.
    """
    carried = carried or {}
    rows = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), *[column.alias(name) for name, column in carried.items()],
        F.col(text_column).cast("string").alias("text"),
    )
    names = ["doc_id", *carried]
    languages = network.languages if network else []
    shared = documents.sparkSession.sparkContext.broadcast(network)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(network is not None)
    block = (1 << 22) // max(4, len(languages))  # bytes times languages bound the memory

    def predict(batches):
        for batch in batches:
            for row, data, offsets in blocks(batch["text"], block):
                found = shared.value.probabilities(data, offsets)
                best = found.argmax(1)
                part = batch.slice(row, len(found)).select(names)
                for name, column in (
                    ("language", pa.array([languages[n] for n in best], pa.string())),
                    ("score", pa.array(np.minimum(found.max(1), 1.0))),
                    ("probabilities", pa.array(list(found), pa.list_(pa.float64()))),
                ):
                    part = part.append_column(name, column)
                yield part

    fields = ", ".join(f"`{name}` {rows.schema[name].dataType.simpleString()}" for name in names)
    known = rows.where(lettered).mapInArrow(predict, f"{fields}, language string, score double, probabilities array<double>")
    unknown = rows.where(~lettered).select(
        *names, F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"), F.lit(None).cast("array<double>").alias("probabilities")
    )
    return known.unionByName(unknown)
