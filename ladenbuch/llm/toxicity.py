"""Toxicity scores by a classifier chain.

The chain predicts one category after another, each with a logistic regression over
the text's words and word beginnings. A later model also sees the probabilities of the
earlier categories. In training, those probabilities are out-of-fold: each row's come
from a model that did not see the row, so later models learn from predictions as good
as they will get.
"""

from __future__ import annotations

import pickle
import string
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladenbuch.llm.text import release_memory

# A fit uses at most this many labelled documents, drawn by a hash of their ID.
MOST_TRAINING_ROWS = 10_000
# Terms that a model weighs: those whose presence differs most between the two classes.
TERMS = 400
FOLDS = 3
RIDGE = 0.02
# Lengths of the word beginnings that count as terms, so that inflected and compound forms meet.
BEGINNINGS = (5, 6, 7, 8)
# Words kept per process with their terms; a full store starts afresh.
MOST_WORDS = 150_000
# Terms of texts that are looked at together, which bounds the memory beside the terms themselves.
BLOCK = 1 << 20


def word_terms(word: str) -> list[str]:
    """A word without case and outer punctuation, and its beginnings."""
    bare = word.strip(string.punctuation)
    return [bare, *("^" + bare[:n] for n in BEGINNINGS if n <= len(bare))]


class TermNumbers(dict):
    """Maps a word to the numbers of its terms; unknown terms get new numbers while ``growing``."""

    def __init__(self, numbers: dict[str, int], growing: bool = False) -> None:
        super().__init__()
        self.numbers, self.growing = numbers, growing

    def __missing__(self, word: str) -> list[int]:
        if self.growing:
            found = [self.numbers.setdefault(term, len(self.numbers)) for term in word_terms(word)]
        else:
            found = [self.numbers[term] for term in word_terms(word) if term in self.numbers]
        if len(self) >= MOST_WORDS:
            self.clear()
        self[word] = found
        return found

    def of(self, text: str | None) -> tuple[np.ndarray, float]:
        """Term numbers of a text's distinct words, with repeats, and the scale that makes texts of any length comparable."""
        words = set((text or "").lower().split())
        return np.array([number for word in words for number in self[word]], np.int32), 1 / np.sqrt(len(words) + 25.0)


@dataclass
class LinearModel:
    """Logistic regression over selected terms and the probabilities of earlier categories."""

    chosen: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    intercept: float

    def probabilities(self, counts: np.ndarray, before: np.ndarray) -> np.ndarray:
        """For scaled counts of the chosen terms and one column per earlier category."""
        return 1 / (1 + np.exp(-np.clip(counts @ self.weights + before @ self.earlier + self.intercept, -30, 30)))


@dataclass
class Rows:
    """Term numbers of many texts one after another, the row of each, and each row's scale."""

    numbers: np.ndarray
    rows: np.ndarray
    scales: np.ndarray

    def counts(self, chosen: np.ndarray) -> np.ndarray:
        """Scaled counts of the sorted term numbers ``chosen``, one row per text."""
        table = np.zeros((len(self.scales), len(chosen)))
        for part in self.parts() if len(chosen) else ():
            numbers = self.numbers[part]
            at = np.minimum(np.searchsorted(chosen, numbers), len(chosen) - 1)
            hit = chosen[at] == numbers
            np.add.at(table, (self.rows[part][hit], at[hit]), 1.0)
        return table * self.scales[:, None]

    def parts(self) -> list[slice]:
        """The terms in blocks."""
        return [slice(start, start + BLOCK) for start in range(0, len(self.numbers), BLOCK)]


def fitted(rows: Rows, before: np.ndarray, labels: np.ndarray, use: np.ndarray, terms: int = TERMS) -> LinearModel:
    """Select terms and fit their weights on the rows that ``use`` marks, by Newton steps with a ridge penalty."""
    size = int(rows.numbers.max()) + 1 if len(rows.numbers) else 0
    ones, zeros = max(1, (use & (labels > 0)).sum()), max(1, (use & (labels == 0)).sum())
    sums = np.zeros((3, size))
    for part in rows.parts():
        own = rows.rows[part]
        value, positive = rows.scales[own] * use[own], labels[own] > 0
        for total, weight in zip(sums, (value * positive, value * ~positive, value ** 2)):
            total += np.bincount(rows.numbers[part], weight, size)
    means = sums[0] / ones, sums[1] / zeros
    spread = np.sqrt(sums[2] / max(1, use.sum()) + 1e-6)
    chosen = np.sort(np.argsort(-np.abs(means[0] - means[1]) / spread, kind="stable")[:terms])
    inputs = np.column_stack([rows.counts(chosen)[use], before[use], np.ones(use.sum())])
    y, weights = labels[use].astype(float), np.zeros(inputs.shape[1])
    penalty = np.full(len(weights), RIDGE)
    penalty[-1] = 1e-6
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (p - y) + penalty * weights
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 4 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-3:
            break
    return LinearModel(chosen, weights[:len(chosen)], weights[len(chosen):-1], float(weights[-1]))


@dataclass
class ToxicityChain:
    """Fitted models in chain order and the terms they weigh."""

    categories: list[str]
    numbers: dict[str, int] = field(default_factory=dict)
    models: list[LinearModel] = field(default_factory=list)

    @classmethod
    def fit(cls, texts: list[str | None], labels: np.ndarray, folds: np.ndarray, categories: list[str]) -> ToxicityChain:
        """Fit one model per column of ``labels``; ``folds`` deals the rows for the out-of-fold probabilities."""
        numbers: dict[str, int] = {}
        rows = _rows(texts, TermNumbers(numbers, growing=True))
        before, models = np.zeros((len(texts), 0)), []
        everyone = np.ones(len(texts), bool)
        for column in labels.T:
            models.append(fitted(rows, before, column, everyone))
            held_out = np.zeros(len(texts))
            if len(models) < len(categories):
                for fold in np.unique(folds):
                    own = folds == fold
                    model = fitted(rows, before, column, ~own) if (~own).any() else models[-1]
                    held_out[own] = model.probabilities(rows.counts(model.chosen)[own], before[own])
            before = np.column_stack([before, held_out])
        used = np.unique(np.concatenate([model.chosen for model in models]))
        kept = set(used.tolist())
        terms = {number: term for term, number in numbers.items() if number in kept}
        for model in models:
            model.chosen = np.searchsorted(used, model.chosen)
        return cls(categories, {terms[int(number)]: n for n, number in enumerate(used)}, models)

    def probabilities(self, texts: list[str | None], words: TermNumbers) -> np.ndarray:
        """One column per category; ``words`` maps words to this chain's ``numbers``."""
        rows, before = _rows(texts, words), np.zeros((len(texts), 0))
        for model in self.models:
            before = np.column_stack([before, model.probabilities(rows.counts(model.chosen), before)])
        return before


def _rows(texts: list[str | None], words: TermNumbers) -> Rows:
    found = [words.of(text) for text in texts]
    sizes = [len(numbers) for numbers, _ in found]
    return Rows(
        np.concatenate([np.zeros(0, np.int32), *[numbers for numbers, _ in found]]),
        np.repeat(np.arange(len(texts), dtype=np.int32), sizes), np.array([scale for _, scale in found]),
    )


def fit_toxicity_chain(
    documents: DataFrame, labels: DataFrame, categories: list[str], folds: int = FOLDS,
    most_rows: int = MOST_TRAINING_ROWS, id_column: str = "doc_id", text_column: str = "text",
) -> ToxicityChain | None:
    """Fit a chain over ``categories``, 0/1 columns of ``labels``, in the order given.

    ``labels`` shares ``id_column`` with ``documents``; rows with a null ID or label are
    left out. At most ``most_rows`` labelled documents take part, so one task fits all
    models. Returns None if there is no labelled document to learn from.
    """
    chosen = labels.dropna(subset=[id_column, *categories]).select(
        F.col(id_column).alias("doc_id"), *[F.col(c).cast("double").alias(f"label_{n}") for n, c in enumerate(categories)]
    ).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    rows = texts.join(F.broadcast(chosen), "doc_id").withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(folds)))
    rows = rows.withColumn("sample", F.lit(0))  # one bounded group

    def learn(table: pa.Table) -> pa.Table:
        values = np.column_stack([table[f"label_{n}"].to_numpy() for n in range(len(categories))])
        chain = ToxicityChain.fit(table["text"].to_pylist(), values, table["fold"].to_numpy(), categories)
        release_memory()
        return pa.table({"model": pa.array([pickle.dumps(chain)], pa.binary())})

    found = rows.groupBy("sample").applyInArrow(learn, "model binary").collect()
    return pickle.loads(found[0]["model"]) if found else None


def toxicity_probabilities(
    documents: DataFrame, chain: ToxicityChain, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id`` and ``<category>_probability`` per category, for every document and from its whole text.

    A null or empty text is scored as one without words. Other columns are ignored.
    """
    model = documents.sparkSession.sparkContext.broadcast(chain)  # some hundred terms per category
    names = [f"{category}_probability" for category in chain.categories]

    def score(batches):
        words = TermNumbers(model.value.numbers)
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                scores = model.value.probabilities(part["text"].to_pylist(), words)
                yield pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, scores.T)], ["doc_id", *names])
        words.clear()
        release_memory()

    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(score, ", ".join(["doc_id long", *(f"`{name}` double" for name in names)]))
