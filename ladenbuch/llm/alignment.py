"""Alignment of the tokens that two tokenizers make of the same texts.

Both tokenizers cut a text into tokens that end at certain bytes. Merging the two lists of
ends shows which tokens overlap, and where both have an end, which runs of tokens stand
for the same bytes. The merge is divided by its path: a binary search on each diagonal
finds where a piece begins, all pieces are equally long and need nothing of each other, so
NumPy takes one step in all of them at once. A text of any length so costs as many steps
as a short one. Groups that cross a piece's border are put together from all pieces' cuts.
"""

from __future__ import annotations

import json
import zlib

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ladenbuch.llm.text import blocks
from ladenbuch.llm.tokens import byte_letters
from ladenbuch.sources.intermediate import written

SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<struct<a:int,b:int,n:int>>"
# Linked pairs of token numbers that are broadcast; more are joined by shuffling.
MOST_BROADCAST = 1 << 20
# Steps of a piece of the merge.
WORK = 64
# How byte-level vocabularies of this kind split a text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SEPARATORS = [",", "|", ";", ""]


class TokenBytes:
    """The bytes of every token of a vocabulary."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.sizes = np.array([len(token) for token in tokens], np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of a sequence of tokens."""
        sizes = self.sizes[ids]
        return self.data[np.repeat(self.begins[ids] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]


class ByteTokenizer:
    """Byte-level merges from the content of a ``tokenizers`` file whose token numbers follow the order of its merges."""

    def __init__(self, vocabulary: bytes) -> None:
        self.vocabulary, self.plain = vocabulary, None
        content = json.loads(vocabulary)
        byte_of = {letter: byte for byte, letter in byte_letters().items()}
        special = {token["id"] for token in content["added_tokens"]}
        tokens = {number: bytes(byte_of.get(ord(c), ord(c)) for c in text)
                  for text, number in content["model"]["vocab"].items() if number not in special}
        self.encoding = tiktoken.Encoding(
            "byte-level", pat_str=SPLIT, mergeable_ranks={token: number for number, token in tokens.items()}, special_tokens={}
        )
        self.tokens = TokenBytes([tokens.get(number, b"") for number in range(max(tokens) + 1)])

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        return [self._encoded(" " + text) for text in texts]

    def _encoded(self, text: str) -> np.ndarray:
        try:
            return self.encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:  # a run of white space too long for the library's patterns
            if self.plain is None:
                self.plain = Tokenizer.from_buffer(self.vocabulary)
                self.plain.encode_special_tokens = True
            return np.array(self.plain.encode(text, add_special_tokens=False).ids, np.int64)


class PieceTokenizer:
    """A SentencePiece model, which puts a space before every text itself."""

    def __init__(self, vocabulary: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        pieces = [(n, self.model.id_to_piece(n)) for n in range(self.model.get_piece_size())]
        self.tokens = TokenBytes([
            bytes([int(piece[3:-1], 16)]) if self.model.is_byte(n) else piece.replace("▁", " ").encode() for n, piece in pieces
        ])

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self.model.encode(texts, num_threads=1)]


_loaded: dict[tuple[str, int], ByteTokenizer | PieceTokenizer] = {}


def _tokenizer(kind: type, vocabulary: bytes):
    """This process's tokenizer, kept between tasks."""
    key = (kind.__name__, zlib.crc32(vocabulary))
    if key not in _loaded:
        _loaded[key] = kind(vocabulary)
    return _loaded[key]


def _diagonal(a: np.ndarray, b: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """How many of the first ``steps`` ends of the merged lists come from ``a``, for every number of steps."""
    low, high = np.maximum(steps - len(b), 0), np.minimum(steps, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        # equal ends come from a first
        more = (low < high) & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(steps - middle - 1, 0, len(b) - 1)])
        low, high = np.where(more, middle + 1, low), np.where(more | (low >= high), high, middle)
    return low


def merge_path(a: np.ndarray, b: np.ndarray, work: int = WORK) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the sorted lists ``a`` and ``b`` before every step of their merge."""
    total = len(a) + len(b)
    starts = np.arange(0, total, work)
    i = _diagonal(a, b, starts)
    j = starts - i
    rows, columns = np.empty((work, len(starts)), np.int64), np.empty((work, len(starts)), np.int64)
    top = np.iinfo(np.int64).max
    a, b = np.append(a, top), np.append(b, top)
    for step in range(work):
        rows[step], columns[step] = i, j
        from_a = a[i] <= b[j]
        # past the end of both lists, the last piece stays where it is
        i = np.minimum(i + from_a, len(a) - 1)
        j = np.minimum(j + ~from_a, len(b) - 1)
    return rows.T.ravel()[:total], columns.T.ravel()[:total]


def overlaps(a: np.ndarray, b: np.ndarray, work: int = WORK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping tokens of two tokenisations of the same bytes, given where their tokens end.

    Returns the tokens' numbers in both lists, one pair for every overlap, and which of
    the overlaps end a group: those after which both lists have an end.
    """
    i, j = merge_path(a, b, work)
    inside = (i < len(a)) & (j < len(b))
    i, j = i[inside], j[inside]
    reached = np.maximum(np.append(0, a)[i], np.append(0, b)[j])
    real = np.minimum(a[i], b[j]) > reached
    i, j = i[real], j[real]
    return i, j, a[i] == b[j]


def _numerals(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Decimal texts of all token numbers, with each of the separators: bytes padded with zeros, and lengths."""
    texts = np.array([f"{n}{mark}".encode() for mark in SEPARATORS for n in range(size)])
    return texts.view(np.uint8).reshape(len(texts), -1), np.char.str_len(texts)


class Aligner:
    """Aligns blocks of texts with two tokenizers."""

    def __init__(self, first: ByteTokenizer, second: PieceTokenizer) -> None:
        self.sides = first, second
        self.size = max(len(side.tokens.sizes) for side in self.sides)
        self.numerals, self.lengths = _numerals(self.size)

    def table(self, doc_ids: pa.Array, texts: list[str]) -> pa.Table:
        """One row per text; those that a tokenizer does not give back unchanged have no tokens."""
        ids = [side.ids(texts) for side in self.sides]
        counts = [np.array([len(x) for x in found], np.int64) for found in ids]
        ids = [np.concatenate([np.zeros(0, np.int64), *found]).astype(np.int64) for found in ids]
        wanted = [b" " + text.encode() if text else b"" for text in texts]
        sizes = np.array([len(text) for text in wanted], np.int64)
        good = sizes > 0
        for n, side in enumerate(self.sides):
            good &= self._unchanged(side.tokens, ids[n], counts[n], wanted, sizes)
        for n in range(2):
            ids[n] = ids[n][np.repeat(good, counts[n])]
            counts[n] = np.where(good, counts[n], 0)
        ends = [np.cumsum(side.tokens.sizes[own]) for side, own in zip(self.sides, ids)]
        i, j, last = overlaps(*ends)
        cuts = i[last] + 1, j[last] + 1
        rows = np.arange(len(texts))
        row_of_cut = np.repeat(rows, counts[0])[cuts[0] - 1]
        return pa.table({
            "doc_id": doc_ids, "n_a": counts[0], "n_b": counts[1], "n_groups": np.bincount(row_of_cut, minlength=len(texts)),
            "groups": self._written(ids, counts, cuts, row_of_cut),
            "links": self._linked(np.repeat(rows, counts[0])[i], ids[0][i], ids[1][j], len(texts)),
        })

    @staticmethod
    def _unchanged(tokens: TokenBytes, ids: np.ndarray, counts: np.ndarray, wanted: list[bytes], sizes: np.ndarray) -> np.ndarray:
        """Which texts the tokens' bytes add up to."""
        lengths = np.diff(np.append(0, np.cumsum(tokens.sizes[ids]))[np.append(0, np.cumsum(counts))])
        same = lengths == sizes
        data = tokens.joined(ids[np.repeat(same, counts)])
        differs = data != np.frombuffer(b"".join(text for text, ok in zip(wanted, same) if ok), np.uint8)
        same[np.repeat(np.flatnonzero(same), sizes[same])[differs]] = False
        return same

    def _written(self, ids: list[np.ndarray], counts: list[np.ndarray], cuts: tuple, row_of_cut: np.ndarray) -> pa.Array:
        """All groups of every text, like ``5,6|7;8|9``: the first tokenizer's numbers, then the second's."""
        size = [np.diff(cut, prepend=0) for cut in cuts]
        marks = [np.zeros(len(own), np.int64) for own in ids]
        marks[0][cuts[0] - 1] = 1
        marks[1][cuts[1] - 1] = 2
        if len(row_of_cut):
            marks[1][cuts[1][np.append(row_of_cut[1:] != row_of_cut[:-1], True)] - 1] = 3
        order = np.empty(sum(map(len, ids)), np.int64)
        order[np.arange(len(ids[0])) + np.repeat(cuts[1] - size[1], size[0])] = marks[0] * self.size + ids[0]
        order[np.arange(len(ids[1])) + np.repeat(cuts[0], size[1])] = marks[1] * self.size + ids[1]
        letters = self.numerals[order].ravel()
        offsets = np.append(0, np.cumsum(self.lengths[order]))[np.append(0, np.cumsum(counts[0] + counts[1]))]
        data = pa.py_buffer(letters[letters > 0].tobytes())
        return pa.Array.from_buffers(pa.large_string(), len(counts[0]), [None, pa.py_buffer(offsets.astype(np.int64)), data]).cast(pa.string())

    def _linked(self, row: np.ndarray, a: np.ndarray, b: np.ndarray, rows: int) -> pa.Array:
        """For every text, the linked token numbers and how often it links them."""
        keys, n = np.unique((row * self.size + a) * self.size + b, return_counts=True)
        offsets = np.searchsorted(keys, np.arange(rows + 1) * self.size ** 2)
        pairs = [keys // self.size % self.size, keys % self.size, n]
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in pairs], ["a", "b", "n"])
        )


def aligned(documents: DataFrame, byte_path: str, piece_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How the tokens of a byte-level vocabulary (A) and of a SentencePiece model (B) overlap in every text.

    Texts get a space in front, and special tokens' strings in them are plain text.
    Returns per document ``n_a`` and ``n_b`` (tokens), ``n_groups`` and ``groups``
    (the shortest runs of A and B tokens for the same bytes, as in ``5,6|7;8|9``), and
    ``links``: the pairs of token numbers that overlap, each with the number of times.
    Null and empty texts, and those that a tokenizer does not give back unchanged, have no
    tokens. Repeated rows are documents of their own, IDs may be null, other columns
    are ignored. Both files are read where the job is started.
    """
    context = documents.sparkSession.sparkContext
    vocabularies = []
    for path in (byte_path, piece_path):
        with open(path, "rb") as file:
            vocabularies.append(context.broadcast(file.read()))

    def align(batches):
        aligner = Aligner(*[_tokenizer(kind, own.value) for kind, own in zip((ByteTokenizer, PieceTokenizer), vocabularies)])
        for batch in batches:
            for row, _, offsets in blocks(batch["text"], 1 << 20):
                part = batch.slice(row, len(offsets) - 1)
                found = aligner.table(part["doc_id"], [text or "" for text in part["text"].to_pylist()])
                yield from found.to_batches()

    chosen = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return chosen.mapInArrow(align, SCHEMA)


def with_link_counts(alignments: DataFrame) -> DataFrame:
    """Replaces ``links`` by what they say together with those of all other documents.

    A pair's count is the number of overlaps that link it anywhere. Adds ``n_links``,
    ``count_sum`` (the counts of all of a document's links) and ``n_best`` (links whose
    pair has the highest count of all pairs with the same B token). ``alignments`` should
    be a written table with a column ``row`` that tells rows apart, as it is read twice.
    """
    links = alignments.withColumn("link", F.explode("links")).select(
        *[name for name in alignments.columns if name != "links"], "link.*"
    )
    counts = links.groupBy("a", "b").agg(F.sum("n").alias("count"))
    counts = written(
        counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b"))), "link-counts"
    )
    if counts.count() <= MOST_BROADCAST:
        counts = F.broadcast(counts)
    rest = [name for name in alignments.columns if name != "links"]
    linked = links.join(counts, ["a", "b"]).groupBy(rest).agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("count")).alias("count_sum"),
    )
    none = F.lit(0).cast("long")
    unlinked = alignments.where(F.size("links") == 0).select(*rest, *[none.alias(n) for n in ("n_links", "n_best", "count_sum")])
    return linked.unionByName(unlinked)
