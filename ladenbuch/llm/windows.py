"""Removal of word sequences that repeat anywhere in a corpus.

Every window of a fixed number of consecutive words is hashed (Rabin-Karp),
Spark counts the hashes over all documents, and overlapping repeated windows merge
into maximal intervals, which are cut out of the texts.

A 64-bit hash stands for its words: with N windows in the corpus, the chance that a
given unique window is taken for a repeated one is N / 2^64.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ladenbuch.llm import exchange
from ladenbuch.llm.text import Words, blocks, joined, run_hashes, words_of

SCHEMA = ("doc_id long, n_words long, n_removed long, removed array<struct<start:long,end:long>>, kept_text string")


def _window_hashes(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every window."""
    starts = words.run_starts(window)
    return starts, run_hashes(words.hashes(), starts, starts + window) if len(starts) else np.zeros(0, np.uint64)


def _covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a run of ``length`` from one of ``starts``."""
    change = np.zeros(size + 1, np.int64)
    change[starts] += 1
    change[starts + length] -= 1
    return np.cumsum(change[:-1]) > 0


def intervals(covered: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal covered runs that stay within a row: row, start and end relative to the row."""
    size = len(covered)
    edge = np.zeros(size + 1, bool)
    edge[first] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= ~covered[:-1]
    after[:-1] |= ~covered[1:]
    starts, ends = np.flatnonzero(covered & before), np.flatnonzero(covered & after) + 1
    row = np.searchsorted(first, starts, "right") - 1
    return row, starts - first[row], ends - first[row]


def interval_lists(row: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: int) -> pa.Array:
    """An Arrow list of (start, end) for each row."""
    offsets = np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)
    pairs = pa.StructArray.from_arrays([pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(offsets), pairs)


def kept_texts(words: Words, removed: np.ndarray) -> pa.Array:
    """Each row's remaining words, joined by one space."""
    kept = np.flatnonzero(~removed)
    row = words.row()[kept]
    leads = np.ones(len(kept), bool)
    leads[1:] = row[1:] != row[:-1]
    change = np.zeros(len(words.data) + 1, np.int8)
    change[words.starts[kept]] += 1
    change[words.ends[kept]] -= 1
    keep = np.cumsum(change[:-1], dtype=np.int8) > 0
    spaces = words.starts[kept[~leads]] - 1
    data = words.data.copy()
    data[spaces] = ord(" ")
    keep[spaces] = True
    sizes = np.concatenate([[0], np.cumsum(keep)])[words.offsets]
    return pa.Array.from_buffers(
        pa.large_string(), len(words.offsets) - 1,
        [None, pa.py_buffer(sizes.astype(np.int64).tobytes()), pa.py_buffer(data[keep].tobytes())],
    )


def remove_repeated_windows(
    documents: DataFrame, window: int = 35, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Cut out every word covered by a window of ``window`` words that starts twice or more in the corpus.

    All occurrences go, the first one included, and windows are judged on the input.
    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``, ``removed``
    (maximal intervals of removed words, end exclusive) and ``kept_text`` (the other
    words joined by one space). A null or empty text, or one without words, has no
    words and an empty ``kept_text``; a text shorter than the window is kept. Repeated
    document IDs are separate documents. Other columns are ignored.
    """
    chunks = exchange.chunked(documents, id_column, text_column)

    def keys_of(table: pa.Table) -> np.ndarray:
        return joined([_window_hashes(words_of(*block[1:]), window)[1] for block in blocks(table["text"])])

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        repeated = exchange.answered(answers)
        out = []
        for row, data, offsets in blocks(table["text"]):
            words = words_of(data, offsets)
            starts, hashes = _window_hashes(words, window)
            removed = _covered(starts[exchange.contained(hashes, repeated)], window, len(words.starts))
            sums = np.concatenate([[0], np.cumsum(removed)])[words.first]
            out.append(pa.table({
                "doc_id": table["doc_id"].slice(row, len(offsets) - 1),
                "n_words": pa.array(np.diff(words.first), pa.int64()),
                "n_removed": pa.array(np.diff(sums), pa.int64()),
                "removed": interval_lists(*intervals(removed, words.first), len(offsets) - 1),
                "kept_text": kept_texts(words, removed).cast(pa.string()),
            }))
        return pa.concat_tables(out)

    answers = exchange.repeated_keys(chunks, keys_of)
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(cut, SCHEMA)
