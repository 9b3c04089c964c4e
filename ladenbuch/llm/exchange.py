"""Finding the 64-bit keys that occur more than once in a corpus.

The corpus is dealt into chunks by document ID. Each chunk sends its keys, sorted
and packed into one binary value per key range, to the task of that range; the
task counts them over all chunks and answers every chunk with those of its keys
that are repeated. A chunk sends a key twice at most, so a key held by a third of
all documents costs its range no more than two entries per chunk.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladenbuch.llm.storage import parallelism
from ladenbuch.llm.text import joined

CHUNKS_PER_PARTITION = 2


def chunked(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``doc_id``, ``text`` and ``chunk`` of all documents, partitioned by chunk."""
    n = parallelism(documents.sparkSession)
    return documents.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.col(text_column).cast("string").alias("text"),
        chunk_of(F.col(id_column), n).alias("chunk"),
    ).repartition(n, "chunk")


def chunk_of(doc_id: Column, partitions: int) -> Column:
    """The chunk that a document belongs to."""
    return F.pmod(F.xxhash64(doc_id.cast("long")), F.lit(CHUNKS_PER_PARTITION * partitions)).cast("int")


def at_most_twice(keys: np.ndarray) -> np.ndarray:
    """Sorted keys, each kept once or twice."""
    keys = np.sort(keys)
    keep = np.ones(len(keys), bool)
    keep[2:] = keys[2:] != keys[:-2]
    return keys[keep]


def contained(keys: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which of ``keys`` are in the sorted array ``among``."""
    if not len(among):
        return np.zeros(len(keys), bool)
    at = np.searchsorted(among, keys)
    at[at == len(among)] = 0
    return among[at] == keys


def repeated_keys(chunks: DataFrame, keys_of: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Per chunk, the keys of its documents that occur at least twice in the whole corpus.

    ``keys_of`` gives all keys of one chunk's documents, repeats included. The
    result has ``chunk`` and ``keys`` (packed sorted 64-bit integers), in one row
    per chunk and key range.
    """
    ranges = CHUNKS_PER_PARTITION * parallelism(chunks.sparkSession)

    def ask(table: pa.Table) -> pa.Table:
        keys = at_most_twice(keys_of(table))
        cuts = np.searchsorted(keys, np.array([(r << 64) // ranges for r in range(1, ranges)], np.uint64))
        parts = [(r, part.tobytes()) for r, part in enumerate(np.split(keys, cuts)) if len(part)]
        chunk = table["chunk"][0].as_py()
        return pa.table({
            "key_range": pa.array([r for r, _ in parts], pa.int32()),
            "chunk": pa.array([chunk] * len(parts), pa.int32()),
            "keys": pa.array([part for _, part in parts], pa.binary()),
        })

    def answer(table: pa.Table) -> pa.Table:
        asked = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["keys"]]
        keys = np.sort(joined(asked))
        repeated = keys[1:][keys[1:] == keys[:-1]]
        repeated = repeated[np.r_[True, repeated[1:] != repeated[:-1]]] if len(repeated) else repeated
        found = [np.unique(part[contained(part, repeated)]) for part in asked]
        some = np.array([len(x) > 0 for x in found], bool)
        return pa.table({
            "chunk": table["chunk"].filter(pa.array(some)).cast(pa.int32()),
            "keys": pa.array([x.tobytes() for x in found if len(x)], pa.binary()),
        })

    return (
        chunks.groupBy("chunk").applyInArrow(ask, "key_range int, chunk int, keys binary")
        .groupBy("key_range").applyInArrow(answer, "chunk int, keys binary")
    )


def answered(table: pa.Table) -> np.ndarray:
    """The keys of one chunk's answers, as one sorted array."""
    return np.sort(joined([np.frombuffer(x.as_buffer(), np.uint64) for x in table["keys"]]))
