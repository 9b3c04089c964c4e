"""Detection of benchmark items in a corpus, also where their passages were reordered.

Greedy string tiling: documents and benchmark items are joined on shared sequences of
a few words, hashed with Karp-Rabin. Hits that follow one another in both texts run
together into longer matches. The longest match is marked first, then the longest that
is left of the others, until no unmarked match of the least length remains. The share
of an item's words that end up marked is its coverage, whatever the passages' order.

Words are compared without regard to the case of A-Z and to punctuation after them.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladenbuch.llm.text import blocks, run_hashes, words_of

# Slots of the bit table that tells which seeds the benchmark may hold; fixed, so its size is too (1 MiB).
FILTER_SLOTS = 1 << 23


def _seeds(frame: DataFrame, shortest: int, possible=None) -> DataFrame:
    """Every sequence of ``shortest`` words per row: ``id``, ``row`` (a number that tells rows apart), ``at`` (first word), ``words`` (of the row), ``seed``.

    ``possible``, a broadcast bit table, leaves out seeds that the benchmark cannot hold.
    """

    def emit(batches):
        table = None if possible is None else np.frombuffer(possible.value, np.uint64)
        for batch in batches:
            for row, data, offsets in blocks(batch["text"]):
                words = words_of(data, offsets)
                starts = words.run_starts(shortest)
                if not len(starts):
                    continue
                seeds = run_hashes(words.hashes(bare=True), starts, starts + shortest)
                if table is not None:
                    slot = seeds & np.uint64(FILTER_SLOTS - 1)
                    keep = (table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) > 0
                    seeds, starts = seeds[keep], starts[keep]
                owner = np.searchsorted(words.first, starts, "right") - 1
                yield pa.RecordBatch.from_arrays([
                    *[batch[name].slice(row, len(offsets) - 1).take(pa.array(owner)) for name in ("id", "row")],
                    pa.array(starts - words.first[owner], pa.int32()),
                    pa.array(np.diff(words.first)[owner], pa.int32()),
                    pa.array(seeds.view(np.int64)),
                ], ["id", "row", "at", "words", "seed"])

    numbered = frame.select("id", F.monotonically_increasing_id().alias("row"), "text")
    return numbered.mapInArrow(emit, "id long, row long, at int, words int, seed long")


def _seed_filter(seeds: DataFrame) -> bytes:
    """The bit table of the benchmark's seeds, gathered as one row per 64 slots."""
    rows = seeds.select(
        F.shiftright(F.col("seed").bitwiseAND(FILTER_SLOTS - 1), 6).cast("int").alias("at"),
        F.expr("shiftleft(1L, cast(seed & 63 AS int))").alias("bit"),
    )
    table = np.zeros(FILTER_SLOTS // 64, np.int64)
    found = rows.groupBy("at").agg(F.bit_or("bit").alias("bits")).toPandas()
    table[found["at"].to_numpy()] = found["bits"].to_numpy()
    return table.tobytes()


def tile(hits: np.ndarray, shortest: int) -> int:
    """Words covered by greedy tiling of ``hits``, pairs (place in document, place in item) of equal seeds."""
    hits = hits[np.lexsort((hits[:, 0], hits[:, 0] - hits[:, 1]))]
    breaks = np.flatnonzero((np.diff(hits[:, 0]) != 1) | (np.diff(hits[:, 1]) != 1)) + 1
    begins = np.concatenate([[0], breaks])
    sizes = np.diff(np.concatenate([begins, [len(hits)]])) + shortest - 1
    matches = [(-int(size), *map(int, hits[begin])) for begin, size in zip(begins, sizes)]
    heapq.heapify(matches)
    in_document, in_item = set(), set()
    while matches:
        size, i, j = heapq.heappop(matches)
        free = [k for k in range(-size) if i + k not in in_document and j + k not in in_item]
        if len(free) == -size:
            in_document.update(range(i, i - size))
            in_item.update(range(j, j - size))
            continue
        for begin, stop in _runs(free):
            if stop - begin >= shortest:
                heapq.heappush(matches, (begin - stop, i + begin, j + begin))
    return len(in_item)


def _runs(numbers: list[int]) -> list[tuple[int, int]]:
    """Maximal runs of consecutive numbers, end exclusive."""
    runs: list[tuple[int, int]] = []
    for n in numbers:
        if runs and runs[-1][1] == n:
            runs[-1] = (runs[-1][0], n + 1)
        else:
            runs.append((n, n + 1))
    return runs


def benchmark_overlap(
    documents: DataFrame, benchmark: DataFrame, shortest: int = 5, least_coverage: float = 0.8,
    id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """Pairs of a document and a benchmark item of which it covers at least ``least_coverage``.

    Returns ``doc_id``, ``item_id``, ``item_words``, ``covered_words`` and ``coverage``.
    Every item is reported, also where several have one text; rows that repeat an item's ID
    and text count once. Every document row is judged by itself, so repeated or missing IDs
    join no texts, and a row that is there twice is reported twice. Null and empty texts and
    items of fewer than ``shortest`` words match nothing; an empty benchmark gives an
    empty result. Other columns are ignored.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col(item_column).cast("long").alias("id"), F.col(item_text_column).cast("string").alias("text"))
    named = items.select(F.xxhash64("text").alias("item"), F.col("id").alias("item_id")).distinct()
    wanted = _seeds(items.select("text").distinct().select(F.xxhash64("text").alias("id"), "text"), shortest)
    possible = spark.sparkContext.broadcast(_seed_filter(wanted))
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    found = _seeds(texts, shortest, possible).select(F.col("id").alias("doc_id"), "row", F.col("at").alias("doc_at"), "seed")
    hits = found.join(wanted.select(F.col("id").alias("item"), F.col("at").alias("item_at"), "words", "seed"), "seed")
    pairs = hits.groupBy("doc_id", "row", "item", "words").agg(F.collect_set(F.struct("doc_at", "item_at")).alias("hits"))

    def cover(batches):
        for batch in batches:
            hits = batch["hits"]
            places = hits.flatten()
            places = np.column_stack([places.field(0).to_numpy(), places.field(1).to_numpy()]).astype(np.int64)
            ends = np.cumsum(hits.value_lengths().to_numpy())
            covered = [tile(part, shortest) for part in np.split(places, ends[:-1])] if len(ends) else []
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["item"], batch["words"], pa.array(covered, pa.int32())],
                ["doc_id", "item", "item_words", "covered_words"],
            )

    coverage = F.col("covered_words") / F.col("item_words")
    return (
        pairs.mapInArrow(cover, "doc_id long, item long, item_words int, covered_words int")
        .withColumn("coverage", coverage).where(F.col("coverage") >= least_coverage).join(named, "item")
        .select("doc_id", "item_id", "item_words", "covered_words", "coverage")
    )
