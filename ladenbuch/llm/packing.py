"""Packing of tokenised documents into training sequences of a fixed capacity.

Documents longer than a sequence are cut; every piece then goes whole into one
sequence. How many sequences of which make-up are needed depends only on how many
pieces there are of each length, a table with one row per length, so that plan is
made once and the pieces find their places by length and number.

The plan looks for exact complements: starting from the longest piece, the gap it
leaves is filled by one, two or three lengths that add up to it, looked up in an index of
such sums, as often as the pieces last. What finds no complement is placed by best fit,
longest first.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladenbuch.llm.storage import parallelism
from ladenbuch.llm.text import release_memory
from ladenbuch.llm.tokens import word_tokenizer
from ladenbuch.sources.intermediate import written

PIECES = "doc_id long, piece int, start long, length long, ids binary"
SLOTS = "slot_length long, first long, last long, copies long, base long, slot_offset long"


def tokenised_pieces(
    documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Token IDs of all documents, each closed by ``end_id``, in pieces of at most ``capacity``.

    ``ids`` holds little-endian unsigned 32-bit integers. A null or empty text is the
    single ``end_id``. Only documents above the capacity have more than one piece, and
    only their last one may be shorter. ``tokenizer_path`` names a vocabulary file of
    the kind ``WordTokenizer`` describes, readable where the job is started.
    """
    with open(tokenizer_path, "rb") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())
    width = 4 * capacity
    end = end_id.to_bytes(4, "little")

    def cut(batches):
        tokenizer = word_tokenizer(vocabulary.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = tokenizer.ids(text.as_py() or "") + end
                rows += [(doc_id, at // width, at // 4, ids[at:at + width]) for at in range(0, len(ids), width)]
                if len(rows) >= 5000:
                    yield _piece_batch(rows)
                    rows = []
            if rows:
                yield _piece_batch(rows)
            del rows
        release_memory()

    chosen = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return chosen.mapInArrow(cut, PIECES)


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    doc_id, piece, start, ids = zip(*rows)
    return pa.RecordBatch.from_arrays([
        pa.array(doc_id, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
        pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
    ], ["doc_id", "piece", "start", "length", "ids"])


class ComplementIndex:
    """Which available lengths add up to a gap: sums of one, two and three lengths, looked up by their total.

    ``counts`` holds the pieces left per length and may shrink between look-ups. Per sum
    the index keeps the largest length of one combination; when its pieces have run out, the
    next one takes its place.
    """

    def __init__(self, counts: np.ndarray) -> None:
        self.counts = counts
        self.pairs, self.triples = np.zeros((2, len(counts)), np.int64)
        lengths = np.flatnonzero(counts)
        for largest in lengths:
            sums = largest + lengths[lengths <= largest]
            self.pairs[sums[sums < len(counts)]] = largest
        for largest in lengths:
            self.triples[largest + np.flatnonzero(self.pairs[:len(counts) - largest])] = largest

    def complement(self, gap: int) -> tuple[int, ...]:
        """One, two or three available lengths that add up to ``gap``; empty if there are none."""
        if self.counts[gap]:
            return (gap,)
        if larger := self._larger_of_pair(gap):
            return larger, gap - larger
        while largest := int(self.triples[gap]):
            if self.counts[largest]:
                self.counts[largest] -= 1
                larger = self._larger_of_pair(gap - largest, keep=True)
                self.counts[largest] += 1
                if larger:
                    return largest, larger, gap - largest - larger
            others = np.arange(1, largest)
            others = others[(self.counts[others] > 0) & (self.pairs[gap - others] > 0)]
            self.triples[gap] = others[-1] if len(others) else 0
        return ()

    def _larger_of_pair(self, total: int, keep: bool = False) -> int:
        """The larger length of an available pair, or 0; ``keep`` leaves the index as it is."""
        larger = int(self.pairs[total])
        if larger and not (self.counts[larger] and self.counts[total - larger] > (2 * larger == total)):
            others = np.arange((total + 1) // 2, larger)
            others = others[(self.counts[others] > 0) & (self.counts[total - others] > (2 * others == total))]
            larger = int(others[-1]) if len(others) else 0
            if not keep:
                self.pairs[total] = larger
        return larger


def _exact_fits(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequences without a gap, from the longest pieces on, as long as the pieces last."""
    left = counts.copy()
    index = ComplementIndex(left)
    plan = []
    for length in range(capacity - 1, 0, -1):
        while left[length]:
            left[length] -= 1
            found = index.complement(capacity - length)
            left[length] += 1
            if not found:
                break
            makeup = (length, *found)
            times = min(int(left[x]) // makeup.count(x) for x in set(makeup))
            plan.append((makeup, times))
            for x in makeup:
                left[x] -= times
    return plan


def sequence_plan(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Make-ups of sequences and how many there are of each, using up all ``counts`` pieces per length.

    Every step uses up a length, or all open sequences of one make-up, so the number of
    make-ups depends on the capacity and not on the number of pieces. Exact fits can use up
    the short pieces that long ones without a complement need. Therefore only so many of them
    are taken, in their order, as cost no sequence more than best fit alone.
    """
    every = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        every[length] = count
    full = [((capacity,), int(every[capacity]))] if every[capacity] else []
    every[capacity] = 0
    exact = _exact_fits(every, capacity)

    def planned(taken: int) -> list[tuple[tuple[int, ...], int]]:
        rest = every.copy()
        for makeup, times in exact[:taken]:
            np.subtract.at(rest, list(makeup), times)
        return exact[:taken] + _best_fit(rest, capacity)

    def size(plan: list[tuple[tuple[int, ...], int]]) -> int:
        return sum(times for _, times in plan)

    best = planned(0)
    most = size(best)
    low, high = 0, len(exact)
    while low < high:
        middle = (low + high + 1) // 2
        plan = planned(middle)
        if size(plan) <= most:
            best, low = plan, middle
        else:
            high = middle - 1
    return full + best


def _best_fit(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Place the longest pieces first, each where it leaves the smallest gap."""
    opened: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in range(capacity, 0, -1):
        count = int(counts[length])
        while count:
            gap = min((g for g, group in opened.items() if group and g >= length), default=None)
            if gap is None:
                each = min(capacity // length, count)
                times = count // each
                opened[capacity - each * length].append(((length,) * each, times))
                count -= each * times
                continue
            makeup, times = opened[gap].pop()
            each = min(gap // length, count)
            used = min(times, count // each)
            if used < times:
                opened[gap].append((makeup, times - used))
            opened[gap - each * length].append((makeup + (length,) * each, used))
            count -= each * used
    return [item for group in opened.values() for item in group]


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, ...]]:
    """Which pieces of a length, by number, go where: one row per make-up and length in it."""
    rows, taken, base = [], defaultdict(int), 0
    for makeup, times in plan:
        offset = 0
        for length in sorted(set(makeup), reverse=True):
            copies = makeup.count(length)
            rows.append((length, taken[length], taken[length] + copies * times, copies, base, offset))
            taken[length] += copies * times
            offset += copies * length
        base += times
    return rows


def packed(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every piece a sequence and a place in it: adds ``sequence_id`` and ``offset``.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``), and
    should be a written table, as it is read twice. Pieces of one sequence lie without
    gaps from offset 0. Pieces of one length are numbered in many groups, so no length
    is gathered in one task, however common it is.
    """
    spark = pieces.sparkSession
    groups = parallelism(spark)
    grouped = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = written(grouped.groupBy("length", "salt").agg(F.count("*").alias("size")), "piece-counts")
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("length", "salt", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("begin"))
    counts = {row["length"]: row["n"] for row in sizes.groupBy("length").agg(F.sum("size").alias("n")).collect()}
    slots = spark.createDataFrame(_slots(sequence_plan(counts, capacity)), SLOTS)
    within = F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "piece")) - 1
    numbered = grouped.withColumn("number", within).join(begins, ["length", "salt"])
    number = F.col("number") + F.col("begin")
    place = number - F.col("first")
    return numbered.join(
        F.broadcast(slots),  # at most one row per length and make-up: bounded by the capacity
        (F.col("length") == F.col("slot_length")) & (number >= F.col("first")) & (number < F.col("last")),
    ).select(
        *[F.col(name) for name in pieces.columns],
        (F.col("base") + F.floor(place / F.col("copies"))).cast("long").alias("sequence_id"),
        (F.col("slot_offset") + place % F.col("copies") * F.col("length")).cast("long").alias("offset"),
    )
