"""Removal of text that repeats an earlier document, byte by byte, with suffix arrays.

Equal strings contain equal anchors: the position whose short gram has the smallest hash
among those in the string. Anchors found only once in the corpus rule out all strings
around them. Around the others, slices just long enough for every string with that anchor
are dealt into shards by anchor, so equal strings always meet in one shard. There, the
suffixes of all distinct slices are put in order by induced sorting; neighbours that
share enough bytes are occurrences of one string, and all but the first document lose it.
A shard is gathered in a file and sorted from there, so that an anchor that a large part of
the corpus holds needs disk, not memory; of a distinct slice only a few numbers stay in memory.

Anchors are 64-bit hashes and only choose what is compared; matches are exact but for
slices taken to be equal by a 64-bit hash.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladenbuch.llm import exchange
from ladenbuch.llm.identity import ROW, known_id, numbered
from ladenbuch.llm.induced import END, on_disk, suffix_order
from ladenbuch.llm.storage import parallelism
from ladenbuch.llm.text import blocks, joined, release_memory, run_hashes
from ladenbuch.llm.windows import interval_lists, intervals

GRAM = 16
# Bytes of documents per shard.
SHARD_BYTES = 6 << 20
SCHEMA = "doc_id long, n_bytes long, n_removed long, removed array<struct<start:long,end:long>>, kept binary"
_BYTES = np.random.Generator(np.random.PCG64(50)).integers(1, 1 << 63, 256, dtype=np.uint64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:])


def _anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings that share an anchor: first string, end (exclusive) and the anchor's hash."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, np.zeros(0, np.uint64)
    gram = min(GRAM, length)
    places = np.arange(len(data) - gram + 1)
    least = _sliding_minimum(run_hashes(_BYTES[data], places, places + gram), length - gram + 1)
    valid = np.zeros(len(least) + 1, np.int64)
    fits = np.diff(offsets) >= length
    np.add.at(valid, offsets[:-1][fits], 1)
    np.add.at(valid, offsets[1:][fits] - length + 1, -1)
    valid = np.cumsum(valid[:-1]) > 0
    edge = np.ones(len(least), bool)
    edge[1:] = (least[1:] != least[:-1]) | (valid[1:] != valid[:-1])
    edge[offsets[:-1][fits]] = True
    starts = np.flatnonzero(edge)
    ends = np.r_[starts[1:], len(least)]
    keep = valid[starts]
    return starts[keep], ends[keep], least[starts[keep]]


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start .. start + size - 1`` of every range, one range after another."""
    begins = np.cumsum(sizes) - sizes
    return np.repeat(starts - begins, sizes) + np.arange(sizes.sum())


def _earliest(text: np.ndarray, begins: np.ndarray, documents: np.ndarray, length: int) -> np.ndarray:
    """For every position of ``text``: whether a smaller document has the string of ``length`` bytes that starts there.

    ``text`` is as ``suffix_order`` takes it; ``begins`` and ``documents`` are given per slice in it.
    """
    found = on_disk(len(text), bool)
    waiting = np.zeros(0, np.int32)

    def settle(positions: np.ndarray, firsts: np.ndarray) -> None:
        own = documents[np.searchsorted(begins, positions, "right") - 1]
        least = np.minimum.reduceat(own, firsts)
        found[positions] = own > np.repeat(least, np.diff(np.r_[firsts, len(positions)]))

    for positions, prefixes in suffix_order(text, length):
        firsts = np.flatnonzero(prefixes < length)
        if not len(firsts):
            waiting = np.r_[waiting, positions]
            continue
        whole = np.r_[waiting, positions[:firsts[-1]]]
        if len(whole):
            settle(whole, np.unique(np.r_[0, firsts[:-1] + len(waiting)]))
        waiting = positions[firsts[-1]:]
    if len(waiting):
        settle(waiting, np.zeros(1, np.int64))
    return found


def _first_of_equal(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first of each group of equal slices, in order, and for every slice the number of its group."""
    _, first, same = np.unique(hashes, return_index=True, return_inverse=True)
    order = np.argsort(first)
    rank = np.empty(len(first), np.int64)
    rank[order] = np.arange(len(first))
    return first[order], rank[same]


class Shard:
    """Slices of text that share anchors, gathered in temporary files as they arrive."""

    def __init__(self, length: int) -> None:
        self.length, self.file, self.end = length, tempfile.TemporaryFile(), 0
        self.known: dict[int, int] = {}
        self.begins, self.sizes, self.firsts = [], [], []
        self.rows: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, row: dict) -> None:
        """One chunk's slices; those equal to one that is there already take no room."""
        sizes, data = np.frombuffer(row["sizes"], np.int32), np.frombuffer(row["bytes"], np.uint8)
        ends = np.cumsum(sizes, dtype=np.int64)
        hashes = np.concatenate([np.zeros(0, np.uint64), *[
            run_hashes(_BYTES[data[a[0]:b[-1]]], a - a[0], b - a[0])
            for a, b in ((ends[at:at + 4096] - sizes[at:at + 4096], ends[at:at + 4096]) for at in range(0, len(sizes), 4096))
        ]])
        ids, same = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["same"], np.int32)
        least = np.full(len(sizes), np.iinfo(np.int64).max)
        np.minimum.at(least, same, ids)
        numbers = np.empty(len(sizes), np.int32)
        for n, (key, first) in enumerate(zip(hashes.tolist(), least.tolist())):
            number = self.known.setdefault(key, len(self.begins))
            numbers[n] = number
            if number == len(self.begins):
                self.begins.append(self.end)
                self.sizes.append(int(sizes[n]))
                self.firsts.append(first)
                self.file.write(data[ends[n] - sizes[n]:ends[n]].tobytes() + bytes([END]))
                self.end += int(sizes[n]) + 1
            elif first < self.firsts[number]:
                self.firsts[number] = first
        self.rows.append((row["chunk"], ids, np.frombuffer(row["starts"], np.int64), numbers[same]))

    def matches(self) -> Iterator[tuple[int, np.ndarray]]:
        """Per row added, its chunk and the found runs of strings: document, first and last (exclusive) start."""
        self.known.clear()
        self.file.write(bytes(self.length + 1))
        self.file.flush()
        text = np.memmap(self.file, np.uint8, "r")
        begins, sizes, firsts = np.array(self.begins), np.array(self.sizes), np.array(self.firsts)
        earlier = _earliest(text, begins, firsts, self.length)
        for chunk, ids, starts, same in self.rows:
            for at in range(0, len(ids), 1 << 15):
                part = slice(at, at + (1 << 15))
                own = same[part]
                # all but the first document with a slice lose its strings, the first those that are earlier elsewhere
                counts = sizes[own] - self.length + 1
                lost = np.repeat(ids[part] > firsts[own], counts) | earlier[_spread(begins[own], counts)]
                row, begin, end = intervals(lost, np.r_[0, np.cumsum(counts)])
                if len(row):
                    yield chunk, np.column_stack([ids[part][row], starts[part][row] + begin, starts[part][row] + end])


def _whole_copies(rows: DataFrame, length: int) -> DataFrame:
    """Per chunk, the documents whose whole text an earlier one has, with the end of their strings' starts.

    All of their strings are known to go, so they need not be compared.
    """
    texts = rows.select(
        F.col(ROW).alias("doc_id"), exchange.chunk_of(F.col(ROW), parallelism(rows.sparkSession)).alias("chunk"),
        F.md5("_text").alias("digest"), (F.octet_length("_text") - length + 1).cast("long").alias("end"),
    )
    texts = texts.where("end > 0")
    firsts = texts.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    later = texts.join(firsts, "digest").where("doc_id > first")
    return later.groupBy("chunk").agg(F.collect_list(F.struct("doc_id", F.lit(0).cast("long").alias("start"), "end")).alias("copies"))


def _listed(table: pa.Table) -> np.ndarray:
    """The copies in a chunk's answers: document, first and last (exclusive) start of a string."""
    rows = [row for found in table["copies"].to_pylist() for row in found or ()]
    return np.array([(row["doc_id"], row["start"], row["end"]) for row in rows], np.int64).reshape(-1, 3)


def remove_repeated_bytes(
    documents: DataFrame, length: int = 50, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Cut out every byte covered by a string of ``length`` bytes that starts in a document with a smaller ID.

    Texts are taken as UTF-8, strings never cross documents and are judged on the input.
    Returns one row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``removed``
    (maximal removed spans, end exclusive) and ``kept`` (the other bytes, which may hold
    parts of characters). Null and empty texts, and those shorter than ``length``, lose
    nothing; nor do documents that share an ID with each other. Documents without an ID
    come after all others, in any order, and lose what an earlier one has. Other columns
    are ignored.
    """
    rows, top = numbered(documents.select(id_column, F.col(text_column).alias("_text")), id_column, unique=False)
    chunks = exchange.chunked(rows, ROW, "_text")
    copies = _whole_copies(rows, length)
    size = rows.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    shards = max(parallelism(documents.sparkSession), size // SHARD_BYTES)

    def keys_of(table: pa.Table) -> np.ndarray:
        return joined([_anchors(data, offsets, length)[2] for _, data, offsets in blocks(table["text"])])

    def slices(table: pa.Table, answers: pa.Table) -> pa.Table:
        repeated = exchange.answered(answers.filter(answers["keys"].is_valid()))
        copied = _listed(answers)[:, 0]
        found = []
        for row, data, offsets in blocks(table["text"]):
            starts, ends, anchors = _anchors(data, offsets, length)
            names = table["doc_id"].slice(row, len(offsets) - 1).to_numpy()
            ids = names[np.searchsorted(offsets, starts, "right") - 1]
            keep = exchange.contained(anchors, repeated) & ~np.isin(ids, copied)
            starts, sizes, ids = starts[keep], (ends - starts)[keep] + length - 1, ids[keep]
            owner = np.searchsorted(offsets, starts, "right") - 1
            shard = ((anchors[keep] >> np.uint64(20)) % np.uint64(shards)).astype(np.int32)
            hashes = run_hashes(_BYTES[data], starts, starts + sizes)
            first, _ = _first_of_equal(hashes)
            found.append((shard, ids, starts - offsets[owner], hashes, hashes[first], sizes[first], data[_spread(starts[first], sizes[first])]))
        shard, ids, starts, hashes, distinct, sizes, data = (
            joined([part[n] for part in found], kind)
            for n, kind in enumerate((np.int32, np.int64, np.int64, np.uint64, np.uint64, np.int64, np.uint8))
        )
        del found
        # of equal slices in the chunk, only one's bytes are sent
        held = np.argsort(distinct, kind="stable")
        ends = np.cumsum(sizes)
        order = np.argsort(shard, kind="stable")
        cuts = np.flatnonzero(np.diff(shard[order])) + 1
        out = []
        for part in np.split(order, cuts) if len(order) else []:
            first, same = _first_of_equal(hashes[part])
            own = held[np.searchsorted(distinct, hashes[part[first]], sorter=held)]
            out.append((
                int(shard[part[0]]), ids[part].tobytes(), starts[part].tobytes(), same.astype(np.int32).tobytes(),
                sizes[own].astype(np.int32).tobytes(), data[_spread(ends[own] - sizes[own], sizes[own])].tobytes(),
            ))
        columns = list(zip(*out)) or [()] * 6
        return pa.table({
            "shard": pa.array(columns[0], pa.int32()),
            "chunk": pa.array([table["chunk"][0].as_py()] * len(out) if out else [], pa.int32()),
            **{name: pa.array(c, pa.binary()) for name, c in zip(("ids", "starts", "same", "sizes", "bytes"), columns[1:])},
        })

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = Shard(length)
        for batch in batches:
            for n in range(batch.num_rows):
                shard.add(batch.slice(n, 1).to_pylist()[0])
        for chunk, found in shard.matches():
            yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int32()), pa.array([found.tobytes()], pa.binary())], ["chunk", "found"])
        del shard
        release_memory()

    def cut(table: pa.Table, matches: pa.Table) -> pa.Table:
        found = [np.frombuffer(x.as_buffer(), np.int64) for x in matches["found"] if x.is_valid]
        found = np.vstack([joined(found, np.int64).reshape(-1, 3), _listed(matches)])
        found = found[np.argsort(found[:, 0], kind="stable")]
        out = []
        for row, data, offsets in blocks(table["text"]):
            part = table["doc_id"].slice(row, len(offsets) - 1)
            ids = part.to_numpy()
            first, last = np.searchsorted(found[:, 0], ids), np.searchsorted(found[:, 0], ids, "right")
            index, owner = _spread(first, last - first), np.repeat(np.arange(len(ids)), last - first)
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, offsets[owner] + found[index, 1], 1)
            np.add.at(change, offsets[owner] + found[index, 2] + length - 1, -1)
            removed = np.cumsum(change[:-1]) > 0
            sums = np.r_[0, np.cumsum(removed)][offsets]
            kept, at = data[~removed], offsets - sums
            out.append(pa.table({
                "doc_id": part, "n_bytes": np.diff(offsets), "n_removed": np.diff(sums),
                "removed": interval_lists(*intervals(removed, offsets), len(ids)),
                "kept": pa.array([kept[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary()),
            }))
        return pa.concat_tables(out)

    answers = exchange.repeated_keys(chunks, keys_of).unionByName(copies, allowMissingColumns=True)
    dealt = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        slices, "shard int, chunk int, ids binary, starts binary, same binary, sizes binary, bytes binary"
    )
    matches = dealt.groupBy("shard").applyInArrow(match, "chunk int, found binary").unionByName(copies, allowMissingColumns=True)
    found = chunks.groupBy("chunk").cogroup(matches.groupBy("chunk")).applyInArrow(cut, SCHEMA)
    return found.withColumn("doc_id", known_id("doc_id", top))


def whole_characters(found: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of what ``remove_repeated_bytes`` kept, without parts of characters."""

    def decode(batches):
        for batch in batches:
            texts = [kept.as_py().decode("utf-8", "ignore") for kept in batch["kept"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return found.select("doc_id", "kept").mapInArrow(decode, "doc_id long, text string")
