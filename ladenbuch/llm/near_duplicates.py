"""Near-duplicate documents by b-bit MinHash.

A document is the set of its word shingles. Of the smallest value of each of many hash
functions over the set, only the low byte is kept, and the bytes make up a signature.
Documents that agree in a whole band of bytes are candidates, the share of equal bytes,
corrected for chance, estimates their similarity, and their full sets decide.

Documents with one and the same set count as one. In a band's bucket each member is
first compared with the bucket's smallest ID, which joins groups of copies with as many
comparisons as there are members. Only members that are still apart afterwards are
compared with each other, in blocks of bounded size and by a longer signature of single
bits, which tells pairs just below the wanted similarity from those above it.
"""

from __future__ import annotations

from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladenbuch.llm.identity import ROW, known_id, numbered
from ladenbuch.llm.storage import parallelism
from ladenbuch.llm.text import blocks, run_hashes, words_of
from ladenbuch.operators.graph import components
from ladenbuch.sources.intermediate import written

# 48 bands of 5 values: two sets of similarity 0.8 miss each other in all bands once in 10^8 times.
BANDS, BAND_WIDTH = 48, 5
VALUES = BANDS * BAND_WIDTH
# Pairs estimated this far below the wanted similarity are not looked at: 5 standard errors at 0.8.
SLACK = 0.13
# Single bits of further minima for members that stay apart, with 5 standard errors at 0.8 likewise.
FINE_BITS, FINE_SLACK = 4_096, 0.047
BLOCK = 1_024


def _hash_functions(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and shifts of ``count`` hash functions of 32-bit values."""
    random = np.random.Generator(np.random.PCG64(count))
    factors = random.integers(0, 1 << 31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    return factors, random.integers(0, 1 << 32, count, dtype=np.uint32)


_LOWER = bytes(byte + 32 if 65 <= byte <= 90 else byte for byte in range(256))
SIGNATURES = "doc_id long, n_shingles long, set_id binary, signature binary"


def shingle_set(text: str, width: int) -> set[tuple[bytes, ...]]:
    """Distinct runs of ``width`` words, A-Z lower-cased; all words as one run if there are fewer."""
    words = text.encode().translate(_LOWER).split()
    return set(zip(*(words[n:] for n in range(width)))) if len(words) >= width else {tuple(words)} if words else set()


def _shingle_hashes(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each row."""
    words = words_of(data, offsets)
    hashes, sizes = words.hashes(fold_case=True), np.diff(words.first)
    starts = words.run_starts(width)
    short = np.flatnonzero((sizes > 0) & (sizes < width))
    begins, ends = np.concatenate([starts, words.first[short]]), np.concatenate([starts + width, words.first[short + 1]])
    order = np.argsort(begins, kind="stable")
    shingles = run_hashes(hashes, begins[order], ends[order]) if len(begins) else np.zeros(0, np.uint64)
    return [np.unique(part) for part in np.split(shingles, np.searchsorted(begins[order], words.first[1:-1]))]


def _low_bits(sets: list[np.ndarray], count: int, bits: int) -> np.ndarray:
    """The low ``bits`` (at most 8) of the smallest value of ``count`` hash functions over each set; 0 for empty sets."""
    sizes = np.array([len(s) for s in sets])
    some = np.flatnonzero(sizes)
    table = np.zeros((len(sets), count), np.uint8)
    if len(some):
        values = (np.concatenate([sets[k] for k in some]) >> np.uint64(32)).astype(np.uint32)
        begins = np.concatenate([[0], np.cumsum(sizes[some])[:-1]])
        for n, (factor, shift) in enumerate(zip(*_hash_functions(count))):
            least = np.minimum.reduceat(values * factor + shift, begins)
            table[some, n] = (least * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)
    return table


def signatures(documents: DataFrame, width: int) -> DataFrame:
    """Set size, set digest and b-bit signature of every document; ``documents`` has ``doc_id`` and ``text``."""

    def sign(batches):
        for batch in batches:
            for row, data, offsets in blocks(batch["text"]):
                sets = _shingle_hashes(data, offsets, width)
                table = _low_bits(sets, VALUES, bits=8)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(row, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([md5(s.tobytes()).digest() for s in sets], pa.binary()),
                    pa.array([line.tobytes() for line in table], pa.binary()),
                ], ["doc_id", "n_shingles", "set_id", "signature"])

    return documents.mapInArrow(sign, SIGNATURES)


def fine_signatures(documents: DataFrame, width: int) -> DataFrame:
    """``doc_id`` and the packed single bits of every document."""

    def sign(batches):
        for batch in batches:
            for row, data, offsets in blocks(batch["text"]):
                packed = np.packbits(_low_bits(_shingle_hashes(data, offsets, width), FINE_BITS, bits=1), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(packed)), pa.array([line.tobytes() for line in packed], pa.binary())],
                    ["doc_id", "fine"],
                )

    return documents.select("doc_id", "text").mapInArrow(sign, "doc_id long, fine binary")


def estimated_similarity(equal: np.ndarray, count: int = VALUES, bits: int = 8) -> np.ndarray:
    """Similarity from how many of ``count`` low parts are equal; unlike minima share theirs once in 2^bits times."""
    chance = 0.5 ** bits
    return (equal / count - chance) / (1 - chance)


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose full sets are similar enough."""

    def confirm(batches):
        known, last = None, None
        for batch in batches:
            keep = []
            for a, text_a, text_b, sign_a, sign_b in zip(*(batch[c] for c in ("a", "text_a", "text_b", "sign_a", "sign_b"))):
                equal = np.frombuffer(sign_a.as_buffer(), np.uint8) == np.frombuffer(sign_b.as_buffer(), np.uint8)
                if estimated_similarity(equal.sum()) < percent / 100 - SLACK:
                    keep.append(False)
                    continue
                if last != a.as_py():
                    known, last = shingle_set(text_a.as_py(), width), a.as_py()
                other = shingle_set(text_b.as_py(), width)
                shared = len(known & other)
                keep.append(100 * shared >= percent * (len(known) + len(other) - shared))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sides = [texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}"), F.col("signature").alias(f"sign_{x}")) for x in "ab"]
    return pairs.join(sides[1], "b").join(sides[0], "a").mapInArrow(confirm, "a long, b long")


def _apart(members: DataFrame, texts: DataFrame, labels: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs of bucket members in different components that may be similar enough."""
    placed = members.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "doc_id"))
    mixed = placed.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size")
    ).where("low < high").select("bucket", F.ceil(F.col("size") / BLOCK).alias("parts"))
    own = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.col("parts"))
    placed = written(placed.join(mixed, "bucket").withColumn("own", own), "apart")
    fine = fine_signatures(texts.join(placed.select("doc_id").distinct(), "doc_id", "left_semi"), width)
    signs = written(fine.join(texts.select("doc_id", "signature"), "doc_id"), "fine-signatures")
    rows = placed.withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)")))
    rows = rows.select(
        "bucket", "band", "doc_id", "component", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")
    ).join(signs, "doc_id")
    groups = 4 * parallelism(members.sparkSession)

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("bucket", "ascending"), ("i", "ascending"), ("j", "ascending")])
        names = np.column_stack([table[c].to_numpy() for c in ("bucket", "i", "j")])
        ids, own, component, band = (table[c].to_numpy() for c in ("doc_id", "own", "component", "band"))
        signs = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, BANDS, BAND_WIDTH)
        fine = np.frombuffer(b"".join(table["fine"].to_pylist()), np.uint64).reshape(-1, FINE_BITS // 64)
        cuts = np.flatnonzero((names[1:] != names[:-1]).any(1)) + 1
        found = []
        for begin, stop in zip(np.r_[0, cuts], np.r_[cuts, len(ids)]):
            part = slice(begin, stop)
            kinds, sizes = np.unique(component[part], return_counts=True)
            if len(kinds) < 2:
                continue
            minor = begin + np.flatnonzero(component[part] != kinds[sizes.argmax()])
            cross = names[begin, 1] != names[begin, 2]
            for some in np.array_split(minor, -(-len(minor) // 64)):
                unlike = np.bitwise_count(fine[some][:, None, :] ^ fine[part][None, :, :]).sum(2, dtype=np.int64)
                close = estimated_similarity(FINE_BITS - unlike, FINE_BITS, bits=1) >= percent / 100 - FINE_SLACK
                close &= component[some][:, None] != component[part]
                if cross:
                    close &= own[some][:, None] != own[part]
                x, y = np.nonzero(close)
                agreed = (signs[some][x] == signs[part][y]).all(2)
                first = agreed.argmax(1) == band[begin]  # a pair that shares several bands comes from its first one
                a, b = ids[some][x[first]], ids[part][y[first]]
                found.append(np.column_stack([np.minimum(a, b), np.maximum(a, b)]))
        pairs = np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), np.int64)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    rows = rows.withColumn("deal", F.pmod(F.xxhash64("bucket", "i", "j"), F.lit(groups)))
    return rows.groupBy("deal").applyInArrow(compare, "a long, b long").distinct()


def near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Shingles are runs of ``width`` words. Returns one row per document: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ID that links lead to) and ``kept``,
    true for that one document of each group. Null, empty and word-less texts are linked
    with nothing. IDs must be unique, but may be missing: documents without one are
    grouped like all others and come after them, so one of them is kept only if no
    document of its group has an ID, and ``component_id`` is null then. Other columns are
    ignored.
    """
    rows, top = numbered(documents.select(id_column, F.col(text_column).cast("string").alias("_text")), id_column, unique=False)
    chosen = rows.select(F.col(ROW).alias("doc_id"), F.col("_text").alias("text"))
    signed = written(signatures(chosen, width), "signatures")
    some = signed.where("n_shingles > 0")
    classes = written(some.groupBy("set_id").agg(F.min(F.struct("doc_id", "signature")).alias("first")).select(
        "set_id", "first.doc_id", "first.signature"
    ), "classes")
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda n: F.struct(n.alias("band"), F.xxhash64(n, F.substring("signature", n * BAND_WIDTH + 1, F.lit(BAND_WIDTH))).alias("bucket")),
    )
    banded = classes.select("doc_id", F.explode(bands).alias("place")).select("doc_id", "place.band", "place.bucket")
    shared = banded.groupBy("bucket").agg(F.min("doc_id").alias("first"), F.count("*").alias("size")).where("size > 1")
    members = written(banded.join(shared.drop("size"), "bucket"), "members")
    wanted = members.select("doc_id").distinct().join(classes.select("doc_id", "signature"), "doc_id")
    texts = written(wanted.join(chosen, "doc_id"), "candidate-texts")
    pairs = members.where("doc_id <> first").select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = written(_confirmed(pairs, texts, width, percent), "links")
    labels = components(links)
    more = written(_confirmed(_apart(members, texts, labels, width, percent), texts, width, percent), "more-links")
    labels = components(links.unionByName(more)) if not more.isEmpty() else labels
    groups = classes.select("set_id", "doc_id").join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "set_id", F.coalesce("component", "doc_id").alias("component_id")
    )
    found = some.join(groups, "set_id").select("doc_id", "n_shingles", "component_id").unionByName(
        signed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    )
    return found.select(
        known_id("doc_id", top).alias("doc_id"), "n_shingles", known_id("component_id", top).alias("component_id"),
        (F.col("doc_id") == F.col("component_id")).alias("kept"),
    )
