"""Approximate nearest neighbours by largest inner product, from balanced posting lists.

Vectors are grouped around centroids; one near the border of several groups goes into
the lists of each. A query finds its nearest centroids through a graph that links
neighbouring centroids, drops those much farther than the nearest one, and compares
itself with the vectors on the lists that are left. How many lists and how much farther
ones are read follows from trial queries, whose true neighbours are found by comparing
them with every vector.

Inner products become distances by one more dimension: vectors are scaled by the
largest norm and filled up to length one, queries are scaled to length one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladenbuch.sources.intermediate import written

# Centroids are fitted on at most this many vectors, drawn by a hash of their ID.
MOST_TRAINING_ROWS = 20_000
# Vectors a list should hold, and the most lists there are.
LIST_SIZE = 256
MOST_LISTS = 2_048
# A query looks at this many lists however far they are: its nearest centroid may stand for a few vectors only.
LEAST_LISTS = 8
# Lists are scanned in parts of about this many vectors.
PART_SIZE = 4_096
# Trial queries, drawn by a hash of their ID, and the share of their true neighbours that the lists read must hold.
TRIAL_QUERIES = 200
TRIAL_RECALL = 0.96


@dataclass
class CentroidGraph:
    """Centroids and, for each, the centroids next to it."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, links: int = 24, rounds: int = 12) -> CentroidGraph:
        """Balanced k-means: a list's size raises its distance, so that no list draws far more than its share."""
        rng = np.random.default_rng(5)
        lists = max(1, min(lists, len(sample)))
        centroids = sample[rng.choice(len(sample), lists, replace=False)].copy()
        burden = np.zeros(lists)
        for _ in range(rounds):
            nearest = np.concatenate([
                (_squares(part, centroids) + burden).argmin(1) for part in np.array_split(sample, -(-len(sample) // 2048))
            ])
            sizes = np.bincount(nearest, minlength=lists)
            sums = np.zeros_like(centroids)
            np.add.at(sums, nearest, sample)
            centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], sample[rng.integers(0, len(sample), lists)])
            burden = 0.7 * burden + 0.05 * (sizes * lists / len(sample) - 1)
        order = _squares(centroids, centroids).argsort(1, kind="stable")[:, 1:links + 1]
        chain = np.roll(np.arange(lists), 1)[:, None]  # so that every centroid can be reached
        return cls(centroids, np.hstack([order, chain]))

    def nearest(self, points: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Best-first search for ``count`` centroids per point: their numbers and squared distances, nearest first."""
        total = len(self.centroids)
        width = min(total, max(count + 64, 32))
        entries = np.unique(np.linspace(0, total - 1, width).astype(int))
        beam = np.tile(entries, (len(points), 1))
        distance = _squares(points, self.centroids[entries])
        seen = np.zeros((len(points), total), bool)
        seen[:, entries] = True
        expanded = np.zeros((len(points), total), bool)
        row = np.arange(len(points))[:, None]
        while True:
            order = distance.argsort(1, kind="stable")[:, :width]
            beam, distance = beam[row, order], distance[row, order]
            fresh = ~expanded[row, beam] & np.isfinite(distance)
            if not fresh.any():
                return beam[:, :count], distance[:, :count]
            first = np.argsort(~fresh, axis=1, kind="stable")[:, :max(4, width // 16)]
            chosen = beam[row, first]
            valid = fresh[row, first]
            expanded[row, chosen] |= valid
            more = self.links[chosen].reshape(len(points), -1)
            new = ~seen[row, more] & np.repeat(valid, self.links.shape[1], axis=1)
            ordered = np.sort(np.where(new, more, total), axis=1)
            ordered[:, 1:][ordered[:, 1:] == ordered[:, :-1]] = total
            known = ordered < total
            r, k = np.nonzero(known)
            seen[r, ordered[r, k]] = True
            far = np.full(ordered.shape, np.inf)
            far[r, k] = ((points[r] - self.centroids[ordered[r, k]]) ** 2).sum(1)
            beam = np.hstack([beam, np.minimum(ordered, total - 1)])
            distance = np.hstack([distance, far])


def _squares(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centroids."""
    return np.maximum((points ** 2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids ** 2).sum(1), 0)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten().to_numpy(zero_copy_only=False), np.float64).reshape(len(column), -1)


def _lifted(vectors: np.ndarray, largest: float) -> np.ndarray:
    scaled = vectors / largest
    return np.hstack([scaled, np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(1)))[:, None]])


def _directions(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1)[:, None]
    scaled /= np.linalg.norm(scaled, axis=1)[:, None]
    return np.hstack([scaled, np.zeros((len(vectors), 1))])


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``vec_id``, ``vector`` (floats as they are, else doubles) and ``norm`` of the vectors that can take part.

    Rows without an ID and null, empty and all-zero vectors, those with null or non-finite components and those
    of another length than most are left out.
    """
    kind = vectors.select(vector_column).schema[0].dataType.simpleString()
    vector = F.col(vector_column).cast(kind if kind == "array<float>" else "array<double>")
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector"))
    sound = F.expr("size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))")
    rows = rows.where(F.col("vec_id").isNotNull() & sound)
    # Squares of components divided by the largest one neither vanish nor overflow.
    rows = rows.withColumn("_most", F.expr("array_max(transform(vector, x -> abs(double(x))))")).where("_most > 0")
    squares = F.expr("aggregate(vector, 0D, (s, x) -> s + (x / _most) * (x / _most))")
    rows = rows.withColumn("norm", F.col("_most") * F.sqrt(squares)).drop("_most")
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return rows.where(F.size("vector") == (common[0]["n"] if common else 0))


def _true_neighbours(postings: DataFrame, trial: pa.Table, count: int, replicas: int) -> pa.Table:
    """The ``count`` nearest vectors of a few queries among all postings: ``query_id``, ``vec_id`` and its ``lists``."""
    names, asking = trial["vec_id"].to_numpy(), _matrix(trial["vector"].combine_chunks())

    def compare(batches):
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            scores = asking @ _matrix(batch["vector"]).T
            scores[names[:, None] == ids] = -np.inf
            # A vector is on a few lists, so this many postings hold at least ``count`` vectors.
            best = np.argsort(-scores, axis=1, kind="stable")[:, :count * replicas]
            query, at = np.repeat(np.arange(len(names)), best.shape[1]), best.ravel()
            kept = np.isfinite(scores[query, at])
            query, at = query[kept], at[kept]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[query]), pa.array(ids[at]), batch["list"].take(pa.array(at)), pa.array(scores[query, at])],
                ["query_id", "vec_id", "list", "score"],
            )

    found = postings.select("vec_id", "vector", "list").mapInArrow(compare, "query_id long, vec_id long, list int, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"), F.collect_set("list").alias("lists")).withColumn(
        "rank", F.row_number().over(best)
    ).where(F.col("rank") <= count).select("query_id", "vec_id", "lists").toArrow()


def _reach(graph: CentroidGraph, trial: pa.Table, truth: pa.Table) -> tuple[int, float]:
    """How many lists, and up to which distance ratio, queries read to meet ``TRIAL_RECALL`` of the true neighbours."""
    distance = _squares(_directions(_matrix(trial["vector"].combine_chunks())), graph.centroids)
    place = distance.argsort(1, kind="stable").argsort(1)
    ratio = np.sqrt(distance / np.maximum(distance.min(1), 1e-12)[:, None])
    row = {name: n for n, name in enumerate(trial["vec_id"].to_pylist())}
    needed = []
    for query, lists in zip(truth["query_id"].to_pylist(), truth["lists"].to_pylist()):
        first = min(lists, key=lambda number: place[row[query], number])
        needed.append((place[row[query], first] + 1, ratio[row[query], first]))
    if not needed:
        return 0, 0.0
    # Each of the two limits may lose half of what may be lost.
    most, far = np.quantile(np.array(needed), (1 + TRIAL_RECALL) / 2, axis=0, method="higher")
    return int(most), float(far)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, count: int = 20, lists: int = 64, ratio: float = 1.35, replicas: int = 4,
    border: float = 1.1, id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """The ``count`` vectors with the largest inner product with each query, the query's own ID excepted.

    A query looks at its ``LEAST_LISTS`` nearest lists, and at up to ``lists`` whose
    centroid is at most ``ratio`` times as far as the nearest. Both limits are raised where
    trial queries miss true neighbours, and a query reads on until its lists hold ``count``
    other vectors. A vector is on up to ``replicas`` lists whose centroid is at most
    ``border`` times as far as its nearest. Returns ``query_id``, ``rank`` (from 1, ties to
    the smaller ID), ``vec_id`` and ``score``, the exact inner product. ``usable`` says
    which vectors take part. Rows that share an ID count as one vector, with the best of
    their scores. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = written(usable(vectors, id_column, vector_column), "vectors")
    asked = usable(queries, id_column, vector_column)
    size = rows.agg(F.count("*").alias("n"), F.max("norm").alias("norm")).first()
    result = "query_id long, rank int, vec_id long, score double"
    if not size["n"]:
        return spark.createDataFrame([], result)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(MOST_TRAINING_ROWS).select("vector").toArrow()
    sample = _lifted(_matrix(sample["vector"].combine_chunks()), size["norm"])
    made = min(MOST_LISTS, -(-size["n"] // LIST_SIZE), -(-len(sample) // 8))
    graph = spark.sparkContext.broadcast(CentroidGraph.fit(sample, made))

    def place(choose, as_points, most: int):
        def assign(batches):
            for batch in batches:
                for start in range(0, batch.num_rows, 1024):
                    part = batch.slice(start, 1024)
                    found, distance = graph.value.nearest(as_points(_matrix(part["vector"])), most)
                    row, at = np.nonzero(choose(found, distance))
                    chosen = part.take(pa.array(row))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found[row, at], pa.int32()), pa.array(at == 0), chosen["vec_id"], chosen["vector"]],
                        ["list", "nearest", "vec_id", "vector"],
                    )
        return assign

    def placed(table: DataFrame) -> str:
        return f"list int, nearest boolean, vec_id long, vector {table.schema['vector'].dataType.simpleString()}"

    def bordering(found, distance):
        return (distance <= distance[:, :1] * border ** 2 + 1e-12) | (np.arange(found.shape[1]) == 0)

    largest = size["norm"]
    postings = written(rows.select("vec_id", "vector").mapInArrow(
        place(bordering, lambda points: _lifted(points, largest), replicas), placed(rows)
    ), "postings")
    # One row per list, of which there are at most MOST_LISTS.
    sizes = postings.groupBy("list").agg(
        F.count("*").alias("n"), F.count_distinct(F.when(F.col("nearest"), F.col("vec_id"))).alias("own")
    ).collect()
    own = np.zeros(len(graph.value.centroids), np.int64)
    own[[r["list"] for r in sizes]] = [r["own"] for r in sizes]
    trial = asked.select("vec_id", "vector").dropDuplicates(["vec_id"]).orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRIAL_QUERIES).toArrow()
    if trial.num_rows:
        needed, far = _reach(graph.value, trial, _true_neighbours(postings, trial, count, replicas))
        lists, ratio = max(lists, needed), max(ratio, far)
    # Even this many of the smallest lists hold more than ``count`` vectors.
    enough = int(np.searchsorted(np.cumsum(np.sort(own)), count, "right")) + 1

    def promising(found, distance):
        at = np.arange(found.shape[1])
        before = np.cumsum(own[found], 1) - own[found]
        return (at < lists) & (distance <= distance[:, :1] * ratio ** 2 + 1e-12) | (at < LEAST_LISTS) | (before <= count)

    parts = F.broadcast(spark.createDataFrame([(r["list"], -(-r["n"] // PART_SIZE)) for r in sizes], "list int, parts long"))
    postings = postings.join(parts, "list").select("list", "vec_id", "vector", F.pmod(F.xxhash64("vec_id"), "parts").alias("part"))
    wanted = asked.select("vec_id", "vector").mapInArrow(
        place(promising, _directions, max(lists, enough, LEAST_LISTS)), placed(asked)
    ).join(parts, "list").select("list", "vec_id", "vector", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))

    def compare(asking: pa.Table, listed: pa.Table) -> pa.Table:
        out = []
        if len(asking) and len(listed):
            ids = listed["vec_id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            ids, against = ids[order], _matrix(listed["vector"].combine_chunks())[order]
            for start in range(0, len(asking), 512):
                block = asking.slice(start, 512)
                names = block["vec_id"].to_numpy()
                scores = _matrix(block["vector"].combine_chunks()) @ against.T
                scores[names[:, None] == ids] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :count]
                values = np.take_along_axis(scores, best, 1)
                keep = np.isfinite(values)
                out.append(pa.table({
                    "query_id": np.repeat(names, keep.sum(1)), "vec_id": ids[best][keep], "score": values[keep],
                }))
        return pa.concat_tables(out) if out else pa.table({
            "query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})

    found = wanted.groupBy("list", "part").cogroup(postings.groupBy("list", "part")).applyInArrow(
        compare, "query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn(
        "rank", F.row_number().over(best)
    ).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
