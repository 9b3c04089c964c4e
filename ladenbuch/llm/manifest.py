"""A Merkle manifest of a dataset: one root digest, and for every row the proof that ties it to the root.

Rows are the leaves, in order of their ID within their source. Runs of ``fanout`` nodes
become one node until a single one, the source's subroot, is left; the subroots, in order
of their sources, become the root likewise.

Leaves lie in blocks of ``fanout ** BLOCK_LEVELS``, each hashed up to one node where it
lies. From there on the blocks work as in a butterfly network. In every round, aligned
groups of ``fanout`` subtrees swap their nodes: each block gets those of the other
subtrees from one partner in each, and hashes the next ancestor itself. All blocks of a
subtree so hash the same ancestor, but after the last round each one holds the root and
all its upper proof, and nothing has to be handed down again. What a block sends and
receives in a round is a few digests, whatever the size of a source.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ladenbuch.operators.keys import dense_index
from ladenbuch.sources.intermediate import written

BLOCK_LEVELS = 8
PROOF = "array<struct<left:string,right:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 (lowercase hex) of a row's values: ``-`` for null, else byte count, ``:`` and the value's text."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to; a changed row leads elsewhere."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof, one after another, from the leaf's siblings up."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), "")


def _hashed(nodes: list[str], fanout: int) -> list[str]:
    """The next level: one digest for each run of ``fanout`` nodes."""
    return [sha256("".join(nodes[at:at + fanout]).encode()).hexdigest() for at in range(0, len(nodes), fanout)]


def _levels(leaves: list[str], fanout: int, least: int) -> list[list[str]]:
    """The levels of a block's tree up to a single node, ``least`` of them hashed at any rate."""
    levels = [leaves]
    while len(levels[-1]) > 1 or len(levels) <= least:
        levels.append(_hashed(levels[-1], fanout))
    return levels


def _in_order(table: pa.Table) -> pa.Table:
    return table.take(pa.array(np.argsort(table["_at"].to_numpy())))


def _swapped(blocks: DataFrame, node: Column, members: Column, active: Column) -> DataFrame:
    """One round: every block gets the nodes of its group's other subtrees and hashes their common parent.

    ``node`` numbers a block's own subtree, ``members`` lists the group's subtrees with
    their ``first`` block and number of blocks (``size``). The partner in a smaller
    subtree serves several blocks of a larger one. Blocks that are not ``active`` stay
    as they are.
    """
    teams = blocks.select("*", node.alias("_node"), members.alias("_members"), active.alias("_active"))
    teams = teams.withColumn("_own", F.filter("_members", lambda m: m["node"] == F.col("_node"))[0])
    sent = teams.withColumn("_to", F.explode("_members")).drop("_members")
    place, last = F.col("block") - F.col("_own.first"), F.col("_to.size") - 1
    places = F.when(place <= last, F.sequence(place, last, F.col("_own.size")))
    sent = sent.withColumn("_place", F.explode(places)).withColumn("_target", F.col("_to.first") + F.col("_place")).drop("_to", "_own", "_place")
    kept = F.when(F.col("_target") == F.col("block"), F.struct([c for c in sent.columns if c not in ("_target", "block")]))
    got = sent.groupBy("_target").agg(
        F.max(kept).alias("kept"), F.sort_array(F.collect_list(F.struct("_node", "digest"))).alias("run")
    ).select(F.col("_target").alias("block"), "run", "kept.*")

    def beside(is_beside) -> Column:
        return F.array_join(F.transform(F.filter("run", is_beside), lambda x: x["digest"]), "")

    level = F.struct(
        beside(lambda x: x["_node"] < F.col("_node")).alias("left"), beside(lambda x: x["_node"] > F.col("_node")).alias("right")
    )
    parent = F.sha2(F.array_join("run.digest", ""), 256)
    return got.withColumn("proof", F.when(F.col("_active"), F.concat("proof", F.array(level))).otherwise(F.col("proof"))).withColumn(
        "digest", F.when(F.col("_active"), parent).otherwise(F.col("digest"))
    ).select(blocks.columns)


def _proved(nodes: DataFrame, fanout: int) -> DataFrame:
    """Blocks (``_tree``, ``_chunk``, ``digest``) with ``subroot``, ``root`` and the ``proof`` above the block."""
    blocks = dense_index(nodes, [F.col("_tree"), F.col("_chunk")], "block", start=0)
    trees = written(blocks.groupBy("_tree").agg(F.min("block").alias("first"), F.count("*").alias("blocks")), "manifest-trees")
    count, most = trees.agg(F.count("*"), F.max("blocks")).first()
    state = blocks.join(trees, "_tree").select(
        "block", "_tree", "_chunk", "first", "blocks", "digest", F.array().cast(PROOF).alias("proof"), F.lit("").alias("subroot")
    )
    width = 1
    while width < (most or 0):
        node = F.floor(F.col("_chunk") / width)
        team = [(F.floor(node / fanout) * fanout + n).cast("long") for n in range(fanout)]
        members = F.filter(F.array(*[F.struct(
            n.alias("node"), (F.col("first") + n * width).alias("first"),
            F.least(F.lit(width), F.col("blocks") - n * width).cast("long").alias("size"),
        ) for n in team]), lambda m: m["size"] > 0)
        state = _swapped(state, node, members, F.col("blocks") > width)
        width *= fanout
    state = state.withColumn("subroot", F.col("digest"))
    width = 1
    while width < count:
        node = F.floor(F.col("_tree") / width)
        subtrees = trees.groupBy(node.alias("node")).agg(F.min("first").alias("first"), F.sum("blocks").alias("size"))
        teams = subtrees.groupBy(F.floor(F.col("node") / fanout).alias("_team")).agg(
            F.collect_list(F.struct("node", "first", "size")).alias("_team_members")
        )
        joined = state.withColumn("_team", F.floor(node / fanout)).join(teams, "_team")
        state = _swapped(joined, node, F.col("_team_members"), F.lit(True)).select(state.columns)
        width *= fanout
    return state.select("_tree", "_chunk", "subroot", F.col("digest").alias("root"), "proof")


def manifest(
    rows: DataFrame, digest: Column, source: str = "source", order: str = "doc_id", carried: dict[str, Column] | None = None,
    fanout: int = 3, block_levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """Digest, proof and root of every row.

    ``digest`` is a row's own digest (see ``row_digest``). Returns ``order``'s column, the
    ``carried`` columns, ``leaf``, ``subroot``, ``root`` and ``proof``: for each level the
    digests to the left and right of the row's ancestor, for ``folded``.

    Sources sort bytewise, and a missing source comes first and is a source like others. Rows with
    equal or missing ``order`` values are leaves of their own, missing ones first, equal ones
    by digest. A source with one row has that row's digest as its subroot; a
    single subroot is the root. An empty table has no rows and no root. Other columns
    count only where ``digest`` covers them.
    """
    carried = carried or {}
    size = fanout ** block_levels
    leaves = rows.select(
        F.col(source).alias("_source"), F.col(order).alias("_order"), digest.alias("leaf"),
        *[column.alias(f"_carried_{name}") for name, column in carried.items()],
        F.monotonically_increasing_id().alias("_row"),  # spreads equal rows over range partitions
    )
    numbered = dense_index(
        leaves, [F.col("_source").asc_nulls_first(), F.col("_order").asc_nulls_first(), F.col("leaf"), F.col("_row")], "_at", start=0
    ).drop("_row")
    sources = numbered.groupBy("_source").agg(F.min("_at").alias("_begin"), F.count("*").alias("_leaves"))
    trees = written(dense_index(sources, [F.col("_begin")], "_tree", start=0), "manifest-sources")
    placed = numbered.join(trees.withColumnRenamed("_source", "_name"), F.col("_source").eqNullSafe(F.col("_name")))
    placed = placed.drop("_source", "_name").withColumn("_at", F.col("_at") - F.col("_begin")).withColumn(
        "_chunk", F.floor(F.col("_at") / size)
    ).drop("_begin")

    def levels(table: pa.Table) -> list[list[str]]:
        return _levels(table["leaf"].to_pylist(), fanout, block_levels if table["_leaves"][0].as_py() > size else 0)

    def top(table: pa.Table) -> pa.Table:
        table = _in_order(table)
        return table.select(["_tree", "_chunk"]).slice(0, 1).append_column("digest", pa.array(levels(table)[-1]))

    def prove(table: pa.Table, upper: pa.Table) -> pa.Table:
        table = _in_order(table)
        left, right, chosen = [], [], []
        at = np.arange(len(table))
        for nodes in levels(table)[:-1]:
            chosen.append(at + len(left))
            left += ["".join(nodes[n - n % fanout:n]) for n in range(len(nodes))]
            right += ["".join(nodes[n + 1:n - n % fanout + fanout]) for n in range(len(nodes))]
            at = at // fanout
        for level in upper["proof"][0].as_py():
            chosen.append(np.full(len(table), len(left)))
            left.append(level["left"])
            right.append(level["right"])
        index = pa.array(np.column_stack(chosen).ravel() if chosen else [], pa.int64())
        steps = pa.StructArray.from_arrays(
            [pa.array(column, pa.string()).take(index) for column in (left, right)], ["left", "right"]
        )
        offsets = pa.array(np.arange(len(table) + 1) * len(chosen), pa.int32())
        for name in ("subroot", "root"):
            table = table.append_column(name, pa.array([upper[name][0].as_py()] * len(table), pa.string()))
        return table.append_column("proof", pa.ListArray.from_arrays(offsets, steps)).select(names)

    names = ["_order", *[f"_carried_{name}" for name in carried], "leaf", "subroot", "root", "proof"]
    nodes = placed.select("_tree", "_chunk", "_at", "_leaves", "leaf").groupBy("_tree", "_chunk").applyInArrow(
        top, "_tree long, _chunk long, digest string"
    )
    text = T.StringType()
    schema = T.StructType([placed.schema[name] for name in names[:-3]]).add("subroot", text).add("root", text).add(
        "proof", T.ArrayType(T.StructType().add("left", text).add("right", text))
    )
    proved = placed.groupBy("_tree", "_chunk").cogroup(_proved(nodes, fanout).groupBy("_tree", "_chunk")).applyInArrow(prove, schema)
    return proved.select(
        F.col("_order").alias(order), *[F.col(f"_carried_{name}").alias(name) for name in carried], *names[-4:]
    )
