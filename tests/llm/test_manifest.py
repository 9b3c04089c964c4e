"""Merkle manifests against a plain tree built on the driver."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ladenbuch.llm.manifest import folded, manifest, row_digest, siblings

SCHEMA = "doc_id long, source string, text string, leaf string, block string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def packed(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def up(nodes, fanout):
    """Each node's siblings level by level, and the last node."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, n in enumerate(at):
            start = n - n % fanout
            paths[leaf].append(("".join(nodes[start:n]), "".join(nodes[n + 1:start + fanout])))
            at[leaf] = n // fanout
        nodes = [digest("".join(nodes[n:n + fanout])) for n in range(0, len(nodes), fanout)]
    return paths, nodes[0]


def plain(rows, fanout):
    """Rows with their subroot, root and path."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        leaves = sorted((r[0] is not None, r[0] or 0, packed(*r[:3])) for r in rows if r[1] == source)
        trees.append((leaves, *up([leaf for *_, leaf in leaves], fanout)))
    above, root = up([subroot for *_, subroot in trees], fanout)
    return sorted(
        (str(doc_id if known else None), leaf, subroot, root, path + upper)
        for (leaves, paths, subroot), upper in zip(trees, above) for (known, doc_id, leaf), path in zip(leaves, paths)
    )


@pytest.mark.parametrize("fanout, levels, hot", [(3, 2, 400), (3, 1, 40), (2, 1, 23), (3, 8, 50)])
def test_proofs_are_those_of_a_plain_tree(spark, fanout, levels, hot):
    rows = [(n * 7 % 1000, "hot", f"text {n}\n", None, "x") for n in range(hot)]
    rows += [(n, f"s{n % 11}", "ä\n" * n, None, None) for n in range(30)]
    rows += [(5, None, None, None, None), (5, "", "same", None, None), (5, "", "same", None, None), (None, "é", None, None, None)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    columns = [F.col(c) for c in ("doc_id", "source", "text")]
    found = manifest(table, row_digest(*columns), carried={"text": F.col("text")}, fanout=fanout, block_levels=levels)
    assert found.columns == ["doc_id", "text", "leaf", "subroot", "root", "proof"]
    found = found.withColumn("folded", folded(F.col("leaf"), F.col("proof"))).withColumn("others", siblings(F.col("proof")))
    rows_found = found.collect()
    assert all(r["folded"] == r["root"] for r in rows_found)
    assert all(r["others"] == "".join(a + b for a, b in r["proof"]) for r in rows_found)
    assert sorted((str(r["doc_id"]), r["leaf"], r["subroot"], r["root"], [tuple(p) for p in r["proof"]]) for r in rows_found) == plain(
        rows, fanout
    )
    changed = found.where("folded <> root OR root <> 'x'").select(folded(F.sha2("leaf", 256), F.col("proof")).alias("to"), "root")
    assert changed.where("to = root").isEmpty()


def test_single_row_and_empty_table(spark):
    table = spark.createDataFrame([(1, "a", "b", None, None)], SCHEMA)
    row = manifest(table, row_digest(F.col("text"))).first()
    assert row["root"] == row["subroot"] == row["leaf"] == packed("b") and row["proof"] == []
    assert manifest(table.where("doc_id > 1"), row_digest(F.col("text"))).collect() == []
