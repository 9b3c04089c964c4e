"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladenbuch.sources.intermediate import written


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for all nodes of ``links`` (``a``, ``b``).

    Every round first ties each node's larger neighbours, then its smaller ones, to the
    smallest node around, until every tie leads straight to a component's smallest node.
    The number of rounds grows with the logarithm of the number of nodes.
    """
    ties = written(_ties(links.select("a", "b")), "ties")
    before = None
    while True:
        both = ties.unionByName(ties.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        ties = _ties(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = ties.groupBy("a").agg(F.min("b").alias("least"))
        joined = ties.join(least, "a")
        ties = written(_ties(
            joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(joined.select("a", F.col("least").alias("b")))
        ), "ties")
        state = ties.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return ties.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                ties.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state


def _ties(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
