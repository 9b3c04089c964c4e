"""Exact order statistics that scale with the data.

Spark's exact ``percentile`` keeps one counter per distinct value in a single
aggregation buffer: right for a low-cardinality column such as processing days,
but not for a measure with a value per customer. For those, the values are
numbered in order across range partitions, and only the two values around the
wanted rank leave the cluster.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladenbuch.operators.keys import dense_index


def quantile_value(df: DataFrame, column: str, q: float) -> float | None:
    """The linearly interpolated ``q`` quantile of the non-NULL values of ``column``.

    With n sorted values v[0..n-1] and h = q(n-1), the result is
    v[floor h] + (h - floor h)(v[floor h + 1] - v[floor h]); None when n is 0.
    """
    values = df.select(F.col(column).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    numbered = dense_index(values, [F.col("_v").asc()], "_i", start=0)
    n = numbered.count()
    if n == 0:
        return None
    h = q * (n - 1)
    low = math.floor(h)
    high = min(low + 1, n - 1)
    found = {row["_i"]: row["_v"] for row in numbered.where(F.col("_i").isin(low, high)).collect()}
    return found[low] + (h - low) * (found[high] - found[low])


def quantile_per_group(df: DataFrame, group: str, column: str, q: float, name: str) -> DataFrame:
    """The linearly interpolated ``q`` quantile of ``column`` per ``group``, NULLs ignored.

    All values are numbered in order of group and value across range partitions,
    so a group of any size is spread over tasks; each group then needs the values
    at two positions. Groups without values are left out.
    """
    values = df.select(group, F.col(column).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    numbered = dense_index(values, [F.col(group).asc(), F.col("_v").asc()], "_i", start=0)
    rank = F.lit(q) * (F.col("_n") - 1)
    wanted = numbered.groupBy(group).agg(F.min("_i").alias("_first"), F.count(F.lit(1)).alias("_n")).select(
        (F.col("_first") + F.floor(rank)).alias("_low"), (rank - F.floor(rank)).alias("_part")
    )
    shares = wanted.select(F.explode(F.array(
        F.struct(F.col("_low").alias("_i"), (F.lit(1.0) - F.col("_part")).alias("_share")),
        F.struct((F.col("_low") + F.lit(1)).alias("_i"), F.col("_part").alias("_share")),
    )).alias("_s")).select("_s.*").where("_share > 0")
    return numbered.join(shares, "_i").groupBy(group).agg(F.sum(F.col("_v") * F.col("_share")).alias(name))
