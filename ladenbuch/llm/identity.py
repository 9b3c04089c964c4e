"""Numbers that tell rows apart where their document IDs do not."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladenbuch.sources.intermediate import written

ROW = "_row"


def numbered(documents: DataFrame, id_column: str = "doc_id", unique: bool = True) -> tuple[DataFrame, int]:
    """``documents`` with a number ``_row`` that is never null, and the largest ID.

    It is the row's ID where there is one; rows without an ID get numbers of their own
    above the largest ID. With ``unique``, so do all but one of the rows that share an ID.
    Only rows without an ID of their own are written out, which fixes their numbers.
    """
    own = F.col(id_column).cast("long")
    ids = documents.select(own.alias("id"))
    top, missing = ids.agg(F.coalesce(F.max("id"), F.lit(-1)), F.count_if(F.col("id").isNull())).first()
    shared = ids.where("id IS NOT NULL").groupBy("id").count().where("count > 1").select(F.col("id").alias(ROW))
    if unique:
        shared = written(shared, "shared-ids")
        unique = not shared.isEmpty()
    rows = documents.withColumn(ROW, own)
    if not missing and not unique:
        return rows, top
    plain, others = rows.where(F.col(ROW).isNotNull()), rows.where(F.col(ROW).isNull())
    if unique:
        plain, others = plain.join(shared, ROW, "left_anti"), others.unionByName(plain.join(shared, ROW, "left_semi"))
    # The task's number is in the upper bits, the row's place in it in the lower 33.
    others = written(others.withColumn(ROW, F.monotonically_increasing_id()), "numbered")
    task = F.shiftright(ROW, 33)
    sizes = others.groupBy(task.alias("_task")).count().orderBy("_task").collect()
    starts = accumulate((r["count"] for r in sizes), initial=top + 1)
    begins = documents.sparkSession.createDataFrame([(r["_task"], n) for r, n in zip(sizes, starts)], "_task long, _begin long")
    others = others.withColumn("_task", task).join(F.broadcast(begins), "_task")  # one row per task
    number = F.col(ROW).bitwiseAND((1 << 33) - 1) + F.col("_begin")
    if unique:
        first = others.where(own.isNotNull()).groupBy(own.alias("_own")).agg(F.min(ROW).alias(ROW))
        others, number = others.join(first, ROW, "left"), F.coalesce("_own", number)
    others = others.withColumn(ROW, number)
    return plain.select(rows.columns).unionByName(others.select(rows.columns)), top


def known_id(column: str, top: int):
    """The ID that a row number stands for, null for a number above the largest ID."""
    return F.when(F.col(column) <= top, F.col(column))
