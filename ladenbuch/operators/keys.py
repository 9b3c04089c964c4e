"""Dense surrogate keys and first-seen members, at any scale.

Numbering rows 1..N in a total order with one global window would put the whole
table on one task. Instead the rows are range-partitioned on the order (Spark
samples the keys, so partitions stay balanced even when one value is hot),
sorted within each partition and checkpointed, which fixes partitions and row
positions even if an executor is lost. Each row's key is then its position in
its partition plus the number of rows in all earlier partitions; that offset
table has one row per partition, so broadcasting it is bounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladenbuch import settings

_POSITION_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def dense_index(
    df: DataFrame, order: list[Column], name: str, start: int = 1, partitions: int | None = None
) -> DataFrame:
    """Adds the long ``name`` numbering the rows ``start``.. in ``order``, which must be total."""
    spark = df.sparkSession
    settings.checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    # Range partitioning samples its input in one job and shuffles it in the
    # next; keeping the input for both avoids computing it twice.
    source = df.persist()
    try:
        ranged = source.repartitionByRange(max(1, n), *order).sortWithinPartitions(*order)
        fixed = ranged.checkpoint(eager=True)
    finally:
        source.unpersist()
    placed = fixed.withColumn("_pos", F.monotonically_increasing_id()).withColumn(
        "_part", F.shiftright(F.col("_pos"), _POSITION_BITS)
    )
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    in_part = F.col("_pos") - F.shiftleft(F.col("_part"), _POSITION_BITS)
    return (
        placed.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + in_part + F.lit(start)).cast("long"))
        .drop("_pos", "_part", "_offset")
    )


SILVER_ORDER_FIELDS = ["Date", "Ingested_At", "_tid_missing", "Transaction_ID"]


def silver_order_struct(prefix: str = "") -> Column:
    """Silver order as one comparable value: Date, Ingested_At, Transaction_ID NULL last."""
    return F.struct(
        F.col(f"{prefix}Date").alias("Date"),
        F.col(f"{prefix}Ingested_At").alias("Ingested_At"),
        F.col(f"{prefix}Transaction_ID").isNull().alias("_tid_missing"),
        F.col(f"{prefix}Transaction_ID").alias("Transaction_ID"),
    )


def first_seen(silver: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """One row per distinct ``key`` (NULL is a member): the attributes of its first silver row.

    Attributes stay as they are on that row, NULL included. The result keeps the
    first row's silver order in ``_first_*`` columns for numbering.
    """
    first = F.min(
        F.struct(
            *[F.col(c) for c in ["Date", "Ingested_At"]],
            F.col("Transaction_ID").isNull().alias("_tid_missing"),
            F.col("Transaction_ID"),
            *[F.col(a).alias(f"_attr_{i}") for i, a in enumerate(attrs)],
        )
    ).alias("_first")
    grouped = silver.groupBy(key).agg(first)
    return grouped.select(
        key,
        *[F.col(f"_first._attr_{i}").alias(a) for i, a in enumerate(attrs)],
        *[F.col(f"_first.{f}").alias(f"_first_{f}") for f in SILVER_ORDER_FIELDS],
    )


def number_members(members: DataFrame, key_name: str, start: int = 1) -> DataFrame:
    """Numbers first-seen members ``start``.. in the silver order of their first rows."""
    order = [F.col(f"_first_{f}").asc() for f in SILVER_ORDER_FIELDS]
    keyed = dense_index(members, order, key_name, start=start).withColumn(key_name, F.col(key_name).cast("int"))
    return keyed.drop(*[f"_first_{f}" for f in SILVER_ORDER_FIELDS])
