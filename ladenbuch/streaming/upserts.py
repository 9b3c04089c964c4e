"""Latest-row-per-key state maintained from a stream.

A streaming aggregation keeps, per key, the greatest candidate struct (its
ranking fields first, then the whole row) in Spark's state store, checkpointed
with the stream's progress. Each micro-batch emits the keys it changed
(update mode) and a ``foreachBatch`` sink appends them with the batch id. The
current table is the greatest candidate per key over all appended changes: the
maximum is order-independent and idempotent, so replayed batches and re-sent
rows change nothing, and no lateness limit drops a late correction.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def latest_changes_query(
    stream: DataFrame,
    key: list[str],
    rank: list[Column],
    row_columns: list[str],
    changes_path: str,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the stream that appends changed latest rows per ``key`` to ``changes_path``.

    ``row_columns`` must include the key columns; ``on_batch`` receives each
    micro-batch's changed rows with those columns.
    """
    candidate = F.struct(*[r.alias(f"_r{i}") for i, r in enumerate(rank)], F.struct(*row_columns).alias("row"))
    latest = stream.groupBy(*key).agg(F.max(candidate).alias("_best"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(*key, "_best", F.lit(batch_id).cast("long").alias("_batch"))
        changed.write.mode("append").parquet(changes_path)
        if on_batch is not None:
            on_batch(batch.select("_best.row.*"), batch_id)

    writer = latest.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_rows(spark: SparkSession, changes_path: str, key: list[str]) -> DataFrame:
    """The current latest row per key from the appended changes."""
    changes = spark.read.parquet(changes_path)
    best = changes.groupBy(*key).agg(F.max("_best").alias("_best"))
    return best.select("_best.row.*")
