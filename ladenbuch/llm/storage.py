"""How far a session spreads its work."""

from __future__ import annotations

from pyspark.sql import SparkSession


def parallelism(spark: SparkSession) -> int:
    """Number of shuffle partitions the session is set to."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
