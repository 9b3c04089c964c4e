"""Intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ladenbuch import settings


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder and read back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its own tasks. Each call uses a folder of its own.
    """
    spark = df.sparkSession
    path = "/".join([settings.checkpoint_dir(spark).rstrip("/"), "intermediate", settings.new_run_id(), name])
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
