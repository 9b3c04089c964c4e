"""Writing published tables.

Tables are written to a fresh version folder per run and then published under
their name: a rerun replaces what the name resolves to without deleting the
earlier files, so readers never see a half-written table and a failed run
leaves the last good version in place.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladenbuch import settings


class TableStore:
    """Named Parquet tables under a root folder, one version folder per run."""

    def __init__(self, spark: SparkSession, root: str | None = None, database: str | None = None):
        self.spark = spark
        self.root = (root or settings.table_root(spark)).rstrip("/")
        self.database = database
        self.run_id = settings.new_run_id()
        self._latest: dict[str, str] = {}
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    def path(self, name: str) -> str:
        """Folder of the latest version of ``name`` written through this store."""
        return self._latest[name]

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Writes ``df`` as a new version of table ``name`` and returns it read back."""
        path = f"{self.root}/{name}/run={self.run_id}-{uuid.uuid4().hex[:8]}"
        self._latest[name] = path
        writer = df.write.mode("errorifexists").format("parquet").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        if self.database:
            qualified = f"`{self.database}`.`{name}`"
            self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")
            self.spark.catalog.createTable(f"{self.database}.{name}", path=path, source="parquet", schema=df.schema)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_many(self, tables: dict[str, DataFrame], parallelism: int = 4) -> dict[str, DataFrame]:
        """Writes independent tables as concurrent Spark jobs; returns them read back."""
        return run_concurrently({name: (lambda n=name, d=df: self.write(n, d)) for name, df in tables.items()},
                                parallelism)


def run_concurrently(tasks: dict, parallelism: int = 4) -> dict:
    """Runs independent Spark actions from a few threads so their jobs overlap.

    Each task is a no-argument callable; results come back by name.
    """
    if parallelism <= 1 or len(tasks) <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(parallelism, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def export_delimited(
    tables: dict[str, DataFrame], output_dir: str, run_id: str | None = None
) -> dict[str, str]:
    """Writes each table as comma-delimited text with a header, one folder per table.

    NULL becomes an empty field, and text keeps its padding, quotes and line
    breaks, a quote being written twice. Each export goes to a fresh ``export=<run>``
    folder, so the newest folder is the current export. Returns the folders.
    """
    run = run_id or settings.new_run_id()
    folders = {name: os.path.join(output_dir.rstrip("/"), f"export={run}", name) for name in tables}

    def write(name: str) -> str:
        df = tables[name]
        text_cols = [F.col(f.name).cast("string").alias(f.name) for f in df.schema.fields]
        (
            df.select(text_cols)
            .write.mode("errorifexists")
            .option("header", True)
            .option("nullValue", "")
            .option("emptyValue", '""')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(folders[name])
        )
        return folders[name]

    return run_concurrently({name: (lambda n=name: write(n)) for name in tables})
