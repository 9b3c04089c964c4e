"""Readers of the raw sources.

A source is read by column name with its declared schema, whatever the order of
its columns. Columnar sources (Parquet) keep their types; delimited text with a
header is read as text, missing-value tokens become NULL, and values are cast to
the declared types. A source lacking a declared column fails the read.
"""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ladenbuch.sources.schemas import PURCHASING_SCHEMAS, SOURCE_SCHEMAS

# Field values of delimited text that mean "missing", as common tools write them.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL",
    "NaN", "None", "n/a", "nan", "null",
]
# Delimited sources whose fields may hold line breaks (free text). Spark cannot split their
# files, so large ones should come as several files; all others are split.
SOURCES_WITH_LINE_BREAKS = {"sales_master"}

READABLE = SOURCE_SCHEMAS | PURCHASING_SCHEMAS


class MissingColumnError(ValueError):
    """A source lacks a column its declared schema requires."""


def _conform(df: DataFrame, name: str, from_text: bool) -> DataFrame:
    schema = READABLE[name]
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{name} lacks declared columns {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if from_text:
            c = F.when(~c.isin(MISSING_TOKENS), c)
            if f.dataType.simpleString() != "string":
                c = c.try_cast(f.dataType)
        elif df.schema[f.name].dataType != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(cols)


def _status(spark: SparkSession, path: str):
    """The file system's entry for a path, or None."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = found.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.getFileStatus(found) if files.exists(found) else None


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, as large tables written by Spark are."""
    status = _status(spark, path)
    return status is not None and status.isDirectory()


def source_state(spark: SparkSession, data_dir: str, name: str) -> str:
    """A text that changes when files of a source are added, removed or replaced."""
    base = data_dir.rstrip("/")
    entries = [_status(spark, f"{base}/{name}.{kind}") for kind in ("parquet", "csv")]
    stamps = [f"{entry.getModificationTime()}-{entry.getLen()}" for entry in entries if entry is not None]
    return sha256("\n".join([*stamps, *sorted(read_source(spark, data_dir, name).inputFiles())]).encode()).hexdigest()


def file_state(spark: SparkSession, data_dir: str, name: str) -> str:
    """Like ``source_state``, but also tells when a file within a source's folder is overwritten in place.

    Spark lists path, time and length of the files; their contents are not read.
    """
    base = data_dir.rstrip("/")
    present = [path for path in (f"{base}/{name}.{kind}" for kind in ("parquet", "csv")) if _status(spark, path) is not None]
    if not present:
        return source_state(spark, data_dir, name)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(present)
    found = files.agg(
        F.count("*"), F.sum("length"), F.bit_xor(F.xxhash64("path", "modificationTime", "length"))
    ).first()
    return "-".join(str(value) for value in found)


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads source ``name`` from ``data_dir``: ``name.parquet`` or, failing that, ``name.csv``."""
    if name not in READABLE:
        raise KeyError(f"unknown source {name}")
    base = data_dir.rstrip("/")
    try:
        df = spark.read.parquet(f"{base}/{name}.parquet")
        return _conform(df, name, from_text=False)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
    text = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("mode", "FAILFAST")
        .option("multiLine", name in SOURCES_WITH_LINE_BREAKS)
        .option("escape", '"')
        .csv(os.path.join(base, f"{name}.csv"))
    )
    return _conform(text, name, from_text=True)


def read_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All nine sources by name; their files are listed and checked concurrently."""
    from ladenbuch.sources.sinks import run_concurrently

    tasks = {name: (lambda n=name: read_source(spark, data_dir, n)) for name in SOURCE_SCHEMAS}
    return run_concurrently(tasks, parallelism=8)
