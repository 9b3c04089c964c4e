"""From raw documents to packed training sequences.

Each stage takes (session, documents, folder of tables) and works on all documents that
the stages before it left. All but the last return the documents' own columns. Rows are
told apart by a number of their own, so missing and repeated document IDs do no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladenbuch.llm import queries
from ladenbuch.llm.benchmarks import benchmark_overlap
from ladenbuch.llm.identity import ROW, numbered
from ladenbuch.llm.near_duplicates import near_duplicates
from ladenbuch.llm.repeated_bytes import remove_repeated_bytes, whole_characters
from ladenbuch.sources.intermediate import written


def _without(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Numbered rows whose number is not a ``doc_id`` of ``found``."""
    return rows.join(found.select(F.col("doc_id").alias(ROW)), ROW, "left_anti")


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier chain takes for toxic."""
    rows, _ = numbered(docs)
    scores = queries.score_toxicity(rows, queries.table(spark, sf_dir, "labels"), id_column=ROW)
    return _without(rows, scores.where("toxic")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles.

    Of rows without words that share an ID, one is kept too.
    """
    rows, _ = numbered(docs)
    groups = near_duplicates(rows, width=5, percent=80, id_column=ROW)
    wordless = groups.where("n_shingles = 0").select(F.col("doc_id").alias(ROW)).join(rows.select(ROW, "doc_id"), ROW)
    first = wordless.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min(ROW).alias("first"))
    repeats = wordless.join(first, "doc_id").where(F.col(ROW) > F.col("first")).select(F.col(ROW).alias("doc_id"))
    return _without(rows, groups.where("NOT kept").select("doc_id").unionByName(repeats)).select(docs.columns)


def without_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut text that an earlier document has already; ``n_chars`` follows the new length."""
    rows, _ = numbered(docs)
    kept = whole_characters(remove_repeated_bytes(rows, length=50, id_column=ROW)).withColumnRenamed("doc_id", ROW)
    cut = rows.drop("text", "n_chars").join(kept, ROW)
    return cut.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes).get("n_chars", "long"))).select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold most of a benchmark item."""
    rows, _ = numbered(docs)
    leaks = benchmark_overlap(rows, queries.table(spark, sf_dir, "benchmark"), id_column=ROW).select("doc_id").distinct()
    return _without(rows, leaks).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all document pieces in training sequences."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_text", without_repeated_text),
    ("benchmark_items", without_benchmark_items),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; every stage's result is written before the next one reads it."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
