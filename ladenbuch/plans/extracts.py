"""Loading the nightly extracts from delimited files into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ladenbuch.sources import TableStore, read_sources
from ladenbuch.sources.schemas import SOURCE_SCHEMAS

# Longer texts are compared by their digest, which keeps free text out of the shuffle.
LONGEST_COMPARED_TEXT = 64


def _comparable(field: T.StructField):
    value = F.col(field.name)
    if isinstance(field.dataType, T.TimestampType):
        value = F.unix_micros(value)
    text = value.cast("string")
    return F.when(F.length(text) > LONGEST_COMPARED_TEXT, F.concat(F.lit("\u0000"), F.sha2(text, 256))).otherwise(text)


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, missing values and distinct values of every column of every table; an empty table has zeros."""
    counted, columns = None, []
    for name, df in tables.items():
        columns += [(name, field.name) for field in df.schema.fields]
        values = [F.struct(F.lit(field.name).alias("column_name"), _comparable(field).alias("_value")) for field in df.schema.fields]
        part = df.select(F.lit(name).alias("source"), F.explode(F.array(*values)).alias("_c")).groupBy(
            "source", "_c.column_name", "_c._value"
        ).agg(F.count(F.lit(1)).alias("_rows"))
        counted = part if counted is None else counted.unionByName(part)
    sums = counted.groupBy("source", "column_name").agg(
        F.sum("_rows").alias("row_count"),
        F.sum(F.when(F.col("_value").isNull(), F.col("_rows")).otherwise(0)).alias("missing_count"),
        F.count("_value").alias("distinct_count"),
    )
    named = counted.sparkSession.createDataFrame(columns, "source string, column_name string")
    return named.join(sums, ["source", "column_name"], "left").fillna(0)


def load_extracts(spark: SparkSession, folder: str, database: str = "ladenbuch_extracts") -> DataFrame:
    """Loads the nine delimited sources of ``folder`` into typed catalog tables and profiles their columns."""
    store = TableStore(spark, database=database)
    written = store.write_many(read_sources(spark, folder))
    return column_profile({name: written[name] for name in SOURCE_SCHEMAS})
