"""Reading sources by name from Parquet and from delimited text, and the delimited export."""

import os

import pytest

from ladenbuch import jobs
from ladenbuch.sources import readers
from ladenbuch.sources.readers import MissingColumnError

from .conftest import data_dir


def test_delimited_text_reads_missing_tokens_as_null(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "raw")
    os.makedirs(folder)
    # Made-up exchange rates; columns deliberately out of declared order.
    with open(os.path.join(folder, "exchange_rates.csv"), "w") as fh:
        fh.write("Currency,Rate_To_EUR,Rate_Date\nUSD,0.91,2024-03-01\nGBP,NA,2024-03-01\nN/A,#N/A,2024-03-02\n")
    rows = readers.read_source(spark, folder, "exchange_rates").orderBy("Rate_Date", "Currency").collect()
    assert [tuple(r) for r in rows][0][1:] == ("GBP", None)
    assert rows[2]["Currency"] is None and rows[2]["Rate_To_EUR"] is None
    assert rows[1]["Rate_To_EUR"] == 0.91


def test_missing_declared_column_fails(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "raw")
    os.makedirs(folder)
    with open(os.path.join(folder, "exchange_rates.csv"), "w") as fh:
        fh.write("Currency,Rate_Date\nUSD,2024-03-01\n")
    with pytest.raises(MissingColumnError):
        readers.read_source(spark, folder, "exchange_rates")


def test_profile_and_export_round_trip(spark):
    folder = data_dir("sf0.001")
    profile = {r["source"]: (r["row_count"], r["column_count"]) for r in jobs.source_extract_profile(spark, folder).collect()}
    assert len(profile) == 9 and profile["store_metadata"][1] == 9
    exported = {r["table_name"]: r["row_count"] for r in jobs.export_gold_layer(spark, folder).collect()}
    g = jobs.gold_layer(spark, folder)
    assert exported["fact_sales"] == g.fact.count() and len(exported) == 11


def test_refresh_rerun_repoints_catalog_tables(spark):
    folder = data_dir("sf0.001")
    first = {r["table_name"]: r["row_count"] for r in jobs.gold_refresh(spark, folder).collect()}
    location_before = spark.sql("DESCRIBE TABLE EXTENDED ladenbuch_gold.fact_sales").where(
        "col_name = 'Location'").first()["data_type"]
    second = {r["table_name"]: r["row_count"] for r in jobs.gold_refresh(spark, folder).collect()}
    location_after = spark.sql("DESCRIBE TABLE EXTENDED ladenbuch_gold.fact_sales").where(
        "col_name = 'Location'").first()["data_type"]
    assert first == second and len(first) == 11
    assert location_before != location_after
    assert spark.table("ladenbuch_gold.fact_sales").count() == second["fact_sales"]
    assert spark.table("ladenbuch_gold.analytics_marketing").count() == second["analytics_marketing"]


def test_export_reads_back_as_the_same_text(spark):
    folder = data_dir("sf0.001")
    jobs.export_gold_layer(spark, folder).collect()
    exported = spark.table("ladenbuch_export.dim_stores")
    source = jobs.dim_stores(spark, folder)
    as_text = source.select([source[c].cast("string").alias(c) for c in source.columns])
    assert exported.columns == source.columns
    assert exported.exceptAll(as_text).count() == 0 and as_text.exceptAll(exported).count() == 0


def test_tables_are_written_in_the_denser_codec(spark, scratch_dir):
    from ladenbuch.sources import TableStore

    store = TableStore(spark, scratch_dir)
    assert store.write("numbers", spark.range(3)).count() == 3
    files = [f for f in os.listdir(store.path("numbers")) if f.endswith(".parquet")]
    assert files and all(f.endswith(".zstd.parquet") for f in files)
