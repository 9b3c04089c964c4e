"""Jobs called again on the same folder: new input counts, known input counts once."""

import os
import shutil

from pyspark.sql import functions as F

from ladenbuch import jobs
from ladenbuch.functions.parsing import integer_or_null, number_or_null
from ladenbuch.operators import views
from ladenbuch.plans.incremental import DailySilverLog
from ladenbuch.sources import export_delimited, file_state

from .conftest import data_dir


def _split(spark, scratch, name, order):
    """A source of the sample cut in two by ``order``: the older half, then the newer."""
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
    middle = rows.select(F.percentile_approx(F.unix_micros(order), 0.5)).first()[0]
    old, new = f"{scratch}/old", f"{scratch}/new"
    rows.where(F.unix_micros(order) <= middle).coalesce(1).write.parquet(old)
    rows.where(F.unix_micros(order) > middle).coalesce(1).write.parquet(new)
    return rows, old, new


def _add_parts(source, folder):
    os.makedirs(folder, exist_ok=True)
    for part in os.listdir(source):
        if part.endswith(".parquet"):
            shutil.copy(os.path.join(source, part), folder)


def test_half_filled_day_is_completed(spark, scratch_dir):
    raw = jobs.raw_sales(spark, data_dir("sf0.001"))
    middle = raw.select(F.percentile_approx(F.unix_micros("Ingested_At"), 0.5)).first()[0]
    steps, whole = DailySilverLog(spark, f"{scratch_dir}/steps"), DailySilverLog(spark, f"{scratch_dir}/whole")
    steps.apply(raw.where(F.unix_micros("Ingested_At") <= middle))
    steps.apply(raw)
    assert steps.apply(raw) == []
    whole.apply(raw)
    columns = ["Transaction_ID", "Date", "Revenue_EUR"]
    left, right = steps.silver().select(columns), whole.silver().select(columns)
    assert left.count() == right.count() and left.exceptAll(right).isEmpty()


def test_late_sales_file_reaches_the_merged_silver(spark, scratch_dir):
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/sales_master.parquet")
    # Halves of every ingest day: the one delivered last is the older.
    newer = F.hour("Ingested_At") >= 12
    late = F.coalesce(~newer, F.lit(True))
    rows.where(newer).coalesce(1).write.parquet(f"{scratch_dir}/new")
    rows.where(late).coalesce(1).write.parquet(f"{scratch_dir}/old")
    folder = f"{scratch_dir}/raw"
    _add_parts(f"{scratch_dir}/new", f"{folder}/sales_master.parquet")
    before = jobs.incremental_silver_upsert(spark, folder).count()
    _add_parts(f"{scratch_dir}/old", f"{folder}/sales_master.parquet")
    merged = jobs.incremental_silver_upsert(spark, folder)
    columns = ["Transaction_ID", "Date", "Revenue_EUR"]
    left, right = merged.select(columns), jobs.silver_sales(spark, folder).select(columns)
    assert before < left.count() == right.count() and left.exceptAll(right).isEmpty()


def test_a_file_overwritten_in_place_changes_the_state_of_its_source(spark, scratch_dir):
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/sales_master.parquet")
    rows.limit(20).coalesce(1).write.parquet(f"{scratch_dir}/short")
    folder = f"{scratch_dir}/overwritten/sales_master.parquet"
    rows.coalesce(1).write.parquet(folder)
    part = next(name for name in os.listdir(folder) if name.endswith(".parquet"))
    before = file_state(spark, f"{scratch_dir}/overwritten", "sales_master")
    assert file_state(spark, f"{scratch_dir}/overwritten", "sales_master") == before
    other = next(name for name in os.listdir(f"{scratch_dir}/short") if name.endswith(".parquet"))
    with open(f"{scratch_dir}/short/{other}", "rb") as new, open(f"{folder}/{part}", "wb") as old:
        old.write(new.read())
    assert file_state(spark, f"{scratch_dir}/overwritten", "sales_master") != before


def test_new_source_files_change_the_gold_layer(spark, scratch_dir):
    rows, old, new = _split(spark, scratch_dir, "sales_master", "Ingested_At")
    folder = f"{scratch_dir}/raw"
    _add_parts(old, f"{folder}/sales_master.parquet")
    before = jobs.silver_sales(spark, folder).count()
    _add_parts(new, f"{folder}/sales_master.parquet")
    assert jobs.silver_sales(spark, folder).count() > before


def test_repeated_stream_job_goes_on_from_its_state(spark):
    first = jobs.stream_latest_stock(spark, data_dir("sf0.001"))
    again = jobs.stream_latest_stock(spark, data_dir("sf0.001"))
    assert first.count() == again.count() and first.exceptAll(again).isEmpty()


def test_number_with_a_line_break_is_junk(spark):
    rows = spark.createDataFrame([("5\n",), ("5",)], "v string")
    assert rows.select(number_or_null(F.col("v")), integer_or_null(F.col("v"))).collect() == [(None, None), (5.0, 5)]


def test_exported_text_comes_back_unchanged(spark, scratch_dir):
    # Made-up values that delimited text tends to spoil.
    values = [" Berlin ", 'a "q" b', "zwei\nZeilen", "Köln, Süd"]
    rows = spark.createDataFrame([(n, v) for n, v in enumerate(values)], "id int, v string")
    path = export_delimited({"t": rows}, scratch_dir)["t"]
    read = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    assert [r["v"] for r in read.orderBy(F.col("id").cast("int")).collect()] == values


def test_delay_alerts_and_bottlenecks(spark):
    fact = spark.createDataFrame(
        [("T1", 1, "App", 10.0), ("T2", 1, "Mobile", 20.0), ("T3", 2, "App", 30.0), ("T4", 3, "App", 5.0)],
        "Transaction_ID string, Logistics_Key int, Channel string, Revenue_EUR double")
    shipments = spark.createDataFrame(
        [(1, "L1", 9, True), (2, "L2", 3, False), (3, "L3", 10, True)],
        "Logistics_Key int, Shipping_ID string, Processing_Time_Days int, Is_Delayed boolean")
    alerts = views.v_logistics_alerts(fact, shipments).select("Transaction_ID", "Shipping_ID", "Processing_Time_Days")
    assert sorted(map(tuple, alerts.collect())) == [("T1", "L1", 9), ("T2", "L1", 9), ("T4", "L3", 10)]
    assert [tuple(r) for r in views.bottleneck_from_fact(fact, shipments).collect()] == [("App", 2, 9.5), ("Mobile", 1, 9.0)]
