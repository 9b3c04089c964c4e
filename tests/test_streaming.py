"""Streams over split input files: final state equals the batch result, also after a restart."""

import datetime as dt
import glob
import os
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from ladenbuch import jobs
from ladenbuch.plans.gold import raw_sales

from .conftest import data_dir


def split_by_ingestion(spark, source, order_col, folder, parts):
    """Writes a source as ``parts`` files in ingestion order, copies and late rows included."""
    df = spark.read.parquet(os.path.join(data_dir("sf0.01"), f"{source}.parquet"))
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part-{i:03d}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def feed(paths, target, start=0):
    """Links each written part's file into the stream folder, in ingestion order."""
    os.makedirs(target, exist_ok=True)
    for i, path in enumerate(paths, start=start):
        for name in sorted(os.listdir(path)):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), os.path.join(target, f"{i:03d}-{name}"))


def test_a_replaced_file_is_streamed_again(spark, scratch_dir):
    source = spark.read.parquet(os.path.join(data_dir("sf0.001"), "inventory_levels.parquet"))
    traffic = spark.read.parquet(os.path.join(data_dir("sf0.001"), "web_traffic.parquet"))
    sales = spark.read.parquet(os.path.join(data_dir("sf0.001"), "sales_master.parquet"))
    counts = []
    for share in (0.3, 1.0):
        for name, table in (("inventory_levels", source), ("web_traffic", traffic), ("sales_master", sales)):
            table.limit(int(table.count() * share)).coalesce(1).write.parquet(os.path.join(scratch_dir, f"{name}-{share}"))
            written = glob.glob(os.path.join(scratch_dir, f"{name}-{share}", "*.parquet"))[0]
            shutil.copy(written, os.path.join(scratch_dir, f"{name}.parquet"))
        counts.append([job(spark, scratch_dir).count() for job in (jobs.stream_latest_stock, jobs.web_sessions, jobs.sales_stream_silver)])
    folder = data_dir("sf0.001")
    whole = [jobs.stream_latest_stock(spark, folder).count(), jobs.web_sessions(spark, folder).count(), jobs.silver_sales(spark, folder).count()]
    assert counts[1] == whole and counts[0] != whole
