"""Order lines sent to suppliers and the deliveries booked against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladenbuch import settings
from ladenbuch.functions.calendar import MICROS_PER_DAY
from ladenbuch.operators.stats import quantile_per_group


def completed_lines(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """``orders`` with ``Lead_Days``: days until the deliveries so far reached the ordered quantity, NULL if never.

    Deliveries with equal ``Receipt_Id`` are copies. Those of one moment count
    together, and a missing quantity counts as 0.
    """
    booked = receipts.where(F.col("Order_Line_Id").isNotNull()).dropDuplicates(["Receipt_Id"])
    moments = booked.groupBy("Order_Line_Id", "Received_At").agg(F.sum(F.coalesce("Received_Qty", F.lit(0))).alias("_qty"))
    so_far = F.sum("_qty").over(Window.partitionBy("Order_Line_Id").orderBy("Received_At"))
    enough = moments.withColumn("_so_far", so_far).join(
        orders.select("Order_Line_Id", "Ordered_Qty"), "Order_Line_Id"
    ).where("_so_far >= Ordered_Qty")
    complete = enough.groupBy("Order_Line_Id").agg(F.min("Received_At").alias("_complete"))
    micros = F.unix_micros("_complete") - F.unix_micros("Ordered_At")
    return orders.join(complete, "Order_Line_Id", "left").withColumn("Lead_Days", micros / F.lit(float(MICROS_PER_DAY)))


def supplier_lead_times(orders: DataFrame, receipts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Real lead times per ordered SKU against the planned one of its current catalogue row."""
    planned = catalog.groupBy("Product_SKU").agg(
        F.max(F.struct("Updated_At", "Lead_Time_Days")).getField("Lead_Time_Days").alias("Planned_Lead_Days")
    )
    lines = completed_lines(orders, receipts).join(planned, "Product_SKU", "left").select(
        "Product_SKU", "Lead_Days", "Planned_Lead_Days"
    )
    per_sku = lines.groupBy("Product_SKU").agg(
        F.count(F.lit(1)).alias("Order_Lines"),
        F.count("Lead_Days").alias("Completed_Lines"),
        F.avg("Lead_Days").alias("Avg_Lead_Days"),
        F.first("Planned_Lead_Days").alias("Planned_Lead_Days"),
        F.count_if(F.col("Lead_Days") > F.col("Planned_Lead_Days")).alias("_late"),
    )
    p90 = quantile_per_group(lines, "Product_SKU", "Lead_Days", settings.ALERT_PERCENTILE, "P90_Lead_Days")
    p90 = p90.withColumnRenamed("Product_SKU", "_sku")
    return per_sku.join(p90, F.col("Product_SKU").eqNullSafe(F.col("_sku")), "left").select(
        "Product_SKU", "Order_Lines", "Completed_Lines", "Avg_Lead_Days", "P90_Lead_Days", "Planned_Lead_Days",
        F.when(F.col("Planned_Lead_Days").isNotNull(), F.col("_late")).alias("Late_Lines"),
    )
