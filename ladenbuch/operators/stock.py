"""Stock that is missing between two counts, and stock to move between stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladenbuch.functions.calendar import utc_day
from ladenbuch.operators.reference import COVER_WINDOW_DAYS, latest_catalog, latest_version, recent_demand

_ITEM = ["Store_Code", "Product_SKU"]


def daily_receipts(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Units delivered per store, SKU and UTC day; deliveries with equal ``Receipt_Id`` count once."""
    booked = receipts.dropDuplicates(["Receipt_Id"])
    lines = orders.select("Order_Line_Id", *_ITEM).distinct()
    return booked.join(lines, "Order_Line_Id").groupBy(*_ITEM, utc_day(F.col("Received_At")).alias("Day")).agg(
        F.sum("Received_Qty").alias("_received")
    )


def stock_shrinkage(inventory: DataFrame, silver: DataFrame, orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Each stock count against what the count before it, deliveries and sales since then lead to expect.

    Deliveries, sales and counts are reduced to one row per store, SKU and day first,
    so a window holds no more rows than the calendar has days, even for a bestseller.
    Every day belongs to the next count on or after it.
    """
    counts = latest_version(
        inventory.where(F.col("Stock_On_Hand").isNotNull()).select(*_ITEM, "Snapshot_Date", "Recorded_At", "Snapshot_Id", "Stock_On_Hand"),
        [*_ITEM, "Snapshot_Date"], ["Recorded_At", "Snapshot_Id"],
    ).select(*_ITEM, F.col("Snapshot_Date").alias("Day"), F.col("Stock_On_Hand").alias("_stock"))
    sold = silver.where("Return_Status <> 1").groupBy(*_ITEM, F.col("Date").alias("Day")).agg(F.sum("Quantity").alias("_sold"))
    moved = counts.unionByName(daily_receipts(orders, receipts), True).unionByName(sold, True)
    days = moved.groupBy(*_ITEM, "Day").agg(*[F.sum(c).alias(c) for c in ("_stock", "_received", "_sold")])

    backwards = Window.partitionBy(*_ITEM).orderBy(F.col("Day").desc())
    next_count = F.last(F.when(F.col("_stock").isNotNull(), F.col("Day")), ignorenulls=True).over(backwards)
    periods = days.withColumn("Snapshot_Date", next_count).where(F.col("Snapshot_Date").isNotNull()).groupBy(
        *_ITEM, "Snapshot_Date"
    ).agg(
        F.max("_stock").alias("Stock_On_Hand"),
        F.coalesce(F.sum("_received"), F.lit(0)).alias("Received_Units"),
        F.coalesce(F.sum("_sold"), F.lit(0.0)).alias("Sold_Units"),
    )
    forwards = Window.partitionBy(*_ITEM).orderBy("Snapshot_Date")
    expected = F.lag("Stock_On_Hand").over(forwards) + F.col("Received_Units") - F.col("Sold_Units")
    return (
        periods.withColumn("Previous_Date", F.lag("Snapshot_Date").over(forwards))
        .withColumn("Expected_Stock", expected)
        .where(F.col("Previous_Date").isNotNull())
        .select(*_ITEM, "Snapshot_Date", "Previous_Date", "Stock_On_Hand", "Received_Units", "Sold_Units", "Expected_Stock",
                (F.col("Stock_On_Hand") - F.col("Expected_Stock")).alias("Unexplained_Units"))
    )


def _lined_up(stores: DataFrame, units: str, name: str) -> DataFrame:
    """Stores with units to give or take, largest first, each with the position of its first unit per SKU."""
    order = Window.partitionBy("Product_SKU").orderBy(F.col(units).desc(), "Store_Code")
    before = F.sum(units).over(order.rowsBetween(Window.unboundedPreceding, -1))
    total = F.sum(units).over(Window.partitionBy("Product_SKU"))
    return stores.where(F.col(units) > 0).select(
        "Product_SKU", F.coalesce(before, F.lit(0)).alias("_at"), F.struct("Store_Code").alias(name), total.alias(f"{name}_total")
    )


def transfers(needs: DataFrame) -> DataFrame:
    """Who sends how many units to whom, given each store's ``Stock`` and ``Target`` per SKU.

    Needed and spare units are lined up per SKU, largest first, and matched unit by unit.
    The positions where a store's units begin cut both lines into segments with one sender and one receiver
    each, so stores are never paired with all others.
    """
    needs = needs.withColumn("_need", F.col("Target") - F.col("Stock")).withColumn("_spare", -F.col("_need"))
    begins = _lined_up(needs, "_need", "_to").unionByName(_lined_up(needs, "_spare", "_from"), True)
    so_far = Window.partitionBy("Product_SKU").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("Product_SKU")
    matched = F.least(*[F.coalesce(F.max(f"{side}_total").over(whole), F.lit(0)) for side in ("_to", "_from")])
    following = F.lead("_at").over(Window.partitionBy("Product_SKU").orderBy("_at"))
    segments = begins.select(
        "Product_SKU", F.last("_from", True).over(so_far).alias("_from"), F.last("_to", True).over(so_far).alias("_to"),
        (F.least(following, matched) - F.col("_at")).alias("Units"),
    )
    return segments.where("Units > 0").select(
        "Product_SKU", F.col("_from.Store_Code").alias("From_Store"), F.col("_to.Store_Code").alias("To_Store"), "Units"
    )


def stock_transfer_plan(inventory: DataFrame, silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Transfers that cover each store's demand until a supplier could deliver.

    A store's target is its recent daily demand times the lead time, rounded up; the
    division is exact, in millionths of a unit.
    """
    lead = latest_catalog(catalog).select("Product_SKU", "Lead_Time_Days").where(F.col("Lead_Time_Days").isNotNull())
    stores = recent_demand(inventory, silver).where(F.col("Stock_On_Hand").isNotNull()).join(lead, "Product_SKU")
    millionths = (F.greatest("_units", F.lit(0.0)).cast("decimal(18,6)") * 1_000_000).cast("long") * F.col("Lead_Time_Days")
    divisor = COVER_WINDOW_DAYS * 1_000_000
    target = F.greatest(F.call_function("div", millionths + F.lit(divisor - 1), F.lit(divisor)), F.lit(0))
    return transfers(stores.select(
        *_ITEM, F.greatest("Stock_On_Hand", F.lit(0)).cast("long").alias("Stock"), target.cast("long").alias("Target")
    ))
