"""Master and reference data: current CRM and catalogue rows, daily FX rates,
real marketing spend, stock cover and shipment status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladenbuch import settings
from ladenbuch.functions import r2

# Converted amounts are summed exactly at this precision before returning to double.
CONVERTED_SUM_TYPE = "decimal(38,10)"


def latest_version(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per ``key``: the row greatest in ``order``, all columns unchanged.

    An aggregation, so many versions of one key are reduced before the shuffle.
    """
    others = [c for c in df.columns if c not in key]
    best = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], F.struct(*others).alias("_row")))
    return df.groupBy(*key).agg(best.alias("_best")).select(*key, *[F.col(f"_best._row.{c}").alias(c) for c in others]).select(*df.columns)


def latest_catalog(catalog: DataFrame) -> DataFrame:
    """The current version of each catalogue SKU (latest ``Updated_At``)."""
    return latest_version(catalog, ["Product_SKU"], ["Updated_At"])


def crm_customers_current(crm: DataFrame) -> DataFrame:
    """Current version of each CRM customer, with the number of versions seen."""
    versions = crm.groupBy("Customer_Ref").agg(F.count(F.lit(1)).alias("Versions"))
    current = latest_version(crm, ["Customer_Ref"], ["Updated_At"])
    return current.join(versions, "Customer_Ref")


def fx_daily_rates(rates: DataFrame, start: str = settings.SALES_SPAN_START, end: str = settings.SALES_SPAN_END):
    """Rate in force per currency on every day of the span, carried over weekends and gaps.

    Calendar days and published rates are interleaved per currency in date
    order, and each day takes the last published rate before or on it. A
    currency's window holds its rate days and the span's days, both bounded by
    the calendar.
    """
    published = (
        rates.where(F.col("Rate_To_EUR").isNotNull())
        .groupBy("Currency", "Rate_Date")
        .agg(F.avg("Rate_To_EUR").alias("_rate"))
        .select("Currency", F.col("Rate_Date").alias("Day"), F.col("Rate_Date").alias("_src"), "_rate",
                F.lit(0).alias("_is_day"))
    )
    days = (
        rates.select("Currency").distinct()
        .select("Currency", F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("Day"))
        .select("Currency", "Day", F.lit(None).cast("date").alias("_src"), F.lit(None).cast("double").alias("_rate"),
                F.lit(1).alias("_is_day"))
    )
    upto = Window.partitionBy("Currency").orderBy("Day", "_is_day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        published.unionByName(days)
        .withColumn("Source_Date", F.last("_src", ignorenulls=True).over(upto))
        .withColumn("Rate_To_EUR", F.last("_rate", ignorenulls=True).over(upto))
        .where(F.col("_is_day") == 1)
        .select("Day", "Currency", "Source_Date", "Rate_To_EUR")
    )


def actual_spend_attribution(attribution: DataFrame, spend: DataFrame, fx_daily: DataFrame) -> DataFrame:
    """CAC and ROAS per lead source from real campaign spend converted to euro."""
    rated = spend.where(F.col("Lead_Source").isNotNull()).join(
        fx_daily.select(F.col("Day").alias("Spend_Date"), "Currency", "Rate_To_EUR"),
        ["Spend_Date", "Currency"],
        "left",
    )
    rate = F.when(F.col("Currency") == "EUR", F.lit(1.0)).otherwise(F.col("Rate_To_EUR"))
    converted = rated.withColumn("_eur", F.col("Spend_Amount") * rate)
    per_source = converted.groupBy("Lead_Source").agg(
        F.sum(F.col("_eur").try_cast(CONVERTED_SUM_TYPE)).cast("double").alias("_spend"),
        F.count_if(F.col("_eur").isNull()).alias("Unconverted_Rows"),
    )
    out = attribution.select("Lead_Source", "Revenue_EUR", "Unique_Customers").join(per_source, "Lead_Source", "left")
    spend_eur = F.coalesce(F.col("_spend"), F.lit(0.0))
    return out.select(
        "Lead_Source", "Revenue_EUR", "Unique_Customers",
        spend_eur.alias("Actual_Spend_EUR"),
        r2(F.try_divide(spend_eur, F.col("Unique_Customers").cast("double"))).alias("CAC_EUR"),
        r2(F.when(spend_eur != 0, F.col("Revenue_EUR") / spend_eur)).alias("ROAS"),
        F.coalesce(F.col("Unconverted_Rows"), F.lit(0)).cast("long").alias("Unconverted_Rows"),
    )


COVER_WINDOW_DAYS = 28


def latest_snapshots(inventory: DataFrame) -> DataFrame:
    """Latest stock snapshot per store and SKU: date, then recording time, then id."""
    return latest_version(inventory, ["Store_Code", "Product_SKU"], ["Snapshot_Date", "Recorded_At", "Snapshot_Id"])


def recent_demand(inventory: DataFrame, silver: DataFrame) -> DataFrame:
    """Latest stock per store and SKU, with the units sold (``_units``) in the four weeks up to it."""
    snaps = latest_snapshots(inventory).select("Store_Code", "Product_SKU", "Snapshot_Date", "Stock_On_Hand")
    daily = (
        silver.where(F.col("Quantity").isNotNull())
        .groupBy("Store_Code", "Product_SKU", "Date")
        .agg(F.sum("Quantity").alias("_units"))
    )
    return (
        snaps.alias("s")
        .join(
            daily.alias("d"),
            (F.col("s.Store_Code") == F.col("d.Store_Code"))
            & (F.col("s.Product_SKU") == F.col("d.Product_SKU"))
            & (F.col("d.Date") <= F.col("s.Snapshot_Date"))
            & (F.col("d.Date") > F.date_sub(F.col("s.Snapshot_Date"), COVER_WINDOW_DAYS)),
            "left",
        )
        .groupBy(F.col("s.Store_Code"), F.col("s.Product_SKU"), F.col("s.Snapshot_Date"), F.col("s.Stock_On_Hand"))
        .agg(F.coalesce(F.sum("d._units"), F.lit(0.0)).alias("_units"))
    )


def stock_cover_days(inventory: DataFrame, silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Days of stock cover per store and SKU from the latest snapshot and recent demand."""
    lead = latest_catalog(catalog).select("Product_SKU", "Lead_Time_Days")
    avg_units = F.col("_units") / F.lit(float(COVER_WINDOW_DAYS))
    cover = F.when(F.col("Avg_Daily_Units") != 0, F.col("Stock_On_Hand") / F.col("Avg_Daily_Units"))
    return (
        recent_demand(inventory, silver).withColumn("Avg_Daily_Units", avg_units)
        .withColumn("Days_Of_Cover", cover)
        .join(lead, "Product_SKU", "left")
        .withColumn("At_Risk", F.coalesce(F.col("Days_Of_Cover") < F.col("Lead_Time_Days"), F.lit(False)))
        .select("Store_Code", "Product_SKU", "Snapshot_Date", "Stock_On_Hand", "Avg_Daily_Units",
                "Days_Of_Cover", "Lead_Time_Days", "At_Risk")
    )


def shipment_latest_status(events: DataFrame) -> DataFrame:
    """Current status and delivery time of each shipment; re-sent events count once."""
    distinct = events.distinct()
    latest = F.max(F.struct(F.col("Event_At"), F.col("Event_Status"))).alias("_latest")
    out = distinct.groupBy("Shipping_ID").agg(
        F.count(F.lit(1)).alias("Events"),
        latest,
        F.min("Dispatched_At").alias("Dispatched_At"),
        F.max("Delivered_At").alias("Delivered_At"),
        F.max("Carrier").alias("Carrier"),
    )
    seconds = F.unix_micros(F.col("Delivered_At")) - F.unix_micros(F.col("Dispatched_At"))
    return out.select(
        "Shipping_ID", "Events",
        F.col("_latest.Event_Status").alias("Latest_Status"),
        F.col("_latest.Event_At").alias("Latest_Event_At"),
        "Dispatched_At", "Delivered_At",
        (seconds / F.lit(86_400_000_000.0)).alias("Delivery_Days"),
        "Carrier",
    )



def campaign_efficiency(spend: DataFrame, fx_daily: DataFrame) -> DataFrame:
    """Monthly spend in euro, impressions, clicks, click-through rate and cost per click per campaign.

    Amounts convert with the rate in force on the spend day; rows without a rate
    are left out of the spend and counted.
    """
    rated = spend.join(
        fx_daily.select(F.col("Day").alias("Spend_Date"), "Currency", "Rate_To_EUR"), ["Spend_Date", "Currency"], "left"
    )
    rate = F.when(F.col("Currency") == "EUR", F.lit(1.0)).otherwise(F.col("Rate_To_EUR"))
    converted = rated.withColumn("_eur", F.col("Spend_Amount") * rate)
    out = converted.groupBy(F.trunc("Spend_Date", "month").alias("Month"), "Campaign_Code", "Lead_Source").agg(
        F.sum(F.col("_eur").try_cast(CONVERTED_SUM_TYPE)).cast("double").alias("Spend_EUR"),
        F.sum("Impressions").alias("Impressions"),
        F.sum("Clicks").alias("Clicks"),
        F.count_if(F.col("_eur").isNull()).alias("Unconverted_Rows"),
    )
    return out.select(
        "Month", "Campaign_Code", "Lead_Source",
        F.coalesce(F.col("Spend_EUR"), F.lit(0.0)).alias("Spend_EUR"),
        "Impressions", "Clicks",
        F.try_divide(F.col("Clicks") * F.lit(100.0), F.col("Impressions").cast("double")).alias("CTR_Pct"),
        F.try_divide(F.coalesce(F.col("Spend_EUR"), F.lit(0.0)), F.col("Clicks").cast("double")).alias("CPC_EUR"),
        "Unconverted_Rows",
    )
