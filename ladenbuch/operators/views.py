"""Reporting views over the star schema.

These follow SQL rules where they differ from the analytical tables: a sum
over only NULLs is NULL, and ``round`` rounds halves away from zero on the
exact decimal value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladenbuch import settings
from ladenbuch.functions import exact_mean, exact_sum
from ladenbuch.functions.money import MONEY_SUM_TYPE
from ladenbuch.operators.fact import with_shipments


def round_half_away(num: Column, den: Column, places: int) -> Column:
    """``round(num / den, places)`` with halves away from zero, exact for integer and decimal inputs.

    Uses exact integral division, floor((2|num| 10^places + |den|) / (2|den|)),
    so no intermediate scale is cut. NULL when ``den`` is 0 or NULL.
    """
    scale = 10**places
    a = F.abs(num)
    b = F.abs(den)
    q = F.call_function("div", a * F.lit(2 * scale) + b, b * F.lit(2))
    rounded = q.cast("double") / F.lit(float(scale))
    sign = F.signum(num.cast("double")) * F.signum(den.cast("double"))
    return F.when(den.isNotNull() & (den != 0) & num.isNotNull(), F.when(sign < 0, -rounded).otherwise(rounded))


def v_monthly_revenue(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    dates = F.broadcast(dim_date.select("Date_Key", "Year", "Month", "Month_Name", "Quarter"))
    return (
        fact.join(dates, "Date_Key")
        .groupBy("Year", "Month", "Month_Name", "Quarter")
        .agg(
            exact_sum(F.col("Revenue_EUR"), zero_if_empty=False).alias("Revenue_EUR"),
            F.count("Transaction_ID").alias("Orders"),
            exact_mean(F.col("Revenue_EUR")).alias("Avg_Order_EUR"),
            exact_sum(F.col("VAT_Amount"), zero_if_empty=False).alias("Total_VAT_EUR"),
            exact_sum(F.col("Net_Total_Calc"), zero_if_empty=False).alias("Net_Revenue_EUR"),
        )
        .orderBy("Year", "Month")
    )


def v_state_performance(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Measures per customer state (NULL its own group).

    Exact partial measures are taken per customer key before the join, so the
    join is dimension-sized and each customer is one row of its state.
    """
    per_customer = fact.groupBy("Customer_Key").agg(
        F.count("Transaction_ID").alias("_orders"),
        F.sum(F.col("Revenue_EUR").try_cast(MONEY_SUM_TYPE)).alias("_rev"),
        F.count("Revenue_EUR").alias("_rev_n"),
        F.sum("Customer_Feedback").alias("_fb"),
        F.count("Customer_Feedback").alias("_fb_n"),
        F.sum("Return_Status").alias("_ret"),
        F.count("Return_Status").alias("_ret_n"),
    )
    joined = per_customer.join(dim_customers.select("Customer_Key", "State_Full"), "Customer_Key")
    rate = round_half_away(F.sum("_ret") * F.lit(100), F.sum("_ret_n"), 2)
    return joined.groupBy("State_Full").agg(
        F.count(F.lit(1)).alias("Unique_Customers"),
        F.sum("_orders").alias("Total_Orders"),
        F.sum("_rev").cast("double").alias("Revenue_EUR"),
        F.try_divide(F.sum("_rev").cast("double"), F.sum("_rev_n").cast("double")).alias("Avg_Order_EUR"),
        F.try_divide(F.sum("_fb").cast("double"), F.sum("_fb_n").cast("double")).alias("Avg_Feedback"),
        F.sum("_ret").cast("long").alias("Returns"),
        rate.alias("Return_Rate_Pct"),
    )


def v_logistics_alerts(fact: DataFrame, dim_logistics: DataFrame) -> DataFrame:
    """Sales whose shipment is flagged delayed; days come from the shipment's first row."""
    delayed = dim_logistics.where(F.col("Is_Delayed")).select(
        "Logistics_Key", "Shipping_ID", F.col("Processing_Time_Days").alias("_ship_days")
    )
    return with_shipments(fact, dim_logistics, delayed).select(
        "Transaction_ID", "Shipping_ID", "Channel",
        F.col("_ship_days").alias("Processing_Time_Days"),
        F.lit(settings.ALERT_TYPE).alias("Alert_Type"),
        "Revenue_EUR",
    )


def v_marketing_attribution(fact: DataFrame) -> DataFrame:
    """Attribution with CAC and ROAS from the unrounded simulated spend."""
    grouped = fact.groupBy("Lead_Source").agg(
        F.count("Transaction_ID").alias("Orders"),
        F.count_distinct("Customer_Key").alias("Unique_Customers"),
        F.sum(F.col("Revenue_EUR").try_cast(MONEY_SUM_TYPE)).alias("_rev"),
    )
    spend = F.col("_rev") * F.lit(settings.SIMULATED_SPEND_SHARE).cast("decimal(3,2)")
    return grouped.withColumn("_spend", spend).select(
        "Lead_Source", "Orders", "Unique_Customers",
        F.col("_rev").cast("double").alias("Revenue_EUR"),
        F.round(F.col("_spend"), 2).cast("double").alias("Simulated_Spend_EUR"),
        round_half_away(F.col("_spend"), F.col("Unique_Customers"), 2).alias("CAC_EUR"),
        round_half_away(F.col("_rev"), F.col("_spend"), 2).alias("ROAS"),
    )


def v_clv_summary(fact: DataFrame) -> DataFrame:
    """Per pseudonym: orders, lifetime value, means, returns and a value segment.

    The segment threshold is the exact continuous median of per-key revenue
    sums, skipping keys whose sum is NULL.
    """
    from ladenbuch.operators.stats import quantile_value

    per_key = fact.groupBy("Customer_Key").agg(
        exact_sum(F.col("Revenue_EUR"), zero_if_empty=False).alias("_clv")
    )
    median = quantile_value(per_key, "_clv", 0.5)
    out = fact.groupBy("Customer_Hash").agg(
        F.count("Transaction_ID").alias("Order_Count"),
        exact_sum(F.col("Revenue_EUR"), zero_if_empty=False).alias("CLV_EUR"),
        exact_mean(F.col("Revenue_EUR")).alias("Avg_Order_EUR"),
        F.avg("Customer_Feedback").alias("Avg_Feedback"),
        F.sum("Return_Status").cast("long").alias("Total_Returns"),
    )
    high = F.coalesce(F.col("CLV_EUR") >= F.lit(median), F.lit(False))
    return out.withColumn("CLV_Segment", F.when(high, F.lit("High-CLV")).otherwise(F.lit("Low-CLV")))


def bottleneck_from_fact(fact: DataFrame, dim_logistics: DataFrame) -> DataFrame:
    """The bottleneck table straight from the fact, without materialising alert rows.

    Sales are counted per shipment key and channel first, so the join with the
    delayed shipments is dimension-sized; the mean uses the shipment's days
    weighted by its sales, which equals the mean over alert rows.
    """
    delayed = dim_logistics.where(F.col("Is_Delayed")).select("Logistics_Key", "Processing_Time_Days")
    per_key = fact.groupBy("Logistics_Key", "Channel").agg(F.count(F.lit(1)).alias("_n"))
    joined = per_key.join(delayed, "Logistics_Key")
    days = F.col("Processing_Time_Days").cast("long") * F.col("_n")
    with_days = F.when(F.col("Processing_Time_Days").isNotNull(), F.col("_n"))
    return (
        joined.groupBy("Channel")
        .agg(
            F.sum("_n").alias("Alert_Count"),
            F.try_divide(F.sum(days).cast("double"), F.sum(with_days).cast("double")).alias("Avg_Delay"),
        )
        .orderBy(F.col("Alert_Count").desc(), F.col("Channel").asc())
    )


def bottleneck_by_channel(alerts: DataFrame) -> DataFrame:
    """Delayed-shipment alerts and mean days per channel, most alerts first."""
    return (
        alerts.groupBy("Channel")
        .agg(F.count(F.lit(1)).alias("Alert_Count"), F.avg("Processing_Time_Days").alias("Avg_Delay"))
        .orderBy(F.col("Alert_Count").desc(), F.col("Channel").asc())
    )


def register_views(gold_tables: dict[str, DataFrame]) -> list[str]:
    """Registers the gold tables and the reporting views as temporary views for Spark SQL.

    After this, ``spark.sql("SELECT * FROM v_monthly_revenue")`` and joins
    against ``fact_sales`` work as in a SQL warehouse. Returns the view names.
    """
    fact = gold_tables["fact_sales"]
    for name, df in gold_tables.items():
        df.createOrReplaceTempView(name)
    alerts = v_logistics_alerts(fact, gold_tables["dim_logistics"])
    reporting = {
        "v_monthly_revenue": v_monthly_revenue(fact, gold_tables["dim_date"]),
        "v_state_performance": v_state_performance(fact, gold_tables["dim_customers"]),
        "v_logistics_alerts": alerts,
        "v_marketing_attribution": v_marketing_attribution(fact),
        "v_clv_summary": v_clv_summary(fact),
        "v_bottleneck_by_channel": bottleneck_by_channel(alerts),
    }
    for name, df in reporting.items():
        df.createOrReplaceTempView(name)
    return list(gold_tables) + list(reporting)
