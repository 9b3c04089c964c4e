"""Analytical tables computed from the sales fact.

Money totals are exact decimal sums (to the cent, independent of partitioning)
and rounded results use cent rounding with halves to even in double
arithmetic, so every figure is repeatable run to run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladenbuch import settings
from ladenbuch.functions import exact_mean, exact_sum, r2
from ladenbuch.operators.stats import quantile_value


def daily_units(fact: DataFrame) -> DataFrame:
    """Units sold per product and day; a day whose quantities are all NULL sells 0."""
    return fact.groupBy("Product_Key", "Date_Key").agg(
        F.coalesce(F.sum("Quantity"), F.lit(0.0)).alias("Units_Sold")
    )


def moving_averages(daily: DataFrame) -> DataFrame:
    """Trailing means of daily units over 7 and 30 rows per product, partial frames allowed.

    Windows count rows (days with sales), not calendar days. A product has at
    most one row per calendar day, so each window partition is bounded.
    """
    by_product = Window.partitionBy("Product_Key").orderBy("Date_Key")
    short = by_product.rowsBetween(-(settings.SHORT_WINDOW_ROWS - 1), 0)
    long = by_product.rowsBetween(-(settings.LONG_WINDOW_ROWS - 1), 0)
    return daily.withColumn("MA_7d", F.avg("Units_Sold").over(short)).withColumn(
        "MA_30d", F.avg("Units_Sold").over(long)
    )


def inventory_resilience(fact: DataFrame) -> DataFrame:
    """Daily units with trailing 7- and 30-row means and the out-of-stock risk flag."""
    return (
        moving_averages(daily_units(fact))
        .withColumn("OOS_Risk", F.col("MA_7d") > F.col("MA_30d") * F.lit(settings.OOS_SPIKE_RATIO))
        .select("Product_Key", "Date_Key", "Units_Sold", "MA_7d", "MA_30d", "OOS_Risk")
    )


def _attribution_columns(revenue: str = "Revenue_EUR", customers: str = "Unique_Customers") -> dict:
    spend = r2(F.col(revenue) * F.lit(settings.SIMULATED_SPEND_SHARE))
    return {
        "Simulated_Spend_EUR": spend,
        "CAC_EUR": r2(F.try_divide(F.col("Simulated_Spend_EUR"), F.col(customers).cast("double"))),
        "ROAS": r2(F.try_divide(F.col(revenue), F.col("Simulated_Spend_EUR"))),
    }


ATTRIBUTION_COLUMNS = [
    "Lead_Source", "Revenue_EUR", "Orders", "Unique_Customers", "Simulated_Spend_EUR", "CAC_EUR", "ROAS",
]


def _attribution_measures() -> list:
    return [
        exact_sum(F.col("Revenue_EUR")).alias("Revenue_EUR"),
        F.count("Transaction_ID").alias("Orders"),
        F.count_distinct("Customer_Key").alias("Unique_Customers"),
    ]


def _with_attribution(df: DataFrame) -> DataFrame:
    cols = _attribution_columns()
    df = df.withColumn("Simulated_Spend_EUR", cols["Simulated_Spend_EUR"])
    return df.withColumn("CAC_EUR", cols["CAC_EUR"]).withColumn("ROAS", cols["ROAS"])


def marketing_attribution(fact: DataFrame) -> DataFrame:
    """Revenue, orders, customers, simulated spend (5%), CAC and ROAS per lead source."""
    grouped = fact.groupBy("Lead_Source").agg(*_attribution_measures())
    return _with_attribution(grouped).select(*ATTRIBUTION_COLUMNS)


def marketing_totals(fact: DataFrame) -> DataFrame:
    """Attribution per lead source plus a grand total with true distinct customers."""
    per_source = fact.groupBy("Lead_Source").agg(*_attribution_measures()).withColumn("Is_Total", F.lit(False))
    total = fact.agg(*_attribution_measures()).select(
        F.lit(None).cast("string").alias("Lead_Source"), "*", F.lit(True).alias("Is_Total")
    )
    both = per_source.unionByName(total)
    return _with_attribution(both).select(
        "Lead_Source", "Is_Total", *[c for c in ATTRIBUTION_COLUMNS if c != "Lead_Source"]
    )


def processing_p90(fact: DataFrame) -> DataFrame:
    """Exact, linearly interpolated 90th percentile of processing days, and the n used.

    Processing days have few distinct values, so Spark's exact percentile (one
    counter per distinct value) stays small at any row count.
    """
    days = F.col("Processing_Time_Days")
    return fact.agg(
        F.percentile(days, settings.ALERT_PERCENTILE).alias("P90_Days"),
        F.count(days).alias("Non_Null_Rows"),
    )


def logistics_alerts(fact: DataFrame) -> DataFrame:
    """Every sale whose processing days reach the exact 90th percentile of all sales."""
    threshold = processing_p90(fact).select("P90_Days").scalar()
    return fact.where(F.col("Processing_Time_Days") >= threshold).select(
        "Transaction_ID", "Logistics_Key", "Channel", "Processing_Time_Days",
        F.lit(settings.ALERT_TYPE).alias("Alert_Type"),
    )


def revenue_uplift(fact: DataFrame) -> DataFrame:
    """Baseline revenue per lead source, the 15% uplift target and the increment."""
    base = fact.groupBy("Lead_Source").agg(exact_sum(F.col("Revenue_EUR")).alias("Baseline_Revenue_EUR"))
    return base.select(
        "Lead_Source",
        "Baseline_Revenue_EUR",
        r2(F.col("Baseline_Revenue_EUR") * F.lit(settings.UPLIFT_FACTOR)).alias("Uplift_15pct_EUR"),
        r2(F.col("Baseline_Revenue_EUR") * F.lit(settings.UPLIFT_INCREMENT)).alias("Incremental_EUR"),
    )


def revenue_uplift_totals(uplift: DataFrame) -> DataFrame:
    """All baselines, all rounded targets and their difference, exact to the cent."""
    totals = uplift.agg(
        exact_sum(F.col("Baseline_Revenue_EUR")).alias("Total_Baseline_EUR"),
        exact_sum(F.col("Uplift_15pct_EUR")).alias("Total_Uplift_EUR"),
    )
    diff = (
        F.col("Total_Uplift_EUR").cast("decimal(38,2)") - F.col("Total_Baseline_EUR").cast("decimal(38,2)")
    ).cast("double")
    return totals.withColumn("Incremental_EUR", diff)


def customer_clv(fact: DataFrame) -> DataFrame:
    """Per customer key: total revenue, orders, mean order, mean feedback and returns."""
    return fact.groupBy("Customer_Key").agg(
        exact_sum(F.col("Revenue_EUR")).alias("Total_Revenue"),
        F.count("Transaction_ID").alias("Order_Count"),
        exact_mean(F.col("Revenue_EUR")).alias("Avg_Order"),
        F.avg("Customer_Feedback").alias("Avg_Feedback"),
        F.coalesce(F.sum("Return_Status"), F.lit(0)).cast("long").alias("Returns"),
    )


def quadrant(clv, median, cac, threshold: float):
    """Value/cost quadrant of a customer."""
    high_value = clv >= median
    low_cost = cac <= F.lit(threshold)
    return (
        F.when(high_value & low_cost, F.lit("Star"))
        .when(high_value, F.lit("Develop"))
        .when(low_cost, F.lit("Optimize"))
        .otherwise(F.lit("Churn"))
    )


def clv_cac_quadrant(fact: DataFrame, cac: DataFrame | None = None, threshold: float = settings.FLAT_CAC_EUR):
    """Per customer: value measures, lifetime value, acquisition cost and quadrant.

    Value is high at or above the exact median lifetime value of all customers.
    ``cac`` optionally gives a per-customer cost (Customer_Key, CAC_EUR);
    without it every customer costs the flat rate.
    """
    clv = customer_clv(fact).select(
        "Customer_Key", "Total_Revenue", "Order_Count", "Avg_Order",
        F.col("Avg_Feedback").alias("Feedback"), F.col("Total_Revenue").alias("CLV_EUR"),
    )
    if cac is None:
        clv = clv.withColumn("CAC_EUR", F.lit(settings.FLAT_CAC_EUR))
    else:
        clv = clv.join(cac.select("Customer_Key", "CAC_EUR"), "Customer_Key", "left").withColumn(
            "CAC_EUR", F.coalesce(F.col("CAC_EUR"), F.lit(settings.FLAT_CAC_EUR))
        )
    median = quantile_value(clv, "CLV_EUR", 0.5)
    return clv.withColumn(
        "Quadrant", quadrant(F.col("CLV_EUR"), F.lit(median), F.col("CAC_EUR"), threshold)
    ).select("Customer_Key", "Total_Revenue", "Order_Count", "Avg_Order", "Feedback", "CLV_EUR", "CAC_EUR", "Quadrant")


def quadrant_counts(quadrants: DataFrame) -> DataFrame:
    return quadrants.groupBy("Quadrant").agg(F.count(F.lit(1)).alias("customers")).orderBy(
        F.col("customers").desc(), F.col("Quadrant")
    )


def oos_product_count(inventory: DataFrame) -> DataFrame:
    """Products with a risk signal on any day, all products, and the flagged share."""
    counts = inventory.agg(
        F.count_distinct(F.when(F.col("OOS_Risk"), F.col("Product_Key"))).alias("Flagged_Products"),
        F.count_distinct("Product_Key").alias("Total_Products"),
    )
    return counts.withColumn(
        "Flagged_Share_Pct",
        F.try_divide(F.col("Flagged_Products") * F.lit(100.0), F.col("Total_Products").cast("double")),
    )


def customer_retention_cohorts(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Share of each first-purchase month's customers who buy in each month since.

    One row per (cohort month, activity month) with buyers; Months_Since counts
    calendar months from the cohort month. Customers are reduced to their active
    months before any join, so the work is customers x active months.
    """
    dates = F.broadcast(dim_date.select("Date_Key", F.trunc("Date", "month").alias("Activity_Month")))
    active = fact.join(dates, "Date_Key").select("Customer_Key", "Activity_Month").distinct()
    first = active.groupBy("Customer_Key").agg(F.min("Activity_Month").alias("Cohort_Month"))
    sizes = first.groupBy("Cohort_Month").agg(F.count(F.lit(1)).alias("Cohort_Customers"))
    counts = active.join(first, "Customer_Key").groupBy("Cohort_Month", "Activity_Month").agg(
        F.count(F.lit(1)).alias("Active_Customers")
    )
    return counts.join(sizes, "Cohort_Month").select(
        "Cohort_Month", "Activity_Month",
        F.months_between("Activity_Month", "Cohort_Month").cast("int").alias("Months_Since"),
        "Cohort_Customers", "Active_Customers",
        (F.col("Active_Customers") * F.lit(100.0) / F.col("Cohort_Customers")).alias("Retention_Pct"),
    )
