"""Approximate aggregates for dashboards over very many rows.

Sketches with bounded memory per group replace exact distinct counts and
order statistics: HyperLogLog++ for distinct customers, and Spark's
percentile sketch for quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladenbuch.functions import exact_sum

# Relative standard deviation of the distinct-count sketch; 5% is five of them.
DISTINCT_RSD = 0.01
# Accuracy of the percentile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_unique_customers(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Approximate distinct customers and exact orders per year, month and lead source."""
    dates = F.broadcast(dim_date.select("Date_Key", "Year", "Month"))
    return fact.join(dates, "Date_Key").groupBy("Year", "Month", "Lead_Source").agg(
        F.approx_count_distinct("Customer_Key", DISTINCT_RSD).alias("Approx_Customers"),
        F.count("Transaction_ID").alias("Orders"),
    )


def approx_processing_p90(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Approximate 90th percentile of processing days per year, month and channel."""
    dates = F.broadcast(dim_date.select("Date_Key", "Year", "Month"))
    days = F.col("Processing_Time_Days")
    return fact.join(dates, "Date_Key").groupBy("Year", "Month", "Channel").agg(
        F.percentile_approx(days, 0.9, QUANTILE_ACCURACY).cast("double").alias("Approx_P90_Days"),
        F.count(days).alias("Non_Null_Rows"),
    )


def approx_clv_segments(fact: DataFrame) -> DataFrame:
    """High or low lifetime-value segment against an approximate median."""
    clv = fact.groupBy("Customer_Key").agg(exact_sum(F.col("Revenue_EUR")).alias("CLV_EUR"))
    median = clv.agg(F.percentile_approx("CLV_EUR", 0.5, QUANTILE_ACCURACY)).scalar()
    return clv.withColumn(
        "Segment", F.when(F.col("CLV_EUR") >= median, F.lit("High-CLV")).otherwise(F.lit("Low-CLV"))
    )
