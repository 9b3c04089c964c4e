"""People behind customer references, and the history of their data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladenbuch.functions import exact_sum, strip_space
from ladenbuch.functions.calendar import utc_day
from ladenbuch.functions.money import MONEY_SUM_TYPE
from ladenbuch.operators.graph import components


def duplicate_customers(crm: DataFrame, silver: DataFrame) -> DataFrame:
    """Each customer reference with the person it belongs to and that person's revenue.

    References that ever had the same e-mail address (in lower case, without
    surrounding white space) are one person, over any number of steps. All
    references of an address are linked to its smallest one only, so an address
    shared by very many references costs no more than its rows.
    """
    email = F.lower(strip_space(F.col("Email")))
    known = crm.select("Customer_Ref", email.alias("_email")).where(F.col("_email") != "").distinct()
    least = known.groupBy("_email").agg(F.min("Customer_Ref").alias("b"))
    links = known.join(least, "_email").select(F.col("Customer_Ref").alias("a"), "b").where("a <> b")
    revenue = silver.groupBy("Customer_Ref").agg(exact_sum(F.col("Revenue_EUR")).alias("_revenue"))
    placed = (
        crm.select("Customer_Ref").distinct()
        .join(components(links).withColumnRenamed("node", "Customer_Ref"), "Customer_Ref", "left")
        .withColumn("Person_Ref", F.coalesce("component", "Customer_Ref"))
        .join(revenue, "Customer_Ref", "left")
    )
    people = placed.groupBy("Person_Ref").agg(
        F.count(F.lit(1)).alias("Person_Refs"), exact_sum(F.col("_revenue")).alias("Person_Revenue_EUR")
    )
    return placed.select("Customer_Ref", "Person_Ref").join(people, "Person_Ref").select(
        "Customer_Ref", "Person_Ref", "Person_Refs", "Person_Revenue_EUR"
    )


ADDRESS_AND_TIER = ["Loyalty_Tier", "City", "State", "Postal_Code"]


def _versions(days: DataFrame) -> DataFrame:
    """Versions from one row per customer and ``Valid_From`` day: days without a change start none."""
    in_order = Window.partitionBy("Customer_Ref").orderBy("Valid_From")
    values = F.struct(*ADDRESS_AND_TIER)
    changed = ~values.eqNullSafe(F.lag(values).over(in_order))
    starts = days.withColumn("_changed", changed).where("_changed").drop("_changed")
    return starts.select(
        "Customer_Ref", "Valid_From", F.date_sub(F.lead("Valid_From").over(in_order), 1).alias("Valid_To"), *ADDRESS_AND_TIER
    )


def customer_versions(crm: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Each customer's loyalty tier and address over time, one row per version; the current one has no ``Valid_To``.

    Of a customer's rows of one UTC day only the last counts. With a ``stored`` history,
    the export adds the days after the start of each customer's current version: closed
    versions stay as they are, and the current one is closed where a new one follows.
    """
    # The smallest of equally late values wins, a missing one last.
    ties = [c for name in ADDRESS_AND_TIER for c in (F.col(name).isNull().alias(f"_no_{name}"), F.col(name))]
    last = F.min(F.struct((-F.unix_micros("Updated_At")).alias("_age"), *ties)).alias("_last")
    days = crm.groupBy("Customer_Ref", utc_day(F.col("Updated_At")).alias("Valid_From")).agg(last).select(
        "Customer_Ref", "Valid_From", *[F.col(f"_last.{name}").alias(name) for name in ADDRESS_AND_TIER]
    )
    if stored is None:
        return _versions(days)
    current = stored.where(F.col("Valid_To").isNull()).select("Customer_Ref", F.col("Valid_From").alias("_since"))
    later = days.join(current, "Customer_Ref", "left").where(F.col("_since").isNull() | (F.col("Valid_From") > F.col("_since")))
    return _versions(stored.drop("Valid_To").unionByName(later.drop("_since")))


def credited_versions(versions: DataFrame, silver: DataFrame) -> DataFrame:
    """``versions`` with the sales and revenue of the days they were in force; the first one takes earlier sales too.

    Sales are summed per customer and day before they meet the versions.
    """
    daily = silver.where(F.col("Customer_Ref").isNotNull()).groupBy("Customer_Ref", "Date").agg(
        F.count(F.lit(1)).alias("_sales"), F.sum(F.col("Revenue_EUR").try_cast(MONEY_SUM_TYPE)).alias("_revenue")
    )
    first = F.min("Valid_From").over(Window.partitionBy("Customer_Ref"))
    spans = versions.withColumn("_from", F.when(F.col("Valid_From") > first, F.col("Valid_From"))).alias("v")
    in_force = (
        (F.col("v.Customer_Ref") == F.col("d.Customer_Ref"))
        & (F.col("_from").isNull() | (F.col("Date") >= F.col("_from")))
        & (F.col("Valid_To").isNull() | (F.col("Date") <= F.col("Valid_To")))
    )
    return spans.join(daily.alias("d"), in_force, "left").groupBy(
        "v.Customer_Ref", "Valid_From", "Valid_To", *ADDRESS_AND_TIER
    ).agg(
        F.coalesce(F.sum("_sales"), F.lit(0)).alias("Sales"),
        F.coalesce(F.sum("_revenue").cast("double"), F.lit(0.0)).alias("Revenue_EUR"),
    )
