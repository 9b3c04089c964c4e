"""Tables behind the management report and its dashboard.

Shares of a total use the total as a scalar subquery, evaluated once, rather
than joining every row to a one-row table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladenbuch import settings
from ladenbuch.functions import exact_mean, exact_sum, r2
from ladenbuch.functions.money import MONEY_SUM_TYPE
from ladenbuch.operators.fact import with_shipments
from ladenbuch.operators.reference import latest_catalog


def oos_risk_tiers(inventory: DataFrame) -> DataFrame:
    """Each product's worst short/long demand ratio and its risk tier and action."""
    ratio = F.when(F.col("MA_30d") != 0, F.col("MA_7d") / F.col("MA_30d"))
    worst = inventory.groupBy("Product_Key").agg(F.max(ratio).alias("Max_Ratio"))
    tier = (
        F.when(F.col("Max_Ratio") > F.lit(settings.CRITICAL_SPIKE_RATIO), F.lit("Critical"))
        .when(F.col("Max_Ratio") > F.lit(settings.OOS_SPIKE_RATIO), F.lit("High"))
        .otherwise(F.lit("Normal"))
    )
    action = (
        F.when(F.col("Risk_Tier") == "Critical", F.lit("Emergency reorder"))
        .when(F.col("Risk_Tier") == "High", F.lit("Scheduled reorder"))
        .otherwise(F.lit("Monitor weekly"))
    )
    return worst.withColumn("Risk_Tier", tier).withColumn("Action", action)


def replenishment_orders(
    inventory: DataFrame, tiers: DataFrame, dim_products: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Reorder quantity for every flagged product-day: batch size capped by demand x safety."""
    current = latest_catalog(catalog).select("Product_SKU", "Reorder_Qty")
    safety = F.when(F.col("Risk_Tier") == "Critical", F.lit(settings.SAFETY_FACTOR_CRITICAL)).otherwise(
        F.lit(settings.SAFETY_FACTOR_DEFAULT)
    )
    flagged = inventory.where(F.col("OOS_Risk")).select("Product_Key", "Date_Key", "MA_30d")
    out = (
        flagged.join(tiers.select("Product_Key", "Risk_Tier"), "Product_Key", "left")
        .join(dim_products.select("Product_Key", "Product_SKU"), "Product_Key", "left")
        .join(current, "Product_SKU", "left")
        .withColumn("Safety_Factor", safety)
    )
    need = F.col("MA_30d") * F.col("Safety_Factor")
    return out.select(
        "Product_Key", "Date_Key", "Product_SKU", "MA_30d", "Reorder_Qty", "Safety_Factor",
        F.least(F.col("Reorder_Qty").cast("double"), need).alias("Order_Qty"),
    )


def priority_reorder_top(
    fact: DataFrame, inventory: DataFrame, dim_products: DataFrame, k: int = 50
) -> DataFrame:
    """The ``k`` highest-revenue products among those with a risk signal, ranked 1..k."""
    flagged = inventory.where(F.col("OOS_Risk")).select("Product_Key").distinct()
    revenue = fact.groupBy("Product_Key").agg(exact_sum(F.col("Revenue_EUR")).alias("Revenue_EUR"))
    top = (
        revenue.join(flagged, "Product_Key", "left_semi")
        .orderBy(F.col("Revenue_EUR").desc(), F.col("Product_Key").asc())
        .limit(k)
    )
    # At most k rows remain, so numbering them in one window is bounded.
    rank = F.row_number().over(Window.orderBy(F.col("Revenue_EUR").desc(), F.col("Product_Key").asc()))
    return (
        top.withColumn("Priority_Rank", rank.cast("int"))
        .join(dim_products.select("Product_Key", "Product_SKU"), "Product_Key", "left")
        .select("Priority_Rank", "Product_Key", "Product_SKU", "Revenue_EUR")
    )


def processing_time_stats(fact: DataFrame, alerts: DataFrame, p90: DataFrame) -> DataFrame:
    days = F.col("Processing_Time_Days")
    alert_count = alerts.agg(F.count(F.lit(1))).scalar()
    return fact.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.avg(days).alias("Avg_Days"),
        F.min(days).alias("Min_Days"),
        F.max(days).alias("Max_Days"),
    ).select(
        p90.select("P90_Days").scalar().alias("P90_Days"),
        alert_count.alias("Alert_Count"),
        F.try_divide(alert_count * F.lit(100.0), F.col("_rows").cast("double")).alias("Alert_Share_Pct"),
        "Avg_Days", "Min_Days", "Max_Days",
    )


def alerts_by_channel(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("Channel").agg(F.count(F.lit(1)).alias("Alert_Count"))


def _share(part: str, total) -> F.Column:
    return F.try_divide(F.col(part) * F.lit(100.0), total)


def revenue_by_channel(fact: DataFrame) -> DataFrame:
    total = fact.agg(exact_sum(F.col("Revenue_EUR"))).scalar()
    return fact.groupBy("Channel").agg(
        exact_sum(F.col("Revenue_EUR")).alias("Revenue_EUR"),
        F.count(F.lit(1)).alias("Orders"),
        F.sum("Return_Status").alias("_returns"),
    ).select(
        "Channel", "Revenue_EUR", _share("Revenue_EUR", total).alias("Revenue_Share_Pct"), "Orders",
        F.try_divide(F.col("_returns") * F.lit(100.0), F.col("Orders").cast("double")).alias("Return_Rate_Pct"),
    )


def revenue_by_payment(fact: DataFrame) -> DataFrame:
    total = fact.agg(exact_sum(F.col("Revenue_EUR"))).scalar()
    return fact.groupBy("Payment_Method").agg(
        exact_sum(F.col("Revenue_EUR")).alias("Revenue_EUR"),
        F.count(F.lit(1)).alias("Orders"),
    ).select("Payment_Method", "Revenue_EUR", _share("Revenue_EUR", total).alias("Revenue_Share_Pct"), "Orders")


def wholesale_mix(fact: DataFrame) -> DataFrame:
    totals = fact.agg(exact_sum(F.col("Revenue_EUR")).alias("r"), F.count(F.lit(1)).alias("n"))
    total_rev = totals.select("r").scalar()
    total_rows = totals.select(F.col("n").cast("double")).scalar()
    return fact.groupBy("Is_Wholesale").agg(
        exact_sum(F.col("Revenue_EUR")).alias("Revenue_EUR"),
        F.count(F.lit(1)).alias("Orders"),
    ).select(
        "Is_Wholesale", "Revenue_EUR", _share("Revenue_EUR", total_rev).alias("Revenue_Share_Pct"),
        "Orders", _share("Orders", total_rows).alias("Order_Share_Pct"),
    )


def processing_time_histogram(fact: DataFrame, dim_logistics: DataFrame) -> DataFrame:
    """Sales per shipment processing days and delay flag.

    Sales are counted per shipment key before the join, so the join is
    dimension-sized and a hot key (the missing-shipment member) arrives as one
    row per input partition.
    """
    ships = dim_logistics.select("Logistics_Key", "Processing_Time_Days", "Is_Delayed")
    per_key = fact.groupBy("Logistics_Key").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_key.join(ships, "Logistics_Key")
        .groupBy("Processing_Time_Days", "Is_Delayed")
        .agg(F.sum("_n").alias("Sales"))
    )


def feedback_histogram(fact: DataFrame) -> DataFrame:
    return fact.groupBy("Customer_Feedback").agg(F.count(F.lit(1)).alias("Sales"))


def geo_rollup(fact: DataFrame, dim_stores: DataFrame) -> DataFrame:
    """National, state, city and store totals of the store hierarchy."""
    stores = dim_stores.select("Store_Key", "State_Full", "City", "Store_Code")
    # Exact per-store partial sums first: the roll-up then works on one row per store.
    per_store = fact.groupBy("Store_Key").agg(
        F.sum(F.col("Revenue_EUR").try_cast(MONEY_SUM_TYPE)).alias("_rev"),
        F.count("Transaction_ID").alias("_orders"),
    )
    rolled = (
        per_store.join(stores, "Store_Key")
        .rollup("State_Full", "City", "Store_Code")
        .agg(
            F.coalesce(F.sum("_rev").cast("double"), F.lit(0.0)).alias("Revenue_EUR"),
            F.coalesce(F.sum("_orders"), F.lit(0)).alias("Orders"),
            F.grouping_id().alias("_gid"),
        )
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("store"))
        .when(F.col("_gid") == 1, F.lit("city"))
        .when(F.col("_gid") == 3, F.lit("state"))
        .otherwise(F.lit("national"))
    )
    return rolled.select(level.alias("Level"), "State_Full", "City", "Store_Code", "Revenue_EUR", "Orders")


def filtered_kpis_cube(fact: DataFrame, dim_customers: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue, orders, mean order and returns for every slice of state, channel, year, wholesale."""
    # Exact partial measures per customer, year, channel and flag first; the
    # customer join and the cube then work on far fewer rows, and a hot customer
    # key arrives pre-aggregated.
    per_customer = fact.join(F.broadcast(dim_date.select("Date_Key", "Year")), "Date_Key").groupBy(
        "Customer_Key", "Year", "Channel", "Is_Wholesale"
    ).agg(
        F.sum(F.col("Revenue_EUR").try_cast(MONEY_SUM_TYPE)).alias("_rev"),
        F.count("Revenue_EUR").alias("_rev_n"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum("Return_Status").alias("_ret"),
    )
    joined = per_customer.join(dim_customers.select("Customer_Key", "State_Full"), "Customer_Key")
    dims = ["State_Full", "Channel", "Year", "Is_Wholesale"]
    cubed = joined.cube(*dims).agg(
        F.coalesce(F.sum("_rev").cast("double"), F.lit(0.0)).alias("Revenue_EUR"),
        F.sum("_rows").alias("Orders"),
        F.try_divide(F.sum("_rev").cast("double"), F.sum("_rev_n").cast("double")).alias("Avg_Order_EUR"),
        F.coalesce(F.sum("_ret"), F.lit(0)).cast("long").alias("Returns"),
        *[F.grouping(d).cast("boolean").alias(f"_all_{d}") for d in dims],
    )
    return cubed.select(
        *dims,
        F.col("_all_State_Full").alias("All_State"),
        F.col("_all_Channel").alias("All_Channel"),
        F.col("_all_Year").alias("All_Year"),
        F.col("_all_Is_Wholesale").alias("All_Wholesale"),
        "Revenue_EUR", "Orders", "Avg_Order_EUR", "Returns",
    )


def executive_kpis(
    fact: DataFrame, oos_count: DataFrame, quadrants: DataFrame, uplift_totals: DataFrame
) -> DataFrame:
    """One-row executive summary; the analytical figures enter as scalar subqueries."""
    spend = r2(F.col("Total_Revenue_EUR") * F.lit(settings.SIMULATED_SPEND_SHARE))
    base = fact.agg(
        exact_sum(F.col("Revenue_EUR")).alias("Total_Revenue_EUR"),
        F.count(F.lit(1)).alias("Orders"),
        exact_mean(F.col("Revenue_EUR")).alias("Avg_Order_EUR"),
        F.coalesce(F.sum("Return_Status"), F.lit(0)).cast("long").alias("Returns"),
        F.avg("Processing_Time_Days").alias("Avg_Processing_Days"),
        exact_sum(F.when(F.col("Is_Wholesale"), F.col("Revenue_EUR"))).alias("_wholesale"),
        F.avg("Customer_Feedback").alias("Avg_Feedback"),
    )
    return base.select(
        "Total_Revenue_EUR", "Orders", "Avg_Order_EUR", "Returns",
        F.try_divide(F.col("Returns") * F.lit(100.0), F.col("Orders").cast("double")).alias("Return_Rate_Pct"),
        "Avg_Processing_Days",
        oos_count.select("Flagged_Products").scalar().alias("At_Risk_Products"),
        r2(F.try_divide(F.col("Total_Revenue_EUR"), spend)).alias("ROAS"),
        quadrants.agg(F.avg("CLV_EUR")).scalar().alias("Avg_CLV_EUR"),
        F.try_divide(F.col("_wholesale") * F.lit(100.0), F.col("Total_Revenue_EUR")).alias(
            "Wholesale_Revenue_Share_Pct"
        ),
        "Avg_Feedback",
        uplift_totals.select("Total_Uplift_EUR").scalar().alias("Uplift_Target_EUR"),
    )


def revenue_per_store_area(fact: DataFrame, dim_stores: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue and orders per store code with the store master's name, city, type and floor area.

    Revenue per square metre is NULL where the area is unknown or zero (the web
    store has none); store codes missing from the master keep their sales with
    NULL master attributes.
    """
    per_store = (
        fact.select("Store_Key", "Revenue_EUR", "Transaction_ID")
        .join(dim_stores.select("Store_Key", "Store_Code"), "Store_Key")
        .groupBy("Store_Code")
        .agg(exact_sum(F.col("Revenue_EUR")).alias("Revenue_EUR"), F.count("Transaction_ID").alias("Orders"))
    )
    master = stores.select(
        "Store_Code", "Store_Name", F.col("City").alias("Store_City"), "Store_Type", "Floor_Area_M2"
    )
    area = F.col("Floor_Area_M2").cast("double")
    return per_store.join(master, "Store_Code", "left").select(
        "Store_Code", "Store_Name", "Store_City", "Store_Type", "Floor_Area_M2", "Revenue_EUR", "Orders",
        F.when(area > 0, F.col("Revenue_EUR") / area).alias("Revenue_per_m2"),
    )


def shipment_cost_per_sale(fact: DataFrame, dim_logistics: DataFrame, events: DataFrame) -> DataFrame:
    """Carrier cost per sales channel: each shipment's cost shared equally by its sales.

    A shipment's cost is repeated on its events, so one value per shipment is
    taken; shipments the carrier feed never reports carry no cost and are
    counted apart.
    """
    cost = events.groupBy(F.col("Shipping_ID").alias("_ship")).agg(F.max("Cost_EUR").alias("_cost"))
    sales = with_shipments(
        fact.select("Transaction_ID", "Channel", "Revenue_EUR", "Logistics_Key"),
        dim_logistics, dim_logistics.select("Logistics_Key", "Shipping_ID"),
    )
    # Sales without a shipping ID share no shipment and match no cost; giving each a
    # key of its own (a NUL-prefixed text no ID can equal) keeps them off one task.
    own_key = F.concat(F.lit("\u0000"), F.coalesce(F.col("Transaction_ID"), F.lit("")))
    sales = sales.withColumn("_ship", F.coalesce(F.col("Shipping_ID"), own_key))
    per_shipment = sales.groupBy("_ship").agg(F.count(F.lit(1)).alias("_lines"))
    shared = (
        sales.join(per_shipment, "_ship", "left")
        .join(cost, "_ship", "left")
        .withColumn("_share", F.col("_cost") / F.col("_lines"))
    )
    out = shared.groupBy("Channel").agg(
        F.count(F.lit(1)).alias("Sales"),
        F.count_distinct("Shipping_ID").alias("Shipments"),
        F.count_if(F.col("_cost").isNull()).alias("Sales_Without_Carrier_Cost"),
        F.sum(F.col("_share").try_cast("decimal(38,10)")).cast("double").alias("Carrier_Cost_EUR"),
        exact_sum(F.col("Revenue_EUR")).alias("Revenue_EUR"),
    )
    costed = F.col("Sales") - F.col("Sales_Without_Carrier_Cost")
    return out.select(
        "Channel", "Sales", "Shipments", "Sales_Without_Carrier_Cost", "Carrier_Cost_EUR",
        F.try_divide(F.col("Carrier_Cost_EUR"), costed.cast("double")).alias("Cost_per_Sale_EUR"),
        F.try_divide(F.col("Carrier_Cost_EUR") * F.lit(100.0), F.col("Revenue_EUR")).alias("Cost_Share_of_Revenue_Pct"),
    )


def basket_size_by_channel(fact: DataFrame, dim_logistics: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Orders, mean lines and mean basket value per month and channel.

    An order is a shipment: the sales sharing a shipping ID. Each order is dated
    by its first sale day and takes the channel of its first line (the shipment
    dimension's). Sales without a shipping ID form no order. Lines and revenue
    are summed per shipment key first, so the joins are dimension-sized.
    """
    per_order = fact.groupBy("Logistics_Key").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.col("Revenue_EUR").try_cast(MONEY_SUM_TYPE)).alias("_rev"),
        F.min("Date_Key").alias("Date_Key"),
    )
    orders = per_order.join(
        dim_logistics.where(F.col("Shipping_ID").isNotNull()).select("Logistics_Key", "Channel"), "Logistics_Key"
    ).join(F.broadcast(dim_date.select("Date_Key", F.trunc("Date", "month").alias("Month"))), "Date_Key")
    return orders.groupBy("Month", "Channel").agg(
        F.count(F.lit(1)).alias("Orders"),
        F.avg("_lines").alias("Avg_Lines"),
        (F.coalesce(F.sum("_rev"), F.lit(0)).cast("double") / F.count(F.lit(1))).alias("Avg_Basket_EUR"),
    )
