"""The sales fact: one row per silver transaction with five surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladenbuch import settings

FACT_COLUMNS = [
    "Transaction_ID", "Date_Key", "Customer_Key", "Product_Key", "Store_Key", "Logistics_Key",
    "Quantity", "Unit_Price_EUR", "Net_Price_EUR", "Net_Total_Calc", "VAT_Amount",
    "Gross_Total_Calc", "Revenue_EUR", "Discount_Rate", "Tax_Rate_MwSt", "Return_Status",
    "Is_Wholesale", "Customer_Feedback", "Payment_Method", "Lead_Source", "Channel",
    "Postal_Code_Clean", "Processing_Time_Days", "Customer_Hash",
]


def attach_key(
    rows: DataFrame,
    dim: DataFrame,
    natural: str,
    surrogate: str,
    buckets: int,
    spread_by: str = "Transaction_ID",
    broadcast: bool = False,
) -> DataFrame:
    """Left-joins ``rows`` to ``dim`` on ``natural``, a NULL key matching the NULL member.

    All rows with a NULL key would meet in one task of a hash join. They are
    spread over ``buckets`` salt values instead, and the single NULL member is
    copied once per bucket, so the hot key costs ``buckets`` dimension rows.
    Other hot keys are left to adaptive skew-join splitting.
    """
    missing = F.col(natural).isNull()
    keyed_dim = dim.select(
        missing.alias("_k_missing"),
        F.coalesce(F.col(natural), F.lit("")).alias("_k_text"),
        F.explode(
            F.when(missing, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
        ).alias("_k_salt"),
        F.col(surrogate),
    )
    if broadcast:
        keyed_dim = F.broadcast(keyed_dim)
    keyed_rows = rows.withColumns(
        {
            "_k_missing": missing,
            "_k_text": F.coalesce(F.col(natural), F.lit("")),
            "_k_salt": F.when(missing, F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets))).otherwise(
                F.lit(0)
            ).cast("int"),
        }
    )
    return keyed_rows.join(keyed_dim, ["_k_missing", "_k_text", "_k_salt"], "left").drop(
        "_k_missing", "_k_text", "_k_salt"
    )


def with_shipments(sales: DataFrame, dim_logistics: DataFrame, shipments: DataFrame, buckets: int | None = None) -> DataFrame:
    """Joins ``sales`` to ``shipments``, rows of ``dim_logistics`` with their ``Logistics_Key`` and ``Shipping_ID``.

    All sales without a shipping ID have the key of one member. They are spread over
    ``buckets`` salt values, with a copy of that member for each.
    """
    buckets = buckets or settings.salt_buckets(sales.sparkSession)
    unshipped = dim_logistics.where(F.col("Shipping_ID").isNull()).agg(F.min("Logistics_Key")).scalar()
    salt = F.when(F.col("Logistics_Key") == unshipped, F.pmod(F.xxhash64("Transaction_ID"), F.lit(buckets)).cast("int"))
    every = F.when(F.col("Shipping_ID").isNull(), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    return (
        sales.withColumn("_salt", F.coalesce(salt, F.lit(0)))
        .join(shipments.withColumn("_salt", F.explode(every)), ["Logistics_Key", "_salt"])
        .drop("_salt")
    )


def fact_sales(
    silver: DataFrame,
    dim_customers: DataFrame,
    dim_products: DataFrame,
    dim_stores: DataFrame,
    dim_date: DataFrame,
    dim_logistics: DataFrame,
    buckets: int = 32,
) -> DataFrame:
    """Resolves the five surrogate keys and projects the fact columns.

    The keys are looked up for the natural keys alone and then joined to the sales by
    their transaction, which silver holds once. So the measures are shuffled once, however
    many dimensions are too large to broadcast. The date dimension is bounded by the
    calendar and is broadcast.
    """
    keys = silver.select(F.col("Transaction_ID").alias("_id"), "Product_SKU", "Store_Code", "Customer_Ref", "Shipping_ID")
    for dim, natural, surrogate in [
        (dim_products, "Product_SKU", "Product_Key"),
        (dim_stores, "Store_Code", "Store_Key"),
        (dim_customers, "Customer_Ref", "Customer_Key"),
        (dim_logistics, "Shipping_ID", "Logistics_Key"),
    ]:
        keys = attach_key(keys, dim, natural, surrogate, buckets, spread_by="_id").drop(natural)
    dates = F.broadcast(dim_date.select("Date", "Date_Key"))
    sales = silver.join(dates, "Date", "left")
    return sales.join(keys, F.col("Transaction_ID").eqNullSafe(F.col("_id"))).select(*FACT_COLUMNS)
