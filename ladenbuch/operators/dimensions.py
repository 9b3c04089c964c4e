"""The five dimensions of the star schema, built from silver sales alone.

Each member is a distinct natural key of silver (NULL is a member of its own),
described by its first silver row and numbered 1..N in the silver order of
those first rows. Master sources (CRM, catalogue, carrier feed) neither add nor
remove members; :mod:`ladenbuch.operators.quality` reports how many members
they lack.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladenbuch import settings
from ladenbuch.operators.keys import SILVER_ORDER_FIELDS, dense_index, first_seen


# Members and first-row attributes of the four dimensions drawn from sales rows.
MEMBER_SPECS = {
    "dim_customers": ("Customer_Ref", "Customer_Key", ["Customer_Hash", "City", "State_Full"]),
    "dim_products": ("Product_SKU", "Product_Key", []),
    "dim_stores": ("Store_Code", "Store_Key", ["City", "State_Full"]),
    "dim_logistics": ("Shipping_ID", "Logistics_Key", ["Processing_Time_Days", "Channel"]),
}
_ATTRS = ["Customer_Hash", "City", "State_Full", "Processing_Time_Days", "Channel"]


def sales_dimensions(silver: DataFrame, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Customer, product, store and shipment dimensions, numbered in one pass.

    The first-seen members of all four are stacked with the dimension name as
    the leading sort field, so a single range-partitioned numbering serves all
    of them; each dimension's keys then start at 1 by subtracting the first
    number of its block (a table of at most four rows).
    """
    names = names or list(MEMBER_SPECS)
    stacked = None
    for name in names:
        natural, _, attrs = MEMBER_SPECS[name]
        members = first_seen(silver, natural, attrs)
        members = members.select(
            F.lit(name).alias("_dim"),
            F.col(natural).cast("string").alias("_natural"),
            *[(F.col(a) if a in attrs else F.lit(None).cast(silver.schema[a].dataType)).alias(a) for a in _ATTRS],
            *[F.col(f"_first_{f}") for f in SILVER_ORDER_FIELDS],
        )
        stacked = members if stacked is None else stacked.unionByName(members)
    order = [F.col("_dim").asc()] + [F.col(f"_first_{f}").asc() for f in SILVER_ORDER_FIELDS]
    numbered = dense_index(stacked, order, "_n")
    # At most four rows: the first number of each dimension's block.
    starts = {r["_dim"]: r["_start"] for r in numbered.groupBy("_dim").agg(F.min("_n").alias("_start")).collect()}
    start_of = F.create_map(*[x for k, v in starts.items() for x in (F.lit(k), F.lit(v))]) if starts else None
    keyed = numbered.withColumn(
        "_key", (F.col("_n") - F.try_element_at(start_of, F.col("_dim")) + F.lit(1)).cast("int")
    ) if starts else numbered.withColumn("_key", F.lit(None).cast("int"))
    out = {}
    for name in names:
        natural, key, attrs = MEMBER_SPECS[name]
        dim = keyed.where(F.col("_dim") == name).select(
            F.col("_natural").alias(natural), *attrs, F.col("_key").cast("int").alias(key)
        )
        if name == "dim_logistics":
            delayed = F.coalesce(F.col("Processing_Time_Days") >= F.lit(settings.DELAY_DAYS), F.lit(False))
            dim = dim.withColumn("Is_Delayed", delayed).select(
                "Shipping_ID", "Processing_Time_Days", "Channel", "Is_Delayed", "Logistics_Key"
            )
        out[name] = dim
    return out


def dim_customers(silver: DataFrame) -> DataFrame:
    return sales_dimensions(silver, ["dim_customers"])["dim_customers"]


def dim_products(silver: DataFrame) -> DataFrame:
    return sales_dimensions(silver, ["dim_products"])["dim_products"]


def dim_stores(silver: DataFrame) -> DataFrame:
    """City and state of each store code's first sale (the delivery address of that sale)."""
    return sales_dimensions(silver, ["dim_stores"])["dim_stores"]


def dim_logistics(silver: DataFrame) -> DataFrame:
    return sales_dimensions(silver, ["dim_logistics"])["dim_logistics"]


def dim_date(silver: DataFrame) -> DataFrame:
    """Calendar attributes of each observed sale day, keyed 1..N in date order.

    Valid sale days lie in a fixed year range, so the distinct days are bounded
    by the calendar, not by the data; numbering them in one window is safe.
    """
    days = silver.select("Date").where(F.col("Date").isNotNull()).distinct()
    d = F.col("Date")
    return days.select(
        d,
        F.year(d).alias("Year"),
        F.quarter(d).alias("Quarter"),
        F.month(d).alias("Month"),
        F.date_format(d, "MMMM").alias("Month_Name"),
        F.weekofyear(d).alias("Week"),
        F.date_format(d, "EEEE").alias("Day_of_Week"),
        (F.weekday(d) >= 5).alias("Is_Weekend"),
        F.row_number().over(Window.orderBy(d)).cast("int").alias("Date_Key"),
    )


def flag_master_membership(dim: DataFrame, master: DataFrame, key: str) -> DataFrame:
    """Adds ``In_Master``: whether the member's natural key occurs in the master source.

    A left join to the master's distinct keys, so the dimension keeps every
    member and gains one column; the NULL member is never in a master.
    """
    known = master.select(key).where(F.col(key).isNotNull()).distinct().withColumn("In_Master", F.lit(True))
    return dim.join(known, key, "left").withColumn("In_Master", F.coalesce(F.col("In_Master"), F.lit(False)))
