"""Products by tax class, brand and joint purchase."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladenbuch import settings
from ladenbuch.functions import exact_sum, r2
from ladenbuch.functions.money import MONEY_SUM_TYPE
from ladenbuch.sources.intermediate import written

# About how many owned products, and how many shares between products, one task scores.
OWNED_ROWS, SHARE_ROWS = 200_000, 2_000_000
# Scores that are added up at once.
SCORE_CELLS = 1 << 20


def vat_by_tax_class(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Monthly VAT due at each product's own rate, against the flat rate booked on every sale.

    Sales are summed per month and SKU under both rates before the catalogue is
    joined, so the join is as small as the assortment.
    """
    def total(amount):
        return F.coalesce(F.sum(amount.try_cast(MONEY_SUM_TYPE)), F.lit(0).cast(MONEY_SUM_TYPE))

    net = F.col("Net_Total_Calc")
    sums = silver.groupBy(F.trunc("Date", "month").alias("Month"), "Product_SKU").agg(
        F.count(F.lit(1)).alias("_sales"), total(net).alias("_net"), total(F.col("VAT_Amount")).alias("_booked"),
        *[total(r2(net * F.lit(rate))).alias(f"_{name}") for name, rate in settings.VAT_RATES.items()],
    )
    reduced = catalog.groupBy("Product_SKU").agg(
        F.max(F.struct("Updated_At", (F.col("VAT_Class") == "reduced").alias("_r"))).getField("_r").alias("_is_reduced")
    )
    tax_class = F.when(F.col("_is_reduced"), F.lit("reduced")).otherwise(F.lit("standard"))
    due = F.when(F.col("_is_reduced"), F.col("_reduced")).otherwise(F.col("_standard"))
    classed = sums.join(reduced, "Product_SKU", "left").withColumn("Tax_Class", tax_class).withColumn("_due", due)
    return classed.groupBy("Month", "Tax_Class").agg(
        F.sum("_sales").alias("Sales"),
        F.sum("_net").cast("double").alias("Net_EUR"),
        F.sum("_booked").cast("double").alias("VAT_Booked_EUR"),
        F.sum("_due").cast("double").alias("VAT_Due_EUR"),
        (F.sum("_booked") - F.sum("_due")).cast("double").alias("Overbooked_EUR"),
    )


def order_baskets(silver: DataFrame) -> DataFrame:
    """Distinct sets of products (``_skus``, sorted) with the number of orders that hold exactly them.

    A set is never larger than the assortment.
    """
    lines = silver.where(F.col("Shipping_ID").isNotNull() & F.col("Product_SKU").isNotNull())
    return (
        lines.groupBy("Shipping_ID").agg(F.sort_array(F.collect_set("Product_SKU")).alias("_skus"))
        .groupBy("_skus").agg(F.count(F.lit(1)).alias("_orders"))
    )


def products_bought_together(silver: DataFrame) -> DataFrame:
    """Pairs of products in the same order, with how much more often than chance they meet (``Lift``).

    Orders with the same set of products are counted first and paired once.
    """
    baskets = order_baskets(silver)
    each = baskets.select(F.posexplode("_skus").alias("_pos", "SKU_A"), "_skus", "_orders")
    single = each.groupBy("SKU_A").agg(F.sum("_orders").alias("Orders_A"))
    later = F.expr("slice(_skus, _pos + 2, size(_skus))")
    pairs = each.select("SKU_A", F.explode(later).alias("SKU_B"), "_orders").groupBy("SKU_A", "SKU_B").agg(
        F.sum("_orders").alias("Orders_Together")
    )
    orders = baskets.agg(F.sum("_orders")).scalar().cast("double")
    return (
        pairs.join(single, "SKU_A")
        .join(single.select(F.col("SKU_A").alias("SKU_B"), F.col("Orders_A").alias("Orders_B")), "SKU_B")
        .select("SKU_A", "SKU_B", "Orders_Together", "Orders_A", "Orders_B",
                (F.col("Orders_Together") * orders / (F.col("Orders_A").cast("double") * F.col("Orders_B"))).alias("Lift"))
    )


def offer_candidates(owned: pa.Table, shares: pa.Table, offers: int) -> pa.Table:
    """The best-scored products of each customer, with all that rounding could still put among the first ``offers``.

    ``owned`` has ``Customer_Ref`` and ``_owned``; ``shares`` has ``_owned``, ``Product_SKU``
    and ``_share``, once per pair.
    """
    owned = owned.sort_by([("Customer_Ref", "ascending"), ("_owned", "ascending")])
    shares = shares.sort_by([("_owned", "ascending"), ("Product_SKU", "ascending")])
    customers, sources, skus = (pc.unique(c) for c in (owned["Customer_Ref"], shares["_owned"], shares["Product_SKU"]))

    def places(column: pa.ChunkedArray, among: pa.Array) -> np.ndarray:
        return pc.fill_null(pc.index_in(column, value_set=among), -1).to_numpy()

    customer, source, own = places(owned["Customer_Ref"], customers), places(owned["_owned"], sources), places(owned["_owned"], skus)
    offered, share = places(shares["Product_SKU"], skus), shares["_share"].to_numpy()
    begins = np.searchsorted(places(shares["_owned"], sources), np.arange(len(sources) + 1))
    sizes = np.where(source >= 0, begins[source + 1] - begins[source], 0)
    work = np.cumsum(np.bincount(customer, sizes, len(customers)) + len(skus)) // SCORE_CELLS
    cuts = np.r_[0, np.flatnonzero(np.diff(work)) + 1, len(customers)]
    found = []
    for first, last in zip(cuts[:-1], cuts[1:]):
        part = slice(*np.searchsorted(customer, [first, last]))
        row, size = customer[part] - first, sizes[part]
        each = np.repeat(begins[source[part]] - np.cumsum(size) + size, size) + np.arange(size.sum())
        cells = np.repeat(row, size) * len(skus) + offered[each]
        scores = np.bincount(cells, share[each], (last - first) * len(skus)).reshape(last - first, len(skus))
        held = own[part] >= 0
        scores[row[held], own[part][held]] = 0
        least = np.partition(scores, -offers, axis=1)[:, -offers, None] if len(skus) > offers else 0
        who, what = np.nonzero((scores > 0) & (scores >= least - 2e-9))
        found.append((who + first, what, scores[who, what]))
    who, what, scores = (np.concatenate(x) for x in zip(*found))
    return pa.table({"Customer_Ref": customers.take(pa.array(who)), "Product_SKU": skus.take(pa.array(what)), "Score": pa.array(scores, pa.float64())})


def upsell_offers(silver: DataFrame, low_value: DataFrame, offers: int = 5) -> DataFrame:
    """The products to offer each customer of ``low_value`` (``Customer_Ref``), best first.

    A product the customer does not own scores, for each one it owns, the share of that
    product's orders that also hold the offered one. The table of shares is as large as
    the assortment squared, whatever the number of sales. Customers are dealt into groups
    that meet the shares in one task, so of all their scores only the best are sent on. A
    large table of shares is dealt by offered product, which leaves every score whole.
    """
    pairs = products_bought_together(silver)
    shares = written(pairs.select(
        F.explode(F.array(
            F.struct(F.col("SKU_A").alias("_owned"), F.col("SKU_B").alias("Product_SKU"), (F.col("Orders_Together") / F.col("Orders_A")).alias("_share")),
            F.struct(F.col("SKU_B").alias("_owned"), F.col("SKU_A").alias("Product_SKU"), (F.col("Orders_Together") / F.col("Orders_B")).alias("_share")),
        )).alias("_s")
    ).select("_s.*"), "product-shares")
    customers = low_value.select("Customer_Ref").where(F.col("Customer_Ref").isNotNull()).distinct()
    bought = silver.where(F.col("Product_SKU").isNotNull()).select("Customer_Ref", F.col("Product_SKU").alias("_owned")).distinct()
    owned = written(bought.join(customers, "Customer_Ref"), "owned-products")
    groups, parts = 1 + owned.count() // OWNED_ROWS, 1 + shares.count() // SHARE_ROWS

    def dealt(column: str, among: int):
        return F.pmod(F.xxhash64(column), F.lit(among)).cast("int")

    def every(among: int):
        return F.explode(F.sequence(F.lit(0), F.lit(among - 1)))

    sides = [
        owned.withColumn("_group", dealt("Customer_Ref", groups)).withColumn("_part", every(parts)),
        shares.withColumn("_part", dealt("Product_SKU", parts)).withColumn("_group", every(groups)),
    ]

    def score(owned: pa.Table, shares: pa.Table) -> pa.Table:
        if not len(owned) or not len(shares):
            return pa.table({"Customer_Ref": pa.array([], pa.string()), "Product_SKU": pa.array([], pa.string()), "Score": pa.array([], pa.float64())})
        return offer_candidates(owned, shares, offers)

    scores = sides[0].groupBy("_group", "_part").cogroup(sides[1].groupBy("_group", "_part")).applyInArrow(
        score, "Customer_Ref string, Product_SKU string, Score double"
    ).withColumn("Score", F.round("Score", 9)).where("Score > 0")
    best = Window.partitionBy("Customer_Ref").orderBy(F.col("Score").desc(), "Product_SKU")
    return scores.withColumn("Offer_Rank", F.row_number().over(best)).where(F.col("Offer_Rank") <= offers).select(
        "Customer_Ref", "Offer_Rank", "Product_SKU", "Score"
    )


def brand_stockout_exposure(fact: DataFrame, tiers: DataFrame, dim_products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Products and revenue at stock-out risk per brand and category of the current catalogue."""
    newest = Window.partitionBy("Product_SKU").orderBy(
        F.col("Updated_At").desc(), F.col("Brand").asc_nulls_last(), F.col("Category").asc_nulls_last()
    )
    current = catalog.withColumn("_n", F.row_number().over(newest)).where("_n = 1").select("Product_SKU", "Brand", "Category")
    revenue = fact.groupBy("Product_Key").agg(exact_sum(F.col("Revenue_EUR")).alias("_revenue"))
    products = (
        dim_products.select("Product_Key", "Product_SKU")
        .join(current, "Product_SKU", "left")
        .join(tiers.select("Product_Key", "Risk_Tier"), "Product_Key", "left")
        .join(revenue, "Product_Key", "left")
    )
    at_risk = F.when(F.col("Risk_Tier").isin("Critical", "High"), F.col("_revenue"))
    return products.groupBy("Brand", "Category").agg(
        F.count(F.lit(1)).alias("Products"),
        F.count_if(F.col("Risk_Tier") == "Critical").alias("Critical_Products"),
        F.count_if(F.col("Risk_Tier") == "High").alias("High_Products"),
        exact_sum(F.col("_revenue")).alias("Revenue_EUR"),
        exact_sum(at_risk).alias("At_Risk_Revenue_EUR"),
    ).withColumn("At_Risk_Share_Pct", F.try_divide(F.col("At_Risk_Revenue_EUR") * 100.0, F.col("Revenue_EUR")))
