"""Erasing customers who have long been inactive, while all sales figures stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladenbuch import settings
from ladenbuch.functions import joined_texts, separated_texts, utc_day
from ladenbuch.functions.pseudonym import customer_hash
from ladenbuch.plans.gold import build_gold_from_silver
from ladenbuch.sources import TableStore


def inactive_customers(silver: DataFrame, crm: DataFrame, web: DataFrame, active_since: str) -> DataFrame:
    """References whose last sale, web event and sign-up all lie before the day ``active_since``."""
    ref = F.col("Customer_Ref")
    activity = silver.select(ref, F.col("Date").alias("_day")).unionByName(
        web.select(ref, utc_day(F.col("Event_Time")).alias("_day"))
    ).unionByName(crm.select(ref, F.col("Signup_Date").alias("_day")))
    last = activity.where(ref.isNotNull()).groupBy("Customer_Ref").agg(F.max("_day").alias("_last"))
    return last.where(F.col("_last") < F.to_date(F.lit(active_since))).select("Customer_Ref")


def without_references(rows: DataFrame, erased: DataFrame, day: Column, active_since: str) -> DataFrame:
    """``rows`` with ``Erased``, and no ``Customer_Ref`` where it is one of ``erased``.

    A row whose own ``day`` is not before ``active_since`` shows that its customer is active,
    and one without a reference has none to erase. Only the others are looked up, with their
    texts shuffled as one.
    """
    settled = F.col("Customer_Ref").isNull() | F.coalesce(day >= F.to_date(F.lit(active_since)), F.lit(False))
    texts = [f.name for f in rows.schema if f.dataType.simpleString() == "string" and f.name != "Customer_Ref"]
    looked_up = rows.where(~settled).withColumn("_texts", joined_texts(texts)).drop(*texts)
    marked = looked_up.join(erased.select("Customer_Ref", F.lit(True).alias("_hit")), "Customer_Ref", "left")
    hit = F.col("_hit").isNotNull()
    checked = marked.withColumn("Erased", hit).withColumn("Customer_Ref", F.when(~hit, F.col("Customer_Ref")))
    kept = rows.where(settled).withColumn("Erased", F.lit(False))
    return kept.unionByName(separated_texts(checked, "_texts", texts).select(*rows.columns, "Erased"))


def erase_inactive_customers(
    spark: SparkSession, silver: DataFrame, crm: DataFrame, web: DataFrame, active_since: str, database: str = "ladenbuch_erased"
) -> DataFrame:
    """Writes silver, CRM, web events, dimensions and fact without the inactive customers; returns silver.

    The catalog names of ``database`` resolve to the new versions. Version folders
    of earlier runs are left to the retention rules of the storage, as for every table.
    """
    store = TableStore(spark, database=database)
    erased = inactive_customers(silver, crm, web, active_since).persist()  # never stored: it names those to forget
    try:
        marked = without_references(silver, erased, F.col("Date"), active_since)
        nobody = customer_hash(F.lit(None).cast("string"), settings.pseudonym_salt(spark))
        marked = marked.withColumn("Customer_Hash", F.when(F.col("Erased"), nobody).otherwise(F.col("Customer_Hash")))
        written = store.write_many({
            "silver_sales": marked,
            "crm_customers": crm.join(erased, "Customer_Ref", "left_anti"),
            "web_traffic": without_references(web, erased, utc_day(F.col("Event_Time")), active_since).drop("Erased"),
        })
    finally:
        erased.unpersist()
    build_gold_from_silver(spark, written["silver_sales"], store)
    return written["silver_sales"]
