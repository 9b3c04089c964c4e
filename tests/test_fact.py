"""Surrogate key lookup under a hot NULL key, against a brute-force null-safe join."""

import re

from pyspark.sql import functions as F

from ladenbuch.operators.fact import FACT_COLUMNS, attach_key, fact_sales


def test_salted_lookup_matches_null_safe_join(spark):
    # Made-up keys: a third of the rows lack the natural key; one non-NULL key is also hot.
    rows = [(f"T{i}", None if i % 3 == 0 else ("K0" if i % 3 == 1 else f"K{i % 17}")) for i in range(3000)]
    rows.append((None, None))
    facts = spark.createDataFrame(rows, "Transaction_ID string, Nat string")
    dim = spark.createDataFrame([(None, 1), ("K0", 2)] + [(f"K{i}", 10 + i) for i in range(1, 17)],
                                "Nat string, Key int")
    got = attach_key(facts, dim, "Nat", "Key", buckets=8)
    brute = facts.alias("f").join(dim.alias("d"), F.col("f.Nat").eqNullSafe(F.col("d.Nat")), "left").select(
        "f.Transaction_ID", "f.Nat", "d.Key")
    assert got.count() == facts.count()
    assert got.select("Transaction_ID", "Nat", "Key").exceptAll(brute).count() == 0
    assert brute.exceptAll(got.select("Transaction_ID", "Nat", "Key")).count() == 0
    assert got.where(F.col("Key").isNull()).count() == 0


def test_measures_are_shuffled_once(spark):
    # Made-up sales; one transaction has no ID and one customer is missing.
    rest = [c for c in FACT_COLUMNS if not c.endswith("_Key") and c != "Transaction_ID"]
    natural = {"Customer_Ref": "Customer_Key", "Product_SKU": "Product_Key", "Store_Code": "Store_Key", "Shipping_ID": "Logistics_Key", "Date": "Date_Key"}
    rows = [("T1", "a", "a", "a", "a", "a"), ("T2", None, "b", "a", "b", "a"), (None, "a", "b", "b", "c", "b")]
    silver = spark.createDataFrame(rows, ["Transaction_ID", *natural]).withColumns({c: F.coalesce("Transaction_ID", F.lit("-")) for c in rest})
    dims = [
        spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), (None, 4)], f"{name} string, {key} int") for name, key in natural.items()
    ]
    limits = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.debug.maxToStringFields": "100"}
    before = {name: spark.conf.get(name) for name in limits}
    try:
        for name, value in limits.items():
            spark.conf.set(name, value)
        customers, products, stores, shipments, dates = dims
        fact = fact_sales(silver, customers, products, stores, dates, shipments, buckets=4)
        plan = fact._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        got = {tuple(r) for r in fact.select("Transaction_ID", *natural.values(), "Revenue_EUR").collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert got == {("T1", 1, 1, 1, 1, 1, "T1"), ("T2", 4, 2, 1, 2, 1, "T2"), (None, 1, 2, 2, 3, 2, "-")}
    assert len(re.findall(r"\) Exchange\nInput \[\d+\]: \[[^\]]*Revenue_EUR", plan)) == 1
