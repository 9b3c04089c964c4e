"""Customer history, churn, erasure and transfers on small made-up rows and by their laws."""

from datetime import date, datetime, timezone

import pyarrow as pa
from pyspark.sql import functions as F

from ladenbuch import jobs
from ladenbuch.operators import assortment, people, stock


def test_transfers_match_units_from_the_front_of_both_lines(spark):
    rows = [("S", "A", 0, 5), ("S", "B", 0, 2), ("S", "C", 4, 0), ("S", "D", 3, 0),  # as many spare as needed
            ("T", "A", 0, 9), ("T", "B", 2, 2), ("U", "A", 0, 1), ("U", "B", 9, 0), ("U", "C", 9, 0)]
    found = stock.transfers(spark.createDataFrame(rows, "Product_SKU string, Store_Code string, Stock long, Target long"))
    assert sorted(tuple(r) for r in found.collect()) == [("S", "C", "A", 4), ("S", "D", "A", 1), ("S", "D", "B", 2), ("U", "B", "A", 1)]


CRM = "Customer_Ref string, Loyalty_Tier string, City string, State string, Postal_Code string, Updated_At timestamp"


def _on(day: int, hour: int = 0) -> datetime:
    return datetime(2025, 1, day, hour, tzinfo=timezone.utc)


def test_a_later_export_closes_the_current_version_only(spark, scratch_dir):
    first = [("a", "Basic", "Köln", None, "1", _on(1)), ("a", "Gold", "Köln", None, "1", _on(5)), ("b", "Basic", None, None, None, _on(2))]
    later = [("a", "Gold", "Köln", None, "1", _on(7)), ("a", "Gold", "Bonn", None, "1", _on(9, 3)), ("a", "Basic", "Ulm", None, "1", _on(9, 2)),
             ("c", None, "Ulm", None, "1", _on(3)), ("c", "Basic", "Ulm", None, "1", _on(3))]
    stored = people.customer_versions(spark.createDataFrame(first, CRM))
    stored.write.parquet(f"{scratch_dir}/stored")
    whole = spark.createDataFrame(first + later, CRM)
    updated = people.customer_versions(whole, spark.read.parquet(f"{scratch_dir}/stored")).collect()
    assert sorted(updated, key=str) == sorted(people.customer_versions(whole).collect(), key=str)
    assert sorted(((r["Customer_Ref"], r["Valid_From"].day, r["Valid_To"] and r["Valid_To"].day, r["Loyalty_Tier"], r["City"]) for r in updated), key=str) == [
        ("a", 1, 4, "Basic", "Köln"), ("a", 5, 8, "Gold", "Köln"), ("a", 9, None, "Gold", "Bonn"),
        ("b", 2, None, "Basic", None), ("c", 3, None, "Basic", "Ulm")]


def test_churn_model_ranks_customers_and_knows_how_sure_it_is(spark, sf001):
    scored = jobs.churn_risk(spark, sf001).toPandas().set_index("Customer_Ref")["Churn_Probability"]
    day = F.lit(date.fromisoformat(jobs.CHURN_DAY))
    silver = jobs.silver_sales(spark, sf001).where(F.col("Customer_Ref").isNotNull())
    active = silver.where(F.datediff(day, "Date").between(1, 365)).select("Customer_Ref").distinct().toPandas()
    assert set(scored.index) == set(active["Customer_Ref"]) and len(scored) >= 400
    buyers = silver.where(F.datediff("Date", day).between(0, 89)).select("Customer_Ref").distinct().toPandas()
    gone = (~scored.index.isin(buyers["Customer_Ref"])).astype(float)
    ranks = scored.rank()
    left = gone.sum()
    auc = (ranks[gone == 1].sum() - left * (left + 1) / 2) / (left * (len(gone) - left))
    error = ((scored - gone) ** 2).mean() / ((gone - gone.mean()) ** 2).mean()
    assert auc >= 0.75 and error <= 0.8, (auc, error)


def test_erasure_leaves_no_reference_and_finds_nobody_twice(spark, sf001):
    from ladenbuch.plans.erasure import inactive_customers

    erased = jobs.erase_inactive_customers(spark, sf001)
    before = jobs.silver_sales(spark, sf001).select("Transaction_ID", F.col("Customer_Ref").alias("ref"))
    forgotten = erased.where("Erased").join(before, "Transaction_ID").select(F.col("ref").alias("Customer_Ref")).distinct()
    assert not forgotten.isEmpty()
    tables = {name: spark.table(f"ladenbuch_erased.{name}") for name in ("silver_sales", "crm_customers", "web_traffic", "dim_customers")}
    for table in tables.values():
        assert table.join(forgotten, "Customer_Ref").isEmpty()
    assert inactive_customers(tables["silver_sales"], tables["crm_customers"], tables["web_traffic"], jobs.ACTIVE_SINCE).isEmpty()


def test_reconciliation_notices_an_altered_published_table(spark, sf001):
    from ladenbuch.plans.gold import gold_layer

    assert all(row["match"] for row in jobs.kpi_reconciliation(spark, sf001).collect())
    published = gold_layer(spark, sf001).analytics
    right = published["analytics_revenue_simulation"]
    # A made-up fault: a lead source that nobody has.
    published["analytics_revenue_simulation"] = right.unionByName(right.limit(1).withColumn("Lead_Source", F.lit("Fax")))
    try:
        wrong = {row["kpi"] for row in jobs.kpi_reconciliation(spark, sf001).collect() if not row["match"]}
    finally:
        published["analytics_revenue_simulation"] = right
    assert wrong == {"total_revenue", "uplift_target"}


def test_sales_without_a_shipment_are_spread_and_all_found(spark):
    from ladenbuch.operators.fact import with_shipments

    dim = spark.createDataFrame([(1, "L1"), (2, None), (3, "L3")], "Logistics_Key int, Shipping_ID string")
    sales = spark.range(300).selectExpr("cast(id as string) Transaction_ID", "cast(if(id % 3 = 0, 2, id % 3 + 1) as int) Logistics_Key")
    found = with_shipments(sales, dim, dim, buckets=4)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, sales.join(dim, "Logistics_Key").collect()))
    assert with_shipments(sales, dim, dim.where("Shipping_ID = 'L3'"), buckets=4).count() == sales.where("Logistics_Key = 3").count()


def test_offers_need_no_score_of_every_customer_and_product_sent_on(spark, monkeypatch):
    orders = ["ab", "ab", "ac", "a", "bd", "cde", "ef", "fgh", "abh"]  # one letter per product; every order has a customer of its own
    lines = [(f"L{n}", f"C{n}", sku) for n, skus in enumerate(orders) for sku in skus] + [(None, "C3", "z"), (None, None, "a"), ("L1", "C1", None)]
    silver = spark.createDataFrame(lines, "Shipping_ID string, Customer_Ref string, Product_SKU string")
    wanted = {}
    for n, skus in enumerate(orders):
        scores = {sku: round(sum(sum(a in o and sku in o for o in orders) / sum(a in o for o in orders) for a in skus), 9) for sku in set("abcdefgh") - set(skus)}
        best = sorted((-score, sku) for sku, score in scores.items() if score > 0)[:2]
        wanted |= {(f"C{n}", rank): (sku, -score) for rank, (score, sku) in enumerate(best, 1)}
    candidates = assortment.offer_candidates(
        pa.table({"Customer_Ref": ["x", "y"], "_owned": ["a", "b"]}),
        pa.table({"_owned": ["a"] * 4, "Product_SKU": list("bcde"), "_share": [0.1, 0.4, 0.3, 0.2]}), offers=2,
    )
    assert candidates.to_pylist() == [{"Customer_Ref": "x", "Product_SKU": "c", "Score": 0.4}, {"Customer_Ref": "x", "Product_SKU": "d", "Score": 0.3}]
    for rows, cells in ((1_000, 1_000), (4, 1)):  # in one group, and in many
        for name, value in (("OWNED_ROWS", rows), ("SHARE_ROWS", rows), ("SCORE_CELLS", cells)):
            monkeypatch.setattr(assortment, name, value)
        found = assortment.upsell_offers(silver, silver.select("Customer_Ref"), offers=2).collect()
        assert {(r["Customer_Ref"], r["Offer_Rank"]): (r["Product_SKU"], r["Score"]) for r in found} == wanted
        assert len(found) == len(wanted)


def test_only_references_that_may_be_inactive_are_looked_up(spark):
    from ladenbuch.plans.erasure import without_references

    # Made-up sales: C1 is erased; C2 bought before and after the day; one sale has no customer, one no day.
    rows = [("T1", "C1", date(2024, 5, 1)), ("T2", "C2", date(2024, 5, 1)), ("T3", "C2", date(2025, 3, 1)),
            ("T4", None, date(2024, 5, 1)), ("T5", "C1", None), ("T1", "C1", date(2024, 5, 1))]
    found = spark.createDataFrame(rows, "Transaction_ID string, Customer_Ref string, Date date")
    erased = spark.createDataFrame([("C1",)], "Customer_Ref string")
    marked = without_references(found, erased, F.col("Date"), "2025-03-01")
    assert sorted(tuple(r) for r in marked.select("Transaction_ID", F.coalesce("Customer_Ref", F.lit("-")), "Erased").collect()) == [
        ("T1", "-", True), ("T1", "-", True), ("T2", "C2", False), ("T3", "C2", False), ("T4", "-", False), ("T5", "-", True)]
