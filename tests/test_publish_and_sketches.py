"""Typed tables, sketches against exact answers, and latest-version reductions against DuckDB."""

import datetime as dt
import os
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import functions as F

from ladenbuch import jobs
from ladenbuch.operators import cleaning
from ladenbuch.plans.publish import TYPED_FACT, export_gold_layer, typed_fact

from .compare import duck
from .conftest import data_dir


def test_typed_fact_rounds_half_away_and_applies_defaults(spark):
    fact = jobs.fact_sales(spark, data_dir("sf0.001")).limit(1)
    row = fact.withColumns({
        "Unit_Price_EUR": F.lit(15.4755), "Net_Price_EUR": F.lit(-2.345), "Quantity": F.lit(-2.9),
        "Discount_Rate": F.lit(None).cast("double"), "Tax_Rate_MwSt": F.lit(None).cast("double"),
        "Is_Wholesale": F.lit(None).cast("boolean"), "Revenue_EUR": F.lit(1e12),
    })
    got = typed_fact(row).first()
    assert got["Unit_Price_EUR"] == Decimal("15.48") and got["Net_Price_EUR"] == Decimal("-2.35")
    assert got["Quantity"] == -2 and got["Discount_Rate"] == Decimal("0.0000")
    assert got["Tax_Rate_MwSt"] == Decimal("0.1900") and got["Is_Wholesale"] is False
    assert got["Revenue_EUR"] is None  # does not fit decimal(12,2)
    big = typed_fact(row.withColumn("Quantity", F.lit(40000.0))).first()
    assert big["Quantity"] is None


def test_typed_tables_have_all_columns_in_their_types(spark):
    typed = jobs.typed_gold_tables(spark, data_dir("sf0.001"))
    assert dict(typed.dtypes) == TYPED_FACT and set(typed.columns) == set(jobs.fact_sales(spark, data_dir("sf0.001")).columns)
    dates = dict(spark.table("ladenbuch_typed.dim_date").dtypes)
    assert (dates["Date_Key"], dates["Year"], dates["Month"]) == ("int", "smallint", "tinyint")


def test_exported_text_with_quotes_and_line_breaks_is_one_row(spark, scratch_dir):
    gold = jobs.gold_layer(spark, data_dir("sf0.001"))
    odd = gold.fact.withColumn("Lead_Source", F.lit('say "a,\n", b'))  # made up for the test
    counts = {r["table_name"]: r["row_count"] for r in export_gold_layer(spark, replace(gold, fact=odd), scratch_dir).collect()}
    assert counts["fact_sales"] == odd.count() == spark.table("ladenbuch_export.fact_sales").count()


def test_sketches_stay_within_their_bounds(spark):
    folder = data_dir("sf0.01")
    g = jobs.gold_layer(spark, folder)
    joined = g.fact.join(g.dim_date.select("Date_Key", "Year", "Month"), "Date_Key")
    exact = {(r["Year"], r["Month"], r["Lead_Source"]): r["n"] for r in joined.groupBy("Year", "Month", "Lead_Source").agg(
        F.count_distinct("Customer_Key").alias("n")).collect()}
    for r in jobs.approx_unique_customers(spark, folder).collect():
        assert abs(r["Approx_Customers"] - exact[(r["Year"], r["Month"], r["Lead_Source"])]) <= 0.05 * exact[
            (r["Year"], r["Month"], r["Lead_Source"])]
    days = {}
    for r in joined.select("Year", "Month", "Channel", "Processing_Time_Days").collect():
        days.setdefault((r[0], r[1], r[2]), []).append(r[3])
    for r in jobs.approx_processing_p90(spark, folder).collect():
        values = sorted(v for v in days[(r["Year"], r["Month"], r["Channel"])] if v is not None)
        n = len(values)
        assert r["Non_Null_Rows"] == n
        if n == 0:
            assert r["Approx_P90_Days"] is None
            continue
        positions = [i + 1 for i, v in enumerate(values) if v == r["Approx_P90_Days"]]
        assert any(abs(p - 0.9 * n) <= 0.01 * n + 1 for p in positions)
    clv = sorted(r["CLV_EUR"] for r in jobs.approx_clv_segments(spark, folder).collect())
    n = len(clv)
    lo, hi = clv[int(0.49 * n)], clv[min(n - 1, int(0.51 * n))]
    median = (clv[(n - 1) // 2] + clv[n // 2]) / 2
    for r in jobs.approx_clv_segments(spark, folder).collect():
        if not lo < r["CLV_EUR"] < hi:
            assert r["Segment"] == ("High-CLV" if r["CLV_EUR"] >= median else "Low-CLV")


def test_latest_versions_match_brute_force(spark):
    folder = data_dir("odd")
    con = duck(folder)
    crm = {r["Customer_Ref"]: r for r in jobs.crm_customers_current(spark, folder).collect()}
    expected = con.sql("""
        SELECT Customer_Ref, max(Updated_At) AS latest, count(*) AS versions,
               count(*) FILTER (WHERE rk = 1) AS at_latest
        FROM (SELECT *, rank() OVER (PARTITION BY Customer_Ref ORDER BY Updated_At DESC) AS rk FROM crm_customers)
        GROUP BY 1""").fetchall()
    assert len(crm) == len(expected)
    for ref, latest, versions, _ in expected:
        assert crm[ref]["Versions"] == versions
        assert crm[ref]["Updated_At"].replace(tzinfo=None) == latest.astimezone(dt.timezone.utc).replace(tzinfo=None)
    ships = {r["Shipping_ID"]: r for r in jobs.shipment_latest_status(spark, folder).collect()}
    rows = con.sql("""
        SELECT Shipping_ID, count(*) AS events, max(Event_At) AS latest, min(Dispatched_At) AS dispatched,
               max(Delivered_At) AS delivered
        FROM (SELECT DISTINCT * FROM logistics_transport) GROUP BY 1""").fetchall()
    assert len(ships) == len(rows)
    for sid, events, latest, dispatched, delivered in rows:
        got = ships[sid]
        assert got["Events"] == events
        assert got["Latest_Event_At"].replace(tzinfo=None) == latest.astimezone(dt.timezone.utc).replace(tzinfo=None)
        assert (got["Delivered_At"] is None) == (delivered is None)
        if delivered is not None:
            span = (delivered - dispatched).total_seconds() / 86400
            assert abs(got["Delivery_Days"] - span) < 1e-9


def test_audit_with_a_hot_group_of_copies(spark, scratch_dir):
    from ladenbuch.sources.schemas import SOURCE_SCHEMAS

    schema = SOURCE_SCHEMAS["sales_master"]
    base = dt.datetime(2025, 1, 1)

    def row(tid, date, qty):
        values = {"Transaction_ID": tid, "Date": date, "Quantity": qty, "Ingested_At": base}
        return tuple(values.get(f.name) for f in schema.fields)

    # Made-up extract: one re-delivered row is a third of it; a NULL-ID group is hot as well.
    rows = [row("T0", "2024-01-01", "1")] * 300 + [row(None, "2024-01-0" + str(1 + i % 9), "1") for i in range(300)]
    rows += [row(f"T{i}", "2024-02-01", "1") for i in range(1, 301)]
    # Row identities come from the file scan, as for a real extract.
    path = os.path.join(scratch_dir, "sales_master.parquet")
    spark.createDataFrame(rows, schema).repartition(6).write.parquet(path)
    raw = cleaning.with_row_ids(spark.read.parquet(path))
    audit = {r["metric"]: r["value"] for r in cleaning.cleaning_audit(raw).collect()}
    assert audit["raw_rows"] == 900
    assert audit["full_duplicates_removed"] == 299 + (300 - 9)
    assert audit["id_duplicates_removed"] == 8
    assert audit["clean_rows"] == 302
    assert cleaning.reject_rows(raw).count() == 900 - 302
