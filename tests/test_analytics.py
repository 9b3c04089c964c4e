"""Analytical formulas on hand-made fact rows, with published figures as golden values."""

import pytest

from ladenbuch.operators import analytics, reports, views

FACT_SCHEMA = (
    "Transaction_ID string, Customer_Key int, Product_Key int, Date_Key int, Lead_Source string, "
    "Revenue_EUR double, Processing_Time_Days int, Customer_Feedback int, Return_Status int, Channel string, "
    "Logistics_Key int, Quantity double, Is_Wholesale boolean, Payment_Method string"
)


def fact(spark, rows):
    """Fact rows from dicts, made up for the tests; missing columns take defaults."""
    cols = [c.split()[0] for c in FACT_SCHEMA.split(", ")]
    defaults = {"Return_Status": 0, "Is_Wholesale": False, "Channel": "App", "Payment_Method": "PayPal"}
    return spark.createDataFrame([tuple(r.get(c, defaults.get(c)) for c in cols) for r in rows], FACT_SCHEMA)


def test_attribution_golden_values(spark):
    # One lead source whose revenue and customer count give published spend, CAC and ROAS.
    rows = [{"Transaction_ID": f"T{i}", "Customer_Key": i, "Lead_Source": "SEO", "Revenue_EUR": 0.0}
            for i in range(7476)]
    rows.append({"Transaction_ID": "TX", "Customer_Key": 99999, "Lead_Source": "SEO", "Revenue_EUR": 27742744.90})
    got = analytics.marketing_attribution(fact(spark, rows)).first()
    assert (got["Simulated_Spend_EUR"], got["CAC_EUR"], got["ROAS"]) == (1387137.24, 185.52, 20.0)
    assert got["Unique_Customers"] == 7477 and got["Orders"] == 7477
    uplift = analytics.revenue_uplift(fact(spark, rows)).first()
    assert (uplift["Uplift_15pct_EUR"], uplift["Incremental_EUR"]) == (31904156.63, 4161411.73)


def test_zero_spend_gives_null_roas_and_sql_view_differs(spark):
    rows = [{"Transaction_ID": "A", "Customer_Key": 1, "Lead_Source": "Ads", "Revenue_EUR": None},
            {"Transaction_ID": None, "Customer_Key": 2, "Lead_Source": "Ads", "Revenue_EUR": None}]
    got = analytics.marketing_attribution(fact(spark, rows)).first()
    assert got["Revenue_EUR"] == 0.0 and got["ROAS"] is None and got["Orders"] == 1
    sql_view = views.v_marketing_attribution(fact(spark, rows)).first()
    assert sql_view["Revenue_EUR"] is None and sql_view["ROAS"] is None


def test_p90_and_alerts(spark):
    rows = [{"Transaction_ID": f"T{d}", "Processing_Time_Days": d} for d in (1, 2, 3, 10)]
    rows.append({"Transaction_ID": "TN", "Processing_Time_Days": None})
    f = fact(spark, rows)
    p = analytics.processing_p90(f).first()
    assert p["P90_Days"] == pytest.approx(7.9) and p["Non_Null_Rows"] == 4
    assert [r["Transaction_ID"] for r in analytics.logistics_alerts(f).collect()] == ["T10"]


def test_quadrants_against_median(spark):
    rows = [{"Transaction_ID": f"T{k}", "Customer_Key": k, "Revenue_EUR": v} for k, v in [(1, 10.0), (2, 20.0), (3, 30.0)]]
    got = {r["Customer_Key"]: r["Quadrant"] for r in analytics.clv_cac_quadrant(fact(spark, rows)).collect()}
    assert got == {1: "Optimize", 2: "Star", 3: "Star"}
    cac = spark.createDataFrame([(1, 30.0), (3, 40.0)], "Customer_Key int, CAC_EUR double")
    got = {r["Customer_Key"]: r["Quadrant"] for r in analytics.clv_cac_quadrant(fact(spark, rows), cac).collect()}
    assert got == {1: "Churn", 2: "Star", 3: "Develop"}


def test_moving_averages_count_rows_not_days(spark):
    # 29 quiet sale days with gaps between them, then a spike and a day of unknown quantities.
    rows = [{"Transaction_ID": f"T{d}", "Product_Key": 1, "Date_Key": 3 * d, "Quantity": 1.0} for d in range(1, 30)]
    rows += [{"Transaction_ID": "TS", "Product_Key": 1, "Date_Key": 100, "Quantity": 30.0},
             {"Transaction_ID": "TN", "Product_Key": 1, "Date_Key": 101, "Quantity": None}]
    inv = {r["Date_Key"]: r for r in analytics.inventory_resilience(fact(spark, rows)).collect()}
    assert inv[101]["Units_Sold"] == 0.0
    assert inv[100]["MA_7d"] == pytest.approx(36.0 / 7) and inv[100]["MA_30d"] == pytest.approx(59.0 / 30)
    assert inv[100]["OOS_Risk"] is True
    assert inv[21]["MA_7d"] == inv[21]["MA_30d"] == 1.0 and inv[21]["OOS_Risk"] is False
    tiers = reports.oos_risk_tiers(analytics.inventory_resilience(fact(spark, rows))).first()
    assert tiers["Risk_Tier"] == "Critical" and tiers["Action"] == "Emergency reorder"


def test_half_away_rounding_of_views(spark):
    rows = [{"Transaction_ID": f"T{i}", "Customer_Key": i, "Lead_Source": "X", "Revenue_EUR": 0.1} for i in range(3)]
    got = views.v_marketing_attribution(fact(spark, rows)).first()
    # 0.30 x 0.05 = 0.015 exactly in decimals: half away from zero gives 0.02.
    assert got["Simulated_Spend_EUR"] == 0.02 and got["CAC_EUR"] == 0.01 and got["ROAS"] == 20.0
