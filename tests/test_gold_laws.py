"""Laws of the star schema at the sample scale."""

from ladenbuch import jobs

from .conftest import data_dir


def test_star_schema_laws(spark):
    folder = data_dir("sf0.01")
    g = jobs.gold_layer(spark, folder)
    assert g.fact.count() == g.silver.count()
    for name, key in [("dim_customers", "Customer_Key"), ("dim_products", "Product_Key"),
                      ("dim_stores", "Store_Key"), ("dim_logistics", "Logistics_Key"), ("dim_date", "Date_Key")]:
        dim = g.tables()[name]
        n = dim.count()
        keys = dim.agg({key: "min"}).first()[0], dim.agg({key: "max"}).first()[0]
        assert keys == (1, n) and dim.select(key).distinct().count() == n
    assert g.dim_date.count() == g.silver.select("Date").distinct().count()
    fks = {r["column_name"]: (r["orphans"], r["null_keys"]) for r in jobs.check_foreign_keys(spark, folder).collect()}
    assert all(v == (0, 0) for v in fks.values())
    assert all(r["violations"] == 0 for r in jobs.check_unique_keys(spark, folder).collect())


def test_reconciliation_and_revenue_agree(spark):
    folder = data_dir("sf0.01")
    assert all(r["match"] for r in jobs.kpi_reconciliation(spark, folder).collect())
    rollup = {r["Level"]: r for r in jobs.geo_rollup(spark, folder).where("Level = 'national'").collect()}
    kpis = jobs.executive_kpis(spark, folder).first()
    assert abs(rollup["national"]["Revenue_EUR"] - kpis["Total_Revenue_EUR"]) < 0.005
    totals = jobs.marketing_totals(spark, folder).where("Is_Total").first()
    assert totals["Unique_Customers"] == jobs.dim_customers(spark, folder).count()


def test_pii_scan_finds_only_raw_references(spark):
    found = {(r["table_name"], r["column_name"], r["kind"]) for r in jobs.gdpr_pii_scan(spark, data_dir("sf0.01")).collect()}
    assert found == {("silver_sales", "Customer_Ref", "customer_ref"), ("dim_customers", "Customer_Ref", "customer_ref")}


def test_sql_views_are_queryable(spark):
    from ladenbuch.operators.views import register_views

    g = jobs.gold_layer(spark, data_dir("sf0.01"))
    names = register_views(g.tables())
    assert "v_monthly_revenue" in names
    by_sql = spark.sql("SELECT sum(Orders) AS n FROM v_monthly_revenue").first()["n"]
    assert by_sql == spark.sql("SELECT count(Transaction_ID) AS n FROM fact_sales").first()["n"]


def test_bottleneck_from_fact_equals_grouped_alert_rows(spark):
    from ladenbuch.operators import views

    g = jobs.gold_layer(spark, data_dir("odd"))
    direct = views.bottleneck_from_fact(g.fact, g.dim_logistics)
    grouped = views.bottleneck_by_channel(views.v_logistics_alerts(g.fact, g.dim_logistics))
    a = {r["Channel"]: (r["Alert_Count"], round(r["Avg_Delay"], 9)) for r in direct.collect()}
    b = {r["Channel"]: (r["Alert_Count"], round(r["Avg_Delay"], 9)) for r in grouped.collect()}
    assert a == b
