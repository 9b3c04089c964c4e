"""The reporting views as persistent SQL views over the written gold tables.

The views name the tables and hold nothing of their own, so they show whatever the
tables hold when they are queried, from any session on the same catalog. Amounts are
summed as exact decimals, and divisions round halves away from zero on whole numbers, so
their rows are those of the DataFrame jobs of the same names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ladenbuch import settings
from ladenbuch.plans.gold import GoldLayer
from ladenbuch.sources import TableStore

DATABASE = "ladenbuch_reporting"


def _total(column: str) -> str:
    return f"sum(try_cast({column} AS decimal(38,2)))"


def _rounded(numerator: str, denominator: str) -> str:
    """A quotient with two decimals; NULL for a zero or missing denominator."""
    hundredths = f"((2 * 100 * abs({numerator}) + abs({denominator})) div (2 * nullif(abs({denominator}), 0)))"
    sign = f"(signum(cast({numerator} AS double)) * signum(cast({denominator} AS double)))"
    return f"(CASE WHEN {sign} < 0 THEN -1D ELSE 1D END * cast({hundredths} AS double) / 100D)"


VIEWS = {
    "v_monthly_revenue": f"""
        SELECT d.Year, d.Month, d.Month_Name, d.Quarter,
               cast({_total("f.Revenue_EUR")} AS double) AS Revenue_EUR, count(f.Transaction_ID) AS Orders,
               try_divide(cast({_total("f.Revenue_EUR")} AS double), cast(count(f.Revenue_EUR) AS double)) AS Avg_Order_EUR,
               cast({_total("f.VAT_Amount")} AS double) AS Total_VAT_EUR,
               cast({_total("f.Net_Total_Calc")} AS double) AS Net_Revenue_EUR
        FROM {{db}}.fact_sales f JOIN {{db}}.dim_date d ON f.Date_Key = d.Date_Key
        GROUP BY d.Year, d.Month, d.Month_Name, d.Quarter""",
    "v_state_performance": f"""
        SELECT c.State_Full, count(DISTINCT f.Customer_Key) AS Unique_Customers, count(f.Transaction_ID) AS Total_Orders,
               cast({_total("f.Revenue_EUR")} AS double) AS Revenue_EUR,
               try_divide(cast({_total("f.Revenue_EUR")} AS double), cast(count(f.Revenue_EUR) AS double)) AS Avg_Order_EUR,
               try_divide(cast(sum(f.Customer_Feedback) AS double), cast(count(f.Customer_Feedback) AS double)) AS Avg_Feedback,
               cast(sum(f.Return_Status) AS bigint) AS Returns,
               {_rounded("(sum(f.Return_Status) * 100)", "count(f.Return_Status)")} AS Return_Rate_Pct
        FROM {{db}}.fact_sales f JOIN {{db}}.dim_customers c ON f.Customer_Key = c.Customer_Key
        GROUP BY c.State_Full""",
    "v_logistics_alerts": f"""
        SELECT f.Transaction_ID, l.Shipping_ID, f.Channel, l.Processing_Time_Days, '{settings.ALERT_TYPE}' AS Alert_Type,
               f.Revenue_EUR
        FROM {{db}}.fact_sales f JOIN {{db}}.dim_logistics l ON f.Logistics_Key = l.Logistics_Key WHERE l.Is_Delayed""",
    "v_marketing_attribution": f"""
        WITH sources AS (
            SELECT Lead_Source, count(Transaction_ID) AS Orders, count(DISTINCT Customer_Key) AS Unique_Customers,
                   {_total("Revenue_EUR")} AS revenue,
                   {_total("Revenue_EUR")} * cast({settings.SIMULATED_SPEND_SHARE} AS decimal(3,2)) AS spend
            FROM {{db}}.fact_sales GROUP BY Lead_Source)
        SELECT Lead_Source, Orders, Unique_Customers, cast(revenue AS double) AS Revenue_EUR,
               cast(round(spend, 2) AS double) AS Simulated_Spend_EUR, {_rounded("spend", "Unique_Customers")} AS CAC_EUR,
               {_rounded("revenue", "spend")} AS ROAS
        FROM sources""",
    "v_clv_summary": f"""
        WITH customers AS (
            SELECT Customer_Hash, count(Transaction_ID) AS Order_Count, cast({_total("Revenue_EUR")} AS double) AS CLV_EUR,
                   try_divide(cast({_total("Revenue_EUR")} AS double), cast(count(Revenue_EUR) AS double)) AS Avg_Order_EUR,
                   avg(Customer_Feedback) AS Avg_Feedback, cast(sum(Return_Status) AS bigint) AS Total_Returns
            FROM {{db}}.fact_sales GROUP BY Customer_Hash),
        typical AS (
            SELECT percentile(revenue, 0.5) AS revenue
            FROM (SELECT cast({_total("Revenue_EUR")} AS double) AS revenue FROM {{db}}.fact_sales GROUP BY Customer_Key))
        SELECT customers.*, CASE WHEN CLV_EUR >= (SELECT revenue FROM typical) THEN 'High-CLV' ELSE 'Low-CLV' END AS CLV_Segment
        FROM customers""",
}


def publish_sql_views(spark: SparkSession, gold: GoldLayer, database: str = DATABASE) -> DataFrame:
    """Write the gold tables to the catalog and create or replace the five views over them.

    Returns each view's rows and revenue as queried by name. Writing the tables again
    through ``write_reporting_tables`` is enough for the views to show new figures.
    """
    write_reporting_tables(spark, gold, database)
    for name, query in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {query.format(db=f'`{database}`')}")
    counts = [
        f"SELECT '{name}' AS view_name, count(*) AS row_count, "
        f"cast(coalesce({_total('CLV_EUR' if name == 'v_clv_summary' else 'Revenue_EUR')}, 0) AS double) AS total_revenue_eur "
        f"FROM `{database}`.`{name}`" for name in VIEWS
    ]
    return spark.sql(" UNION ALL ".join(counts))


def write_reporting_tables(spark: SparkSession, gold: GoldLayer, database: str = DATABASE) -> None:
    """The fact and the dimensions as catalog tables under stable names.

    Every run writes tables of its own and then points the stable names, which are views, to them.
    Sessions keep what they know about a table's files, but look a view up each time, so
    all of them see the change, and none finds a name missing meanwhile.
    """
    run = settings.new_run_id().replace("-", "_")
    TableStore(spark, database=database).write_many({f"{name}__{run}": df for name, df in gold.tables().items()})
    earlier = [t.name for t in spark.catalog.listTables(database) if "__" in t.name and not t.name.lower().endswith(run.lower())]
    for name in gold.tables():
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT * FROM `{database}`.`{name}__{run}`")
    for name in earlier:
        spark.sql(f"DROP TABLE `{database}`.`{name}`")  # the entry only; its files stay
