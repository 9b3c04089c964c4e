"""Runnable jobs: each takes a Spark session and the folder of the raw sources.

The gold layer (silver, dimensions, fact) is built and written once per folder
and session, then every analytical, reporting and quality job reads it. Jobs
whose result is a published table write it and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladenbuch import settings
from ladenbuch.operators import (
    analytics, assortment, cleaning, people, purchasing, quality, reference, reports, returns, stock, views, web,
)
from ladenbuch.plans.gold import gold_layer, raw_sales
from ladenbuch.sources import TableStore, read_source, read_sources
from ladenbuch.sources.schemas import SOURCE_SCHEMAS

# ---------------------------------------------------------------- sources and cleaning


def source_extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and declared columns of each of the nine sources."""
    frames = []
    sources = read_sources(spark, data_dir)
    for name, schema in SOURCE_SCHEMAS.items():
        df = sources[name]
        frames.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("source"), "row_count", F.lit(len(schema.fields)).alias("column_count")
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def sales_dedup_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surviving transactions after row and ID dedup and strict date parsing."""
    valid = cleaning.dedup_valid(raw_sales(spark, data_dir))
    return valid.select("Transaction_ID", "Sale_Date", *[c for c in cleaning.RAW_COLUMNS if c != "Transaction_ID"])


def sales_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postal code, discount, VAT, gross and revenue of every surviving transaction."""
    return gold_layer(spark, data_dir).silver.select("Transaction_ID", *cleaning.PRICING_COLUMNS)


def sales_standardise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed, normalised, coded and pseudonymised columns of every surviving transaction."""
    return gold_layer(spark, data_dir).silver.select("Transaction_ID", *cleaning.STANDARD_COLUMNS)


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver table (written as part of the gold build)."""
    return gold_layer(spark, data_dir).silver


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows each cleaning stage removed or flagged, and the retention."""
    return cleaning.cleaning_audit(raw_sales(spark, data_dir))


def sales_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that do not reach silver, with the reason, written to a quarantine table."""
    rejects = cleaning.reject_rows(raw_sales(spark, data_dir))
    return TableStore(spark).write("sales_reject_quarantine", rejects)


# ---------------------------------------------------------------- star schema


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension: one pseudonymised member per customer reference, first-seen city and state, dense key."""
    return gold_layer(spark, data_dir).dim_customers


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension: one member per SKU sold, keyed in order of first sale; unsold catalogue SKUs are absent."""
    return gold_layer(spark, data_dir).dim_products


def dim_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store dimension from sales: city and state of each store code's first sale, dense key."""
    return gold_layer(spark, data_dir).dim_stores


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension over the sale days actually observed, keyed in date order."""
    return gold_layer(spark, data_dir).dim_date


def dim_logistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipment dimension: first processing time and channel per shipping ID, delay flag at nine days, dense key."""
    return gold_layer(spark, data_dir).dim_logistics


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact: one row per silver transaction with five surrogate keys and the measures."""
    return gold_layer(spark, data_dir).fact


def master_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension members missing from the CRM, the catalogue and the carrier feed."""
    g = gold_layer(spark, data_dir)
    masters = {n: read_source(spark, data_dir, n) for n in ["crm_customers", "product_catalog", "logistics_transport"]}
    return quality.master_key_coverage(
        {"dim_customers": g.dim_customers, "dim_products": g.dim_products, "dim_logistics": g.dim_logistics},
        masters,
    )


# ---------------------------------------------------------------- analytical tables


def _publish(spark: SparkSession, data_dir: str, name: str, df: DataFrame) -> DataFrame:
    return gold_layer(spark, data_dir).store.write(name, df)


def _publish_analytics(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Writes an analytical table anew and records it as the one that belongs to the current fact."""
    from ladenbuch.plans.publish import ANALYTICAL_TABLES

    g = gold_layer(spark, data_dir)
    g.analytics[name] = g.store.write(name, ANALYTICAL_TABLES[name](g.fact))
    return g.analytics[name]


def inventory_resilience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily units per product with trailing 7- and 30-row means and the out-of-stock risk flag; written."""
    return _publish_analytics(spark, data_dir, "analytics_inventory")


def marketing_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders, customers, simulated spend, CAC and ROAS per lead source; written."""
    return _publish_analytics(spark, data_dir, "analytics_marketing")


def logistics_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales whose processing days reach the exact 90th percentile of all sales; written."""
    return _publish_analytics(spark, data_dir, "analytics_logistics_alerts")


def revenue_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline revenue per lead source with the 15% uplift target and increment; written."""
    return _publish_analytics(spark, data_dir, "analytics_revenue_simulation")


def revenue_uplift_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of the uplift projection: baselines, rounded targets and their difference."""
    return analytics.revenue_uplift_totals(analytics.revenue_uplift(gold_layer(spark, data_dir).fact))


def clv_cac_quadrant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: value measures, lifetime value, acquisition cost and value/cost quadrant; written."""
    return _publish_analytics(spark, data_dir, "analytics_clv_cac")


def quadrant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per value/cost quadrant."""
    return analytics.quadrant_counts(analytics.clv_cac_quadrant(gold_layer(spark, data_dir).fact))


def oos_product_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with a stock-out risk signal on any day, and their share of all sold products."""
    return analytics.oos_product_count(analytics.inventory_resilience(gold_layer(spark, data_dir).fact))


def processing_p90(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 90th percentile of processing days: the logistics alert threshold."""
    return analytics.processing_p90(gold_layer(spark, data_dir).fact)


def customer_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer key: total revenue, orders, mean order, mean feedback and returns."""
    return analytics.customer_clv(gold_layer(spark, data_dir).fact)


# ---------------------------------------------------------------- reporting views


def v_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, orders, mean order, VAT and net revenue (SQL NULL rules)."""
    g = gold_layer(spark, data_dir)
    return views.v_monthly_revenue(g.fact, g.dim_date)


def v_state_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, orders, revenue, feedback and return rate per customer state."""
    g = gold_layer(spark, data_dir)
    return views.v_state_performance(g.fact, g.dim_customers)


def v_logistics_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales whose shipment is flagged delayed in the shipment dimension."""
    g = gold_layer(spark, data_dir)
    return views.v_logistics_alerts(g.fact, g.dim_logistics)


def v_marketing_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribution with CAC and ROAS from the unrounded simulated spend."""
    return views.v_marketing_attribution(gold_layer(spark, data_dir).fact)


def v_clv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pseudonym: orders, lifetime value, means, returns and value segment against the median."""
    return views.v_clv_summary(gold_layer(spark, data_dir).fact)


def bottleneck_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delayed-shipment alerts and mean processing days per channel, most alerts first."""
    g = gold_layer(spark, data_dir)
    return views.bottleneck_from_fact(g.fact, g.dim_logistics)


# ---------------------------------------------------------------- report tables


def priority_reorder_top50(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 highest-revenue products among those with a stock-out risk signal."""
    g = gold_layer(spark, data_dir)
    return reports.priority_reorder_top(g.fact, analytics.inventory_resilience(g.fact), g.dim_products, k=50)


def oos_risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's worst demand spike as Critical, High or Normal risk with its action."""
    return reports.oos_risk_tiers(analytics.inventory_resilience(gold_layer(spark, data_dir).fact))


def replenishment_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder quantity for every flagged product-day from the catalogue batch size and a safety factor."""
    g = gold_layer(spark, data_dir)
    inventory = analytics.inventory_resilience(g.fact)
    tiers = reports.oos_risk_tiers(inventory)
    catalog = read_source(spark, data_dir, "product_catalog")
    return reports.replenishment_orders(inventory, tiers, g.dim_products, catalog)


def marketing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribution per lead source plus a grand total with true distinct customers."""
    return analytics.marketing_totals(gold_layer(spark, data_dir).fact)


def processing_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processing-time summary: 90th percentile, alert count and share, mean, minimum, maximum."""
    fact = gold_layer(spark, data_dir).fact
    return reports.processing_time_stats(fact, analytics.logistics_alerts(fact), analytics.processing_p90(fact))


def alerts_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processing-delay alerts per sales channel."""
    return reports.alerts_by_channel(analytics.logistics_alerts(gold_layer(spark, data_dir).fact))


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row executive summary of revenue, orders, returns, logistics, risk, ROAS, value and uplift.

    The analytical figures come from the published tables of the same fact.
    """
    from ladenbuch.plans.publish import published_analytics

    g = gold_layer(spark, data_dir)
    inventory, customers, uplift = published_analytics(
        g, "analytics_inventory", "analytics_clv_cac", "analytics_revenue_simulation"
    ).values()
    return reports.executive_kpis(g.fact, analytics.oos_product_count(inventory), customers, analytics.revenue_uplift_totals(uplift))


def revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, its share and the return rate per sales channel."""
    return reports.revenue_by_channel(gold_layer(spark, data_dir).fact)


def revenue_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and its share per payment method."""
    return reports.revenue_by_payment(gold_layer(spark, data_dir).fact)


def wholesale_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wholesale against retail as shares of revenue and of orders."""
    return reports.wholesale_mix(gold_layer(spark, data_dir).fact)


def processing_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per processing-day count of their shipment, with the delay flag."""
    g = gold_layer(spark, data_dir)
    return reports.processing_time_histogram(g.fact, g.dim_logistics)


def feedback_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per customer feedback rating."""
    return reports.feedback_histogram(gold_layer(spark, data_dir).fact)


def geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and orders at national, state, city and store level of the store hierarchy."""
    g = gold_layer(spark, data_dir)
    return reports.geo_rollup(g.fact, g.dim_stores)


def filtered_kpis_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders, mean order and returns for every slice of state, channel, year and wholesale."""
    g = gold_layer(spark, data_dir)
    return reports.filtered_kpis_cube(g.fact, g.dim_customers, g.dim_date)


# ---------------------------------------------------------------- data quality


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values of the declared primary and unique keys of the gold tables."""
    return quality.check_unique_keys(gold_layer(spark, data_dir).tables())


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact keys missing from their dimension, and NULL fact keys."""
    return quality.check_foreign_keys(gold_layer(spark, data_dir).tables())


def check_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking the declared not-NULL, length and range rules; nothing is dropped."""
    return quality.check_column_rules(gold_layer(spark, data_dir).tables())


def kpi_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine headline figures computed from the fact, against the published tables and reports that serve them."""
    from ladenbuch.functions import exact_sum
    from ladenbuch.plans.publish import ANALYTICAL_TABLES, published_analytics
    from ladenbuch.sources.sinks import run_concurrently

    g = gold_layer(spark, data_dir)
    fact = g.fact
    served = published_analytics(g, *ANALYTICAL_TABLES)
    totals = analytics.revenue_uplift_totals(analytics.revenue_uplift(fact))
    oos = analytics.oos_product_count(analytics.inventory_resilience(fact))
    p90 = analytics.processing_p90(fact)
    alerts = served["analytics_logistics_alerts"]

    def one(df: DataFrame, expr):
        def run() -> float | None:
            v = df.agg(expr.alias("v")).first()["v"]
            return None if v is None else float(v)

        return run

    kpis = executive_kpis(spark, data_dir)
    specs = {
        "total_revenue": (one(fact, exact_sum(F.col("Revenue_EUR"))),
                          one(served["analytics_revenue_simulation"], exact_sum(F.col("Baseline_Revenue_EUR")))),
        "orders": (one(fact, F.count("Transaction_ID")), one(served["analytics_marketing"], F.sum("Orders"))),
        "monthly_revenue": (one(fact, exact_sum(F.col("Revenue_EUR"))),
                            one(views.v_monthly_revenue(fact, g.dim_date), exact_sum(F.col("Revenue_EUR")))),
        "customers": (one(g.dim_customers, F.count(F.lit(1))), one(served["analytics_clv_cac"], F.count(F.lit(1)))),
        "at_risk_products": (one(oos, F.max("Flagged_Products")),
                             one(reports.oos_risk_tiers(served["analytics_inventory"]), F.count_if(F.col("Risk_Tier") != "Normal"))),
        "alerts": (one(analytics.logistics_alerts(fact), F.count(F.lit(1))),
                   one(reports.alerts_by_channel(alerts), F.sum("Alert_Count"))),
        "p90_days": (one(p90, F.max("P90_Days")),
                     one(reports.processing_time_stats(fact, alerts, p90), F.max("P90_Days"))),
        "uplift_target": (one(totals, F.max("Total_Uplift_EUR")), one(kpis, F.max("Uplift_Target_EUR"))),
        "avg_clv": (one(analytics.customer_clv(fact), F.avg("Total_Revenue")), one(kpis, F.max("Avg_CLV_EUR"))),
    }
    # Eighteen independent one-row aggregates: run them as concurrent Spark jobs.
    tasks = {(k, side): fn for k, pair in specs.items() for side, fn in zip(("gold", "served"), pair)}
    values = run_concurrently(tasks, parallelism=6)
    pairs = [(k, values[(k, "gold")], values[(k, "served")]) for k in specs]
    rows = [
        (k, a, b, (a is not None and b is not None and abs(a - b) <= 0.005) or (a is None and b is None))
        for k, a, b in pairs
    ]
    return spark.createDataFrame(rows, "kpi string, gold double, served double, match boolean")


def gdpr_pii_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data left in silver, gold and analytical tables."""
    g = gold_layer(spark, data_dir)
    from ladenbuch.plans.publish import ANALYTICAL_TABLES, published_analytics

    tables = {"silver_sales": g.silver, **g.tables()}
    tables.update(published_analytics(g, *ANALYTICAL_TABLES))
    managers = read_source(spark, data_dir, "sales_master").select("Regional_Manager")
    return quality.gdpr_pii_scan(tables, managers)


# ---------------------------------------------------------------- reference data


def crm_customers_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of each CRM customer, with its number of versions."""
    return reference.crm_customers_current(read_source(spark, data_dir, "crm_customers"))


def fx_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate in force per currency on every day of the sales span, carried over weekends and gaps."""
    return reference.fx_daily_rates(read_source(spark, data_dir, "exchange_rates"))


def actual_spend_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """CAC and ROAS per lead source from real campaign spend converted to euro."""
    fact = gold_layer(spark, data_dir).fact
    return reference.actual_spend_attribution(
        analytics.marketing_attribution(fact),
        read_source(spark, data_dir, "marketing_spend"),
        reference.fx_daily_rates(read_source(spark, data_dir, "exchange_rates")),
    )


def stock_cover_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of stock cover per store and SKU, flagged when shorter than the supplier lead time."""
    return reference.stock_cover_days(
        read_source(spark, data_dir, "inventory_levels"),
        gold_layer(spark, data_dir).silver,
        read_source(spark, data_dir, "product_catalog"),
    )


def shipment_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current status and delivery time of each shipment; re-sent events count once."""
    return reference.shipment_latest_status(read_source(spark, data_dir, "logistics_transport"))



# ---------------------------------------------------------------- publishing


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job end to end, written as eleven tables; rows read back per table."""
    from ladenbuch.plans import publish

    return publish.gold_refresh(spark, data_dir)


def export_gold_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eleven gold and analytical tables as header-bearing delimited files; rows read back."""
    import os

    from ladenbuch.plans import publish

    output = os.path.join(settings.table_root(spark), "exports")
    return publish.export_gold_layer(spark, gold_layer(spark, data_dir), output)


def typed_gold_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact and dimensions with declared types and defaults, stored as catalog tables."""
    from ladenbuch.plans import publish

    return publish.typed_gold_tables(spark, gold_layer(spark, data_dir))


def publish_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five reporting views as persistent SQL views over written gold tables, with their rows and revenue."""
    from ladenbuch.plans import sql_views

    return sql_views.publish_sql_views(spark, gold_layer(spark, data_dir))


# ---------------------------------------------------------------- incremental loads


def _run_folder(spark: SparkSession, name: str) -> str:
    import os

    return os.path.join(settings.table_root(spark), name, f"run={settings.new_run_id()}")


def _source_folder(spark: SparkSession, name: str, data_dir: str) -> str:
    """Where a job keeps its state for one source folder; calling it again goes on from there."""
    from hashlib import sha256

    return "/".join([settings.table_root(spark), name, f"source={sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"])


def _stream_folders(spark: SparkSession, name: str, data_dir: str, source: str) -> tuple[str, str]:
    """A stream's source and where it keeps its state; a replaced source file is streamed from the start."""
    from ladenbuch.streaming.generations import state_folder

    path = f"{data_dir.rstrip('/')}/{source}.parquet"
    return path, state_folder(spark, path, _source_folder(spark, name, data_dir))


def incremental_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the extract into a stored silver table one ingest day at a time; an unchanged extract is not read again."""
    from ladenbuch.plans.incremental import DailySilverLog
    from ladenbuch.sources import file_state
    from ladenbuch.streaming.jobs import STREAM_SILVER_COLUMNS

    log = DailySilverLog(spark, _source_folder(spark, "incremental_silver", data_dir))
    state = file_state(spark, data_dir, "sales_master")
    silver = log.stored(state)
    if silver is None:
        log.apply(raw_sales(spark, data_dir))
        silver = log.store(state)
    return silver.select(*STREAM_SILVER_COLUMNS)


# Customers ingested before this UTC instant form the earlier customer dimension.
EARLIER_RUN_CUTOFF = "2025-06-01T00:00:00"


def incremental_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer keys kept stable from an earlier run; new members numbered after them."""
    from ladenbuch.functions.calendar import utc_instant_micros
    from ladenbuch.plans.incremental import earlier_customer_dimension, incremental_customer_keys

    store = TableStore(spark, root=_run_folder(spark, "customer_keys"))
    raw = raw_sales(spark, data_dir)
    earlier = store.write(
        "dim_customers_earlier",
        earlier_customer_dimension(raw, utc_instant_micros(EARLIER_RUN_CUTOFF), settings.pseudonym_salt(spark)),
    )
    updated = incremental_customer_keys(earlier, gold_layer(spark, data_dir).silver)
    return store.write("dim_customers", updated)


# ---------------------------------------------------------------- streaming


def sales_stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver kept current from the sales extract read as a stream, with checkpointed restart."""
    from ladenbuch.streaming import jobs as streams

    return streams.sales_stream_silver(spark, *_stream_folders(spark, "stream_silver", data_dir, "sales_master"))


def stream_logistics_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay alerts raised and retracted from the sales stream at the fixed nine-day threshold."""
    from ladenbuch.streaming import jobs as streams

    return streams.stream_logistics_alerts(spark, *_stream_folders(spark, "stream_alerts", data_dir, "sales_master"))


def stream_daily_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue per channel from the sales stream, late arrivals routed to their own table."""
    from ladenbuch.streaming import jobs as streams

    return streams.stream_daily_channel_revenue(spark, *_stream_folders(spark, "stream_daily_revenue", data_dir, "sales_master"))


def stream_latest_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stock per store and SKU from the stream of stock snapshots."""
    from ladenbuch.streaming import jobs as streams

    return streams.stream_latest_stock(spark, *_stream_folders(spark, "stream_stock", data_dir, "inventory_levels"))


def web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clickstream sessions per cookie, split at 30 minutes of inactivity; copies dropped, late events set aside."""
    from ladenbuch.streaming import jobs as streams

    return streams.web_sessions(spark, *_stream_folders(spark, "web", data_dir, "web_traffic"))


def web_conversion_by_lead_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly web sessions, conversions, conversion rate and purchase value per lead source."""
    from ladenbuch.operators.web import web_conversion_by_lead_source as conversion

    return conversion(web_sessions(spark, data_dir))


# ---------------------------------------------------------------- approximate aggregates


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers (HyperLogLog++) and exact orders per month and lead source."""
    from ladenbuch.operators import approx

    g = gold_layer(spark, data_dir)
    return approx.approx_unique_customers(g.fact, g.dim_date)


def approx_processing_p90(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 90th percentile of processing days per month and channel."""
    from ladenbuch.operators import approx

    g = gold_layer(spark, data_dir)
    return approx.approx_processing_p90(g.fact, g.dim_date)


def approx_clv_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """High or low value segment per customer against an approximate median."""
    from ladenbuch.operators import approx

    return approx.approx_clv_segments(gold_layer(spark, data_dir).fact)


# ---------------------------------------------------------------- forecasts


def demand_forecast_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily units per product for the 28 days after the last sale day; written."""
    from ladenbuch.operators import forecasting

    g = gold_layer(spark, data_dir)
    return _publish(spark, data_dir, "demand_forecast", forecasting.demand_forecast(g.fact, g.dim_date))


# Sales before this day train the return model; sales from it on are scored.
RETURN_MODEL_CUTOFF = "2025-09-01"


def return_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return probability of each sale from September 2025 on, from a model fitted on earlier sales."""
    import os

    from ladenbuch.operators import forecasting

    silver = gold_layer(spark, data_dir).silver
    model = forecasting.fit_return_model(silver, RETURN_MODEL_CUTOFF)
    folder = _run_folder(spark, "return_model")
    model.write().save(os.path.join(folder, "model"))
    scored = forecasting.score_returns(model, silver, RETURN_MODEL_CUTOFF)
    return _publish(spark, data_dir, "return_propensity", scored)


def clv_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted next-180-day revenue and lifetime value per customer."""
    from ladenbuch.operators import forecasting

    g = gold_layer(spark, data_dir)
    return forecasting.clv_forecast(g.fact, g.dim_date)


# ---------------------------------------------------------------- further reports


def revenue_per_store_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders and revenue per square metre per store, with the store master's attributes."""
    g = gold_layer(spark, data_dir)
    return reports.revenue_per_store_area(g.fact, g.dim_stores, read_source(spark, data_dir, "store_metadata"))


def campaign_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend in euro, impressions, clicks, click-through rate and cost per click per campaign."""
    return reference.campaign_efficiency(
        read_source(spark, data_dir, "marketing_spend"),
        reference.fx_daily_rates(read_source(spark, data_dir, "exchange_rates")),
    )


def shipment_cost_per_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier cost per sales channel, each shipment's cost shared by its sales."""
    g = gold_layer(spark, data_dir)
    return reports.shipment_cost_per_sale(g.fact, g.dim_logistics, read_source(spark, data_dir, "logistics_transport"))


def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each first-purchase month's customers who buy again in each later month."""
    g = gold_layer(spark, data_dir)
    return analytics.customer_retention_cohorts(g.fact, g.dim_date)


def basket_size_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders (shipments), mean lines and mean basket value per month and channel."""
    g = gold_layer(spark, data_dir)
    return reports.basket_size_by_channel(g.fact, g.dim_logistics, g.dim_date)


def recover_lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions missing from silver although one of their rows has a readable date."""
    return cleaning.recover_lost_sales(raw_sales(spark, data_dir))


def vat_by_tax_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly VAT due at each product's own rate against the flat rate booked."""
    return assortment.vat_by_tax_class(gold_layer(spark, data_dir).silver, read_source(spark, data_dir, "product_catalog"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that share orders, and their lift over chance."""
    return assortment.products_bought_together(gold_layer(spark, data_dir).silver)


def brand_stockout_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue at stock-out risk per brand and category."""
    g = gold_layer(spark, data_dir)
    tiers = reports.oos_risk_tiers(analytics.inventory_resilience(g.fact))
    return assortment.brand_stockout_exposure(g.fact, tiers, g.dim_products, read_source(spark, data_dir, "product_catalog"))


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer references grouped into people by shared e-mail addresses, with revenue per person."""
    return people.duplicate_customers(read_source(spark, data_dir, "crm_customers"), gold_layer(spark, data_dir).silver)


def supplier_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured lead times per product against the planned ones."""
    tables = [read_source(spark, data_dir, name) for name in ("purchase_orders", "goods_receipts", "product_catalog")]
    return purchasing.supplier_lead_times(*tables)


def customer_journey_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by the lead sources of web visits in the 30 days before each sale."""
    return web.customer_journey_attribution(gold_layer(spark, data_dir).silver, read_source(spark, data_dir, "web_traffic"))


def stockout_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion of sessions that viewed a product, by lead source and stock in the web shop."""
    tables = [read_source(spark, data_dir, name) for name in ("web_traffic", "inventory_levels", "store_metadata")]
    return web.stockout_conversion(web_sessions(spark, data_dir), *tables)


def return_rate_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products, stores, channels and pairs of such traits with more returns than chance explains."""
    return returns.return_rate_drivers(gold_layer(spark, data_dir).silver)


def stock_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stock count against what deliveries and sales since the count before lead to expect."""
    orders, receipts = (read_source(spark, data_dir, name) for name in ("purchase_orders", "goods_receipts"))
    return stock.stock_shrinkage(read_source(spark, data_dir, "inventory_levels"), gold_layer(spark, data_dir).silver, orders, receipts)


def stock_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units to move between stores, so that none runs out before a supplier could deliver."""
    inventory, catalog = (read_source(spark, data_dir, name) for name in ("inventory_levels", "product_catalog"))
    return stock.stock_transfer_plan(inventory, gold_layer(spark, data_dir).silver, catalog)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loyalty tier and address of each customer over time, with the sales of each version; written.

    The history of an earlier export is stored first, and the later rows are applied to it.
    """
    from ladenbuch.functions.calendar import utc_instant_micros

    crm = read_source(spark, data_dir, "crm_customers")
    store = TableStore(spark, root=_run_folder(spark, "customer_history"))
    earlier = crm.where(F.unix_micros("Updated_At") < utc_instant_micros(EARLIER_RUN_CUTOFF))
    stored = store.write("versions", people.customer_versions(earlier))
    versions = store.write("versions", people.customer_versions(crm, stored))
    return store.write("customer_history", people.credited_versions(versions, gold_layer(spark, data_dir).silver))


def upsell_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five products to offer each customer of low value and low cost."""
    g = gold_layer(spark, data_dir)
    optimize = analytics.clv_cac_quadrant(g.fact).where(F.col("Quadrant") == "Optimize").select("Customer_Key")
    return assortment.upsell_offers(g.silver, optimize.join(g.dim_customers, "Customer_Key"))


# The day on which the churn model predicts who buys nothing in the next 90 days.
CHURN_DAY = "2025-12-01"


def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each active customer stops buying; the fitted model and the scores are written."""
    import os
    from datetime import date

    from ladenbuch.operators import forecasting

    silver, day = gold_layer(spark, data_dir).silver, date.fromisoformat(CHURN_DAY)
    model = forecasting.fit_churn_model(silver, day)
    model.write().save(os.path.join(_run_folder(spark, "churn_model"), "model"))
    return _publish(spark, data_dir, "churn_risk", forecasting.churn_risk(model, silver, day))


# Customers without any activity since this day are erased.
ACTIVE_SINCE = "2025-03-01"


def erase_inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver after erasing the customers inactive for a year from all stored tables; sales figures stay."""
    from ladenbuch.plans import erasure

    crm, web_events = (read_source(spark, data_dir, name) for name in ("crm_customers", "web_traffic"))
    silver = erasure.erase_inactive_customers(spark, gold_layer(spark, data_dir).silver, crm, web_events, ACTIVE_SINCE)
    return silver.select("Transaction_ID", "Date", "Customer_Ref", "Customer_Hash", "Revenue_EUR", "Erased")
