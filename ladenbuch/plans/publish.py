"""Publishing the gold layer: full refresh, delimited export and typed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ladenbuch.operators import analytics
from ladenbuch.plans.gold import GoldLayer, build_gold, remember_gold_layer
from ladenbuch.sources import TableStore, export_delimited, read_sources

ANALYTICAL_TABLES = {
    "analytics_inventory": analytics.inventory_resilience,
    "analytics_marketing": analytics.marketing_attribution,
    "analytics_logistics_alerts": analytics.logistics_alerts,
    "analytics_revenue_simulation": analytics.revenue_uplift,
    "analytics_clv_cac": analytics.clv_cac_quadrant,
}

PUBLISHED_ORDER = [
    "fact_sales", "dim_customers", "dim_products", "dim_stores", "dim_date", "dim_logistics",
    *ANALYTICAL_TABLES,
]


def analytical_tables(fact: DataFrame) -> dict[str, DataFrame]:
    return {name: build(fact) for name, build in ANALYTICAL_TABLES.items()}


def published_analytics(gold: GoldLayer, *names: str) -> dict[str, DataFrame]:
    """The written analytical tables that belong to this version of the fact; missing ones are written first."""
    missing = {name: ANALYTICAL_TABLES[name](gold.fact) for name in names if name not in gold.analytics}
    gold.analytics.update(gold.store.write_many(missing))
    return {name: gold.analytics[name] for name in names}


def _counts(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(
        [(n, counts[n]) for n in PUBLISHED_ORDER if n in counts], "table_name string, row_count bigint"
    )


def read_back_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per written table, counted from the files in one job."""
    stacked = None
    for name in PUBLISHED_ORDER:
        if name in tables:
            part = tables[name].select(F.lit(name).alias("table_name"))
            stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))


def gold_refresh(spark: SparkSession, data_dir: str, database: str = "ladenbuch_gold") -> DataFrame:
    """Raw to silver, five dimensions, the fact and five analytical tables, all written.

    Reads all nine sources (only sales affect the values). Each run writes new
    versions and re-points the catalog tables of ``database`` to them, so a
    rerun replaces what the names resolve to. Returns rows read back per table.
    """
    read_sources(spark, data_dir)  # every source must resolve with its declared columns
    store = TableStore(spark, database=database)
    gold = build_gold(spark, data_dir, store)
    remember_gold_layer(spark, data_dir, gold)
    written = dict(gold.tables())
    analytics = store.write_many(analytical_tables(gold.fact))
    gold.analytics.update(analytics)
    written.update(analytics)
    counts = {r["table_name"]: r["row_count"] for r in read_back_counts(written).collect()}
    return _counts(spark, counts)


def export_gold_layer(
    spark: SparkSession, gold: GoldLayer, output_dir: str, database: str = "ladenbuch_export"
) -> DataFrame:
    """Eleven header-bearing comma-delimited folders; row counts read back from the files.

    Each export is a new folder; the catalog tables of ``database`` are
    re-pointed to it, so a rerun replaces what the names resolve to.
    """
    tables = {**gold.tables(), **published_analytics(gold, *ANALYTICAL_TABLES)}
    folders = export_delimited(tables, output_dir)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    text_schemas = {
        name: T.StructType([T.StructField(f.name, T.StringType()) for f in df.schema.fields])
        for name, df in tables.items()
    }
    for name, folder in folders.items():
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        spark.catalog.createTable(f"{database}.{name}", path=folder, source="csv", schema=text_schemas[name],
                                  header="true", multiLine="true", escape='"')
    back = {
        name: spark.read.schema(text_schemas[name]).option("header", True).option("multiLine", True).option("escape", '"').csv(folder)
        for name, folder in folders.items()
    }
    counts = {r["table_name"]: r["row_count"] for r in read_back_counts(back).collect()}
    return _counts(spark, counts)


TYPED_FACT = {
    "Transaction_ID": "string", "Date_Key": "int", "Customer_Key": "int", "Product_Key": "int", "Store_Key": "int",
    "Logistics_Key": "int", "Quantity": "smallint", "Unit_Price_EUR": "decimal(10,2)", "Net_Price_EUR": "decimal(10,2)",
    "Net_Total_Calc": "decimal(12,2)", "VAT_Amount": "decimal(10,2)", "Gross_Total_Calc": "decimal(12,2)",
    "Revenue_EUR": "decimal(12,2)", "Discount_Rate": "decimal(5,4)", "Tax_Rate_MwSt": "decimal(4,4)",
    "Return_Status": "tinyint", "Is_Wholesale": "boolean", "Customer_Feedback": "tinyint", "Payment_Method": "string",
    "Lead_Source": "string", "Channel": "string", "Postal_Code_Clean": "string", "Processing_Time_Days": "tinyint",
    "Customer_Hash": "string",
}
TYPED_DIMENSIONS = {"Year": "smallint", "Quarter": "tinyint", "Month": "tinyint", "Week": "tinyint", "Processing_Time_Days": "tinyint"}
# Defaults that replace NULL in the typed fact.
TYPED_DEFAULTS = {"Discount_Rate": 0, "Tax_Rate_MwSt": 0.19, "Return_Status": 0, "Is_Wholesale": False}


def typed(name: str, kind: str) -> Column:
    """A column in its declared type; decimals round half away from zero, whole numbers are cut, NULL when out of range."""
    value = F.col(name)
    if kind in ("smallint", "tinyint"):
        value = value.try_cast("double")
        value = value - value % F.lit(1.0)
    value = value.try_cast(kind)
    if name in TYPED_DEFAULTS:
        value = F.coalesce(value, F.lit(TYPED_DEFAULTS[name]).cast(kind))
    return value.alias(name)


def typed_fact(fact: DataFrame) -> DataFrame:
    """The fact with all its columns in their declared types, defaults in place of NULL."""
    return fact.select(*[typed(name, kind) for name, kind in TYPED_FACT.items()])


def typed_dimension(dimension: DataFrame) -> DataFrame:
    """A dimension with its keys and small numbers in their declared types."""
    kinds = {c: "int" if c.endswith("_Key") else TYPED_DIMENSIONS.get(c) for c in dimension.columns}
    return dimension.select(*[typed(name, kind) if kind else F.col(name) for name, kind in kinds.items()])


def typed_gold_tables(spark: SparkSession, gold: GoldLayer, database: str = "ladenbuch_typed") -> DataFrame:
    """Stores the typed fact and the five dimensions (keys as int) in the catalog; returns the fact."""
    store = TableStore(spark, database=database)
    tables = {name: typed_fact(df) if name == "fact_sales" else typed_dimension(df) for name, df in gold.tables().items()}
    return store.write_many(tables)["fact_sales"]
