"""Building the gold layer: silver, five dimensions and the fact, written as tables.

Every later job reads these written tables, so the build runs once per input
folder and session and the lineage of the analytics starts at a table on shared
storage rather than at the raw extract.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ladenbuch import settings
from ladenbuch.operators import cleaning, dimensions
from ladenbuch.operators.fact import fact_sales
from ladenbuch.sources import TableStore, read_source, source_state

GOLD_TABLES = ["fact_sales", "dim_customers", "dim_products", "dim_stores", "dim_date", "dim_logistics"]


@dataclass
class GoldLayer:
    silver: DataFrame
    dim_customers: DataFrame
    dim_products: DataFrame
    dim_stores: DataFrame
    dim_date: DataFrame
    dim_logistics: DataFrame
    fact: DataFrame
    store: TableStore
    # Analytical tables written from exactly this fact, by name.
    analytics: dict[str, DataFrame] = field(default_factory=dict)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "fact_sales": self.fact,
            "dim_customers": self.dim_customers,
            "dim_products": self.dim_products,
            "dim_stores": self.dim_stores,
            "dim_date": self.dim_date,
            "dim_logistics": self.dim_logistics,
        }


def raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw sales extract with row identities."""
    return cleaning.with_row_ids(read_source(spark, data_dir, "sales_master"))


def build_silver(spark: SparkSession, raw: DataFrame, store: TableStore, dates_first: bool = False) -> DataFrame:
    """The silver table, written; ``dates_first`` keeps transactions whose winning row has an unreadable date."""
    valid = cleaning.silver_input(raw, dates_first).persist()
    try:
        silver = cleaning.silver_from_valid(valid, settings.pseudonym_salt(spark))
        # Sorted by day within each file, so Parquet statistics skip row groups
        # for date-bounded reads.
        return store.write("silver_sales", silver.sortWithinPartitions("Date"))
    finally:
        valid.unpersist()


def build_gold_from_silver(spark: SparkSession, silver: DataFrame, store: TableStore) -> GoldLayer:
    built = dimensions.sales_dimensions(silver)
    built["dim_date"] = dimensions.dim_date(silver)
    dims = store.write_many(built)
    fact = store.write(
        "fact_sales",
        fact_sales(silver, buckets=settings.salt_buckets(spark), **dims).sortWithinPartitions("Date_Key"),
    )
    return GoldLayer(silver=silver, fact=fact, store=store, **dims)


def build_gold(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> GoldLayer:
    """Raw sales to silver, dimensions and fact, each written as a table."""
    store = store or TableStore(spark)
    silver = build_silver(spark, raw_sales(spark, data_dir), store)
    return build_gold_from_silver(spark, silver, store)


_BUILT: dict[tuple[str, ...], GoldLayer] = {}


def _key(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    """What a built gold layer depends on: session, folder, state of its sales files and salt."""
    state = source_state(spark, data_dir, "sales_master")
    return (spark.sparkContext.applicationId, data_dir.rstrip("/"), state, settings.pseudonym_salt(spark))


def gold_layer(spark: SparkSession, data_dir: str) -> GoldLayer:
    """The gold layer of ``data_dir``, built once per session and state of the sales files."""
    key = _key(spark, data_dir)
    if key not in _BUILT:
        _BUILT[key] = build_gold(spark, data_dir)
    return _BUILT[key]


def remember_gold_layer(spark: SparkSession, data_dir: str, gold: GoldLayer) -> None:
    """Makes a freshly built gold layer the one later jobs of this session read."""
    _BUILT[_key(spark, data_dir)] = gold


def forget_gold_layers() -> None:
    """Drops the session's memory of built gold layers (their files stay)."""
    _BUILT.clear()
