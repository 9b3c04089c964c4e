"""Data-quality checks on the gold layer, returned as tables.

Parquet tables enforce neither keys nor NOT NULL, so the rules the schema
declares are counted, never enforced by dropping rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNIQUE_KEYS = [
    ("dim_date", "Date_Key"), ("dim_date", "Date"),
    ("dim_customers", "Customer_Key"), ("dim_customers", "Customer_Ref"),
    ("dim_products", "Product_Key"), ("dim_products", "Product_SKU"),
    ("dim_stores", "Store_Key"), ("dim_stores", "Store_Code"),
    ("dim_logistics", "Logistics_Key"), ("dim_logistics", "Shipping_ID"),
    ("fact_sales", "Transaction_ID"),
]

FOREIGN_KEYS = [
    ("Date_Key", "dim_date"), ("Customer_Key", "dim_customers"), ("Product_Key", "dim_products"),
    ("Store_Key", "dim_stores"), ("Logistics_Key", "dim_logistics"),
]


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-NULL values occurring more than once, per declared key."""
    checks = []
    for table, column in UNIQUE_KEYS:
        repeats = (
            tables[table].where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") > 1)
        )
        checks.append(
            repeats.agg(F.count(F.lit(1)).alias("violations")).select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "violations"
            )
        )
    return _union_all(checks)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose key is missing from its dimension, and fact rows with a NULL key."""
    fact = tables["fact_sales"]
    checks = []
    for column, dim in FOREIGN_KEYS:
        keys = tables[dim].select(column)
        # Rows per key first: the anti-join is dimension-sized and a hot key is one row.
        per_key = fact.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
        orphans = per_key.where(F.col(column).isNotNull()).join(keys, column, "left_anti")
        checks.append(
            orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("orphans")).select(
                F.lit(column).alias("column_name"), F.lit(dim).alias("dimension"), "orphans",
                per_key.where(F.col(column).isNull()).agg(F.coalesce(F.sum("_n"), F.lit(0))).scalar().alias(
                    "null_keys"
                ),
            )
        )
    return _union_all(checks)


def _rules() -> dict[str, list[tuple[str, str, object]]]:
    """Declared rules per table: (column, kind, parameter)."""
    date_cols = ["Date", "Year", "Quarter", "Month", "Month_Name", "Week", "Day_of_Week", "Is_Weekend", "Date_Key"]
    return {
        "dim_date": [(c, "not_null", None) for c in date_cols]
        + [("Quarter", "range", (1, 4)), ("Month", "range", (1, 12)),
           ("Month_Name", "max_len", 10), ("Day_of_Week", "max_len", 10)],
        "dim_customers": [
            ("Customer_Ref", "not_null", None), ("Customer_Ref", "max_len", 20),
            ("Customer_Hash", "not_null", None), ("Customer_Hash", "max_len", 18),
            ("City", "max_len", 100), ("State_Full", "max_len", 50),
        ],
        "dim_products": [("Product_SKU", "not_null", None), ("Product_SKU", "max_len", 20)],
        "dim_stores": [
            ("Store_Code", "not_null", None), ("Store_Code", "max_len", 10),
            ("City", "max_len", 100), ("State_Full", "max_len", 50),
        ],
        "dim_logistics": [
            ("Shipping_ID", "not_null", None), ("Shipping_ID", "max_len", 15), ("Channel", "max_len", 20),
        ],
        "fact_sales": [
            ("Transaction_ID", "not_null", None), ("Date_Key", "not_null", None),
            ("Quantity", "not_null", None), ("Unit_Price_EUR", "not_null", None),
            ("Transaction_ID", "max_len", 15), ("Quantity", "range", (-32768, 32767)),
            ("Discount_Rate", "range", (0, 0.2)), ("Return_Status", "range", (0, 1)),
            ("Customer_Feedback", "range", (1, 5)), ("Payment_Method", "max_len", 20),
            ("Lead_Source", "max_len", 20), ("Channel", "max_len", 20), ("Postal_Code_Clean", "len", 5),
        ],
    }


def _rule_name(column: str, kind: str, param) -> str:
    if kind == "not_null":
        return f"{column}:not_null"
    if kind == "max_len":
        return f"{column}:max_len_{param}"
    if kind == "len":
        return f"{column}:len_{param}"
    lo, hi = param
    return f"{column}:range_{lo}_{hi}"


def _breaks(column: str, kind: str, param):
    c = F.col(column)
    if kind == "not_null":
        return c.isNull()
    if kind == "max_len":
        return F.char_length(c) > F.lit(param)
    if kind == "len":
        return F.char_length(c) != F.lit(param)
    lo, hi = param
    return ~c.between(F.lit(lo), F.lit(hi))


def check_column_rules(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking each not-NULL, length and range rule; one aggregate per table."""
    checks = []
    for table, rules in _rules().items():
        names = [_rule_name(*r) for r in rules]
        counts = tables[table].agg(
            *[F.count_if(F.coalesce(_breaks(*r), F.lit(False))).alias(f"_r{i}") for i, r in enumerate(rules)]
        )
        stacked = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"_r{i}").alias("violations"))
                          for i, n in enumerate(names)])
            ).alias("_x")
        )
        checks.append(stacked.select(F.lit(table).alias("table_name"), "_x.rule", "_x.violations"))
    return _union_all(checks)


def master_key_coverage(dims: dict[str, DataFrame], masters: dict[str, DataFrame]) -> DataFrame:
    """Members of each dimension whose natural key its master source lacks (NULL always lacks)."""
    plan = [
        ("customers", "dim_customers", "crm_customers", "Customer_Ref"),
        ("products", "dim_products", "product_catalog", "Product_SKU"),
        ("logistics", "dim_logistics", "logistics_transport", "Shipping_ID"),
    ]
    from ladenbuch.operators.dimensions import flag_master_membership

    rows = []
    for label, dim, master, key in plan:
        flagged = flag_master_membership(dims[dim].select(key), masters[master], key)
        rows.append(
            flagged.agg(
                F.count(F.lit(1)).alias("members"), F.count_if(~F.col("In_Master")).alias("missing_from_master")
            ).select(F.lit(label).alias("dimension"), "members", "missing_from_master")
        )
    return _union_all(rows)


# Personal data patterns that must not survive pseudonymisation.
PII_PATTERNS = {
    "customer_ref": r"^DE-CUST-[0-9]+\z",
    "email": r"[^\s@]+@[^\s@]+\.[A-Za-z]+",
    "phone": r"\+49(\s*[0-9])+",
}


def gdpr_pii_scan(tables: dict[str, DataFrame], managers: DataFrame) -> DataFrame:
    """Findings of personal data per table, text column and kind.

    Each table is scanned in place and only its counts leave the scan. The names
    of the regional managers, who are staff and few, travel to the rows.
    """
    names = managers.agg(F.collect_set("Regional_Manager")).scalar()
    scans = []
    for name, df in tables.items():
        text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        if not text_cols:
            continue
        counts = []
        for c in text_cols:
            hits = {kind: F.col(c).rlike(pattern) for kind, pattern in PII_PATTERNS.items()}
            hits["manager_name"] = F.array_contains(F.col("_names"), F.col(c))
            counts += [
                F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("kind"), F.count_if(hit).alias("findings"))
                for kind, hit in hits.items()
            ]
        found = df.select(*text_cols, names.alias("_names")).agg(F.array(*counts).alias("_found"))
        scans.append(found.select(F.lit(name).alias("table_name"), F.inline("_found")))
    return _union_all(scans).where("findings > 0")
