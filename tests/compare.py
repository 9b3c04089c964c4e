"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = [
    "sales_master", "crm_customers", "product_catalog", "store_metadata", "exchange_rates",
    "logistics_transport", "marketing_spend", "inventory_levels", "web_traffic", "purchase_orders",
    "goods_receipts",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, int):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "__float__") and not isinstance(v, str):
        return round(float(v), places)
    return v


def rows_of_spark(df, columns: list[str]) -> list[tuple]:
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    idx = [rel.columns.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def diff(a: list[tuple], b: list[tuple], places: int = 6) -> tuple[Counter, Counter]:
    ca = Counter(tuple(_norm(v, places) for v in r) for r in a)
    cb = Counter(tuple(_norm(v, places) for v in r) for r in b)
    return ca - cb, cb - ca
