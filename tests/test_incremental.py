"""Daily silver merges across runs, and stable customer keys."""

import os

from pyspark.sql import functions as F

from ladenbuch import jobs
from ladenbuch.plans.gold import raw_sales
from ladenbuch.plans.incremental import DailySilverLog, incremental_customer_keys

from .conftest import data_dir


def test_daily_merge_resumes_and_equals_batch(spark, scratch_dir):
    folder = data_dir("sf0.01")
    raw = raw_sales(spark, folder)
    log = DailySilverLog(spark, os.path.join(scratch_dir, "silver"))
    first = log.apply(raw, max_days=40)
    assert len(first) == 40
    # A later run (after a stop) applies only the remaining days.
    resumed = DailySilverLog(spark, os.path.join(scratch_dir, "silver"))
    rest = resumed.apply(raw)
    assert not set(first) & set(rest)
    assert resumed.apply(raw) == []
    cols = [c for c in jobs.silver_sales(spark, folder).columns]
    final = resumed.silver().select(*cols)
    batch = jobs.silver_sales(spark, folder).select(*cols)
    assert final.exceptAll(batch).count() == 0 and batch.exceptAll(final).count() == 0
    # The stored table as of the first batch's last day equals silver over those rows only.
    as_of = max(first)
    early = raw.where(F.to_date(F.from_utc_timestamp("Ingested_At", "UTC")) <= F.lit(as_of))
    from ladenbuch.operators import cleaning

    expected = cleaning.silver_from_valid(cleaning.dedup_valid(early), "ladenbuch-default-salt").select(*cols)
    got = resumed.silver(as_of=as_of).select(*cols)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_stored_silver_has_all_columns_and_follows_its_source(spark, scratch_dir):
    folder = data_dir("sf0.001")
    root = os.path.join(scratch_dir, "stored")
    log = DailySilverLog(spark, root)
    assert log.stored("monday") is None
    raw = raw_sales(spark, folder)
    log.apply(raw, max_days=5)
    early = log.store("monday")
    expected = jobs.silver_sales(spark, folder)
    assert early.columns == expected.columns and "Regional_Manager" not in early.columns
    assert DailySilverLog(spark, root).stored("monday").exceptAll(early).isEmpty()
    # Another state of the source means that rows may be missing.
    assert DailySilverLog(spark, root).stored("tuesday") is None
    log.apply(raw)
    log.store("tuesday")
    stored = DailySilverLog(spark, root).stored("tuesday")
    assert stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored).isEmpty()
    assert log.stored("monday") is None


def test_stable_customer_keys(spark):
    folder = data_dir("sf0.01")
    out = jobs.incremental_dimension_keys(spark, folder)
    n = out.count()
    assert out.select("Customer_Key").distinct().count() == n
    assert out.agg(F.min("Customer_Key"), F.max("Customer_Key")).first() == (1, n)
    known = out.where(~F.col("Is_New"))
    new = out.where(F.col("Is_New"))
    assert new.count() == 0 or new.agg(F.min("Customer_Key")).first()[0] == known.agg(F.max("Customer_Key")).first()[0] + 1
    # An earlier member keeps its key even when the later dimension would number it differently.
    earlier = spark.createDataFrame(
        [("DE-CUST-X", "0xabc", "Nowhere", None, 1)], "Customer_Ref string, Customer_Hash string, City string, "
        "State_Full string, Customer_Key int")
    silver = jobs.silver_sales(spark, folder)
    merged = incremental_customer_keys(earlier, silver)
    assert merged.where("Customer_Ref = 'DE-CUST-X'").first()["Customer_Key"] == 1
    assert merged.where("Is_New").agg(F.min("Customer_Key")).first()[0] == 2


def test_stable_keys_against_duckdb(spark):
    import duckdb

    from ladenbuch import sql

    from .compare import duck

    folder = data_dir("sf0.01")
    before = duckdb.connect()
    before.execute("SET TimeZone = 'UTC'")
    before.execute(f"""CREATE VIEW sales_master AS SELECT * FROM read_parquet('{folder}/sales_master.parquet')
                       WHERE Ingested_At < TIMESTAMPTZ '2025-06-01 00:00:00+00'""")
    earlier = {r[0]: (r[1], r[2], r[3]) for r in before.sql(sql.statement("dim_customers")).fetchall()}
    current = duck(folder)
    first_pos = current.sql(sql.chain() + " SELECT Customer_Ref, min(silver_pos) FROM ordered GROUP BY 1").fetchall()
    new_refs = [ref for ref, _ in sorted(((r, p) for r, p in first_pos if r not in earlier), key=lambda x: x[1])]
    top = max(v[2] for v in earlier.values())
    expected_new = {ref: top + i + 1 for i, ref in enumerate(new_refs)}
    got = {r["Customer_Ref"]: r for r in jobs.incremental_dimension_keys(spark, folder).collect()}
    assert set(got) == set(earlier) | set(expected_new)
    for ref, (city, state, key) in earlier.items():
        assert (got[ref]["City"], got[ref]["State_Full"], got[ref]["Customer_Key"], got[ref]["Is_New"]) == (
            city, state, key, False)
    for ref, key in expected_new.items():
        assert got[ref]["Customer_Key"] == key and got[ref]["Is_New"] is True
