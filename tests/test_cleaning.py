"""Cleaning rules on hand-made sales rows, and the audit and quarantine laws on odd data."""

import datetime as dt
import re

from pyspark.sql import functions as F

from ladenbuch.operators import cleaning
from ladenbuch.sources.schemas import SOURCE_SCHEMAS

from .conftest import data_dir


def sales(spark, rows):
    """Raw sales rows from dicts; unspecified text columns are NULL.

    The rows, including their deliberately dirty values, are made up for the tests.
    """
    schema = SOURCE_SCHEMAS["sales_master"]
    base = dt.datetime(2025, 1, 1)
    full = [tuple(r.get(f.name, base if f.name == "Ingested_At" else None) for f in schema.fields) for r in rows]
    return cleaning.with_row_ids(spark.createDataFrame(full, schema))


def test_dedup_runs_before_parsing(spark):
    raw = sales(spark, [
        {"Transaction_ID": "T1", "Date": "2024-05-01", "Quantity": "1"},
        {"Transaction_ID": "T1", "Date": "INVALID_DATE", "Quantity": "2"},  # greatest text wins, then fails
        {"Transaction_ID": "T2", "Date": "2024-05-02"},
        {"Transaction_ID": "T2", "Date": None},  # a NULL date ranks above any text
        {"Transaction_ID": "T3", "Date": "2024-05-03", "Quantity": "1"},
        {"Transaction_ID": "T3", "Date": "2024-05-03", "Quantity": "5",
         "Ingested_At": dt.datetime(2025, 2, 1)},  # same date: the later ingestion wins
        {"Transaction_ID": None, "Date": "2024-06-01"},
        {"Transaction_ID": None, "Date": "2024-06-02"},  # NULL IDs form one group
    ])
    got = {r["Transaction_ID"]: r for r in cleaning.dedup_valid(raw).collect()}
    assert set(got) == {"T3", None}
    assert got["T3"]["Quantity"] == "5"
    assert got[None]["Sale_Date"] == dt.date(2024, 6, 2)


def test_pricing_and_standardisation(spark):
    raw = sales(spark, [
        {"Transaction_ID": "A", "Date": "2024-05-01", "Unit_Price_EUR": "100", "Quantity": "2.0",
         "Discount_Code": "SUMMER10", "Postal_Code": "1067.0", "Is_Wholesale": " TRUE ", "Return_Status": "1.0",
         "State": "NRW", "Channel": None, "Regional_Manager": "Zoe", "Customer_Feedback": "4"},
        {"Transaction_ID": "B", "Date": "2024-05-01", "Unit_Price_EUR": "12,50", "Quantity": "N/A",
         "Discount_Code": "summer10", "Postal_Code": "123456", "Is_Wholesale": "yes", "Return_Status": None,
         "State": "Berlin", "Channel": "mobile", "Regional_Manager": "Anna", "Customer_Feedback": "x"},
        {"Transaction_ID": "C", "Date": "2024-05-01", "Unit_Price_EUR": "10", "Quantity": "1",
         "Postal_Code": None, "Is_Wholesale": "1", "Channel": "Mobile", "Regional_Manager": None},
        {"Transaction_ID": "D", "Date": "2024-05-01", "Channel": "Mobile", "Postal_Code": "D-12345"},
    ])
    silver = {r["Transaction_ID"]: r for r in cleaning.silver_sales(raw, "salt").collect()}
    a, b, c, d = silver["A"], silver["B"], silver["C"], silver["D"]
    assert (a["Net_Price_EUR"], a["Net_Total_Calc"], a["VAT_Amount"], a["Gross_Total_Calc"]) == (90.0, 180.0, 34.2, 214.2)
    assert a["Postal_Code_Clean"] == "01067" and a["Discount_Rate"] == 0.1
    assert a["Is_Wholesale"] is True and a["Return_Status"] == 1 and a["State_Full"] == "Nordrhein-Westfalen"
    assert a["Channel"] == "Mobile"  # imputed with the most frequent value
    assert b["Unit_Price_EUR"] is None and b["Quantity"] is None and b["Revenue_EUR"] is None
    assert b["Discount_Rate"] == 0.0 and b["Postal_Code_Clean"] == "INVALID" and b["Channel"] == "mobile"
    assert b["Is_Wholesale"] is False and b["Return_Status"] == 0 and b["Customer_Feedback"] is None
    assert c["Postal_Code_Clean"] == "INVALID" and c["Is_Wholesale"] is False
    assert d["Postal_Code_Clean"] == "INVALID"
    assert (a["Regional_Manager_ID"], b["Regional_Manager_ID"], c["Regional_Manager_ID"]) == (1, 0, -1)
    assert "Internal_Notes" not in cleaning.SILVER_COLUMNS and "Regional_Manager" not in cleaning.SILVER_COLUMNS


def test_audit_and_quarantine_account_for_every_row(spark):
    from ladenbuch.plans.gold import raw_sales

    raw = raw_sales(spark, data_dir("odd"))
    audit = {r["metric"]: r["value"] for r in cleaning.cleaning_audit(raw).collect()}
    assert audit["raw_rows"] == (
        audit["full_duplicates_removed"] + audit["id_duplicates_removed"]
        + audit["invalid_dates_removed"] + audit["clean_rows"]
    )
    silver_rows = cleaning.dedup_valid(raw).count()
    assert audit["clean_rows"] == silver_rows
    rejects = cleaning.reject_rows(raw)
    assert rejects.count() + silver_rows == raw.count()
    reasons = {r["Reject_Reason"]: r["count"] for r in rejects.groupBy("Reject_Reason").count().collect()}
    assert reasons.get("duplicate_row", 0) == audit["full_duplicates_removed"]
    assert reasons.get("superseded_id", 0) == audit["id_duplicates_removed"]
    assert reasons.get("invalid_date", 0) == audit["invalid_dates_removed"]
    # Brute force: distinct rows and distinct IDs counted directly.
    distinct_rows = raw.drop(cleaning.ROW_ID).distinct().count()
    distinct_ids = raw.select("Transaction_ID").distinct().count()
    assert audit["full_duplicates_removed"] == raw.count() - distinct_rows
    assert audit["id_duplicates_removed"] == distinct_rows - distinct_ids


def test_mode_ties_go_to_the_smallest_value(spark):
    raw = sales(spark, [
        {"Transaction_ID": "A", "Date": "2024-05-01", "Payment_Method": "PayPal", "Lead_Source": "SEO"},
        {"Transaction_ID": "B", "Date": "2024-05-01", "Payment_Method": "Klarna", "Lead_Source": "Ads"},
        {"Transaction_ID": "C", "Date": "2024-05-01", "Payment_Method": None, "Lead_Source": None},
        {"Transaction_ID": "D", "Date": "2024-05-01", "Payment_Method": "klarna", "Lead_Source": "ads"},
    ])
    got = {r["Transaction_ID"]: r for r in cleaning.silver_sales(raw, "salt").collect()}
    # Upper-case letters come before lower-case ones in code-point order.
    assert got["C"]["Payment_Method"] == "Klarna" and got["C"]["Lead_Source"] == "Ads"
    assert got["C"]["Channel"] is None  # no value to impute from


def test_whole_rows_are_not_sorted_before_the_shuffle(spark):
    # Made-up sales: repeated transactions with ties and missing dates, and several rows without an ID.
    days = [None, "2025-01-01", "2025-01-02", "soon"]
    rows = [(None if i % 5 == 0 else f"T{i % 7}", days[i % 4], dt.datetime(2025, 2, 1 + i % 3)) for i in range(60)]
    found = spark.createDataFrame(rows, "Transaction_ID string, Date string, Ingested_At timestamp")
    raw = found.withColumns({c: F.lit("x") for c in cleaning.RAW_COLUMNS if c not in found.columns}).withColumn(
        cleaning.ROW_ID, F.monotonically_increasing_id()
    )
    kept = cleaning.latest_whole_rows(raw)
    assert {r[0] for r in kept.select(cleaning.ROW_ID).collect()} == {
        r[0] for r in cleaning.latest_per_transaction(raw).select(cleaning.ROW_ID).collect()
    }
    assert kept.count() == 8
    assert "WindowGroupLimit" not in cleaning.dedup_valid(raw)._jdf.queryExecution().toString()


def test_texts_are_shuffled_as_one_and_come_back_whole(spark):
    # Made-up texts, with the characters that joining uses itself.
    odd = [None, "", " ", "\u0001", "\u0002", "\u00011", "\u00012", "a\u0001\u0002b", "Köln"]
    texts = [c for c in cleaning.SILVER_INPUT_COLUMNS if c not in ("Transaction_ID", "Date", "Ingested_At", "Sale_Date")]
    raw = sales(spark, [
        {"Transaction_ID": f"T{i // 2}", "Date": f"2025-01-{i + 1:02}"} | {c: odd[(i + k) % len(odd)] for k, c in enumerate(texts)}
        for i in range(18)
    ])
    expected = cleaning.dedup_valid(raw).select(*cleaning.SILVER_INPUT_COLUMNS)
    found = cleaning.silver_input(raw)
    assert found.count() == 9 and found.exceptAll(expected).isEmpty()
    plan = spark._jvm.PythonSQLUtils.explainString(found._jdf.queryExecution(), "formatted")
    shuffled = [int(n) for n in re.findall(r"\) Exchange\s*\nInput \[(\d+)\]", plan)]
    assert shuffled and max(shuffled) <= 5
