"""Transactions whose winning row has an unreadable date, on rows made up for the test."""

import datetime as dt

from ladenbuch.operators import cleaning


def _raw(spark, scratch_dir, rows):
    noon = dt.datetime(2025, 1, 1, 12)
    schema = ", ".join(f"{c} string" for c in cleaning.RAW_COLUMNS[:-1]) + ", Ingested_At timestamp"
    blank = dict.fromkeys(cleaning.RAW_COLUMNS)
    full = [blank | {"Unit_Price_EUR": "10", "Ingested_At": noon + dt.timedelta(hours=hour)} | row for hour, row in rows]
    path = f"{scratch_dir}/sales"
    spark.createDataFrame([tuple(r[c] for c in cleaning.RAW_COLUMNS) for r in full], schema).write.parquet(path)
    return cleaning.with_row_ids(spark.read.parquet(path))


def test_lost_sales_come_back_with_their_latest_readable_date(spark, scratch_dir):
    raw = _raw(spark, scratch_dir, [
        (0, {"Transaction_ID": "A", "Date": "2025-01-02", "Quantity": "1"}),
        (1, {"Transaction_ID": "A", "Date": "2025-01-03", "Quantity": "2", "Return_Status": "1.0"}),
        (2, {"Transaction_ID": "A", "Date": "INVALID_DATE", "Quantity": "3"}),
        (0, {"Transaction_ID": "B", "Date": "2025-01-02", "Quantity": "4"}),
        (0, {"Transaction_ID": "C", "Date": "01.02.2025", "Quantity": "5"}),
        (0, {"Transaction_ID": None, "Date": "2025-1-4", "Quantity": "7", "City": "Ulm"}),
        (0, {"Transaction_ID": None, "Date": "2025-01-04", "Quantity": "6", "City": None}),
        (0, {"Transaction_ID": None, "Date": None, "Quantity": "8"}),
    ])
    found = {r["Transaction_ID"]: r for r in cleaning.recover_lost_sales(raw).collect()}
    assert set(found) == {"A", None}
    lost = found["A"]
    assert (lost["Date"], lost["Blocking_Date"], lost["Quantity"], lost["Return_Status"]) == (dt.date(2025, 1, 3), "INVALID_DATE", 2.0, 1)
    # Equal days and ingestion: the smaller date text wins, column by column.
    assert (found[None]["Quantity"], found[None]["Blocking_Date"]) == (6.0, None)
    silver = {r[0] for r in cleaning.dedup_valid(raw).select("Transaction_ID").collect()}
    assert silver == {"B"}
