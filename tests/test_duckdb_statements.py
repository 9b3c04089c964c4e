"""Batch jobs against their DuckDB statements, on the sample and on odd rows.

On the odd rows some transactions have several rows tied on date and
ingestion time; which of them wins is open, so those transactions are left out
of the comparison there.
"""

import pytest

from ladenbuch import jobs, sql

from .compare import diff, duck, rows_of_duck, rows_of_spark
from .conftest import data_dir


@pytest.mark.parametrize("name", sql.names())
def test_job_matches_duckdb_statement(spark, name):
    folder = data_dir("sf0.01")
    con = duck(folder)
    statement = sql.statement(name)
    result = getattr(jobs, name)(spark, folder)
    columns = [c for c in result.columns if c in con.sql(statement).columns]
    assert len(columns) >= len(result.columns) - 1
    only_spark, only_duck = diff(rows_of_spark(result, columns), rows_of_duck(con, statement, columns))
    assert not only_spark and not only_duck, (list(only_spark)[:3], list(only_duck)[:3])


def test_silver_on_odd_rows_outside_ties(spark):
    folder = data_dir("odd")
    con = duck(folder)
    tied = {r[0] for r in con.sql("""
        WITH d AS (SELECT DISTINCT * FROM sales_master),
        r AS (SELECT *, rank() OVER (PARTITION BY Transaction_ID
                                     ORDER BY "Date" DESC NULLS FIRST, Ingested_At DESC) AS rk FROM d)
        SELECT Transaction_ID FROM r WHERE rk = 1 GROUP BY 1 HAVING count(*) > 1""").fetchall()}
    result = jobs.silver_sales(spark, folder).where(~jobs.F.col("Transaction_ID").isin(list(tied)))
    statement = sql.statement("silver_sales")
    columns = [c for c in result.columns if c != "Customer_Hash"]
    ref = [r for r in rows_of_duck(con, statement, columns) if r[0] not in tied]
    only_spark, only_duck = diff(rows_of_spark(result, columns), ref)
    assert not only_spark and not only_duck
