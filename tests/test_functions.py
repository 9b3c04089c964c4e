"""Column expressions on hand-written values, odd ones included."""

import pytest
from pyspark.sql import functions as F

from ladenbuch.functions import (
    customer_hash,
    integer_or_null,
    number_or_null,
    parse_sale_date,
    r2,
    strip_space,
    truncate_toward_zero,
)


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_sale_dates_are_strict(spark):
    values = ["2024-03-05", "2024-3-5", "2025-02-30", " 2024-03-05", "2024-03-05 10:00", "05.03.2024",
              "INVALID_DATE", None, "9999-12-31", "2024-003-05", "+12024-03-05", "1677-12-31", "2261-12-31"]
    got = [r[0] for r in one_column(spark, values).select(parse_sale_date(F.col("v"))).collect()]
    import datetime as dt

    assert got == [dt.date(2024, 3, 5), dt.date(2024, 3, 5), None, None, None, None, None, None, None, None,
                   None, None, dt.date(2261, 12, 31)]


def test_sale_dates_do_not_depend_on_the_time_zone(spark):
    import datetime as dt

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Apia")  # where 2011-12-30 was skipped
        got = one_column(spark, ["2011-12-29", "2011-12-30"]).select(parse_sale_date(F.col("v"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r[0] for r in got] == [dt.date(2011, 12, 29), dt.date(2011, 12, 30)]


def test_number_text(spark):
    values = ["12.5", "-3", "+4", "1,5", "ERROR", "N/A", "2.0", "NaN", "1d", "1.", ".5", None, "007"]
    got = [r[0] for r in one_column(spark, values).select(number_or_null(F.col("v"))).collect()]
    assert got == [12.5, -3.0, 4.0, None, None, None, 2.0, None, None, None, None, None, 7.0]


def test_integer_text_and_truncation(spark):
    got = [r[0] for r in one_column(spark, ["5", "2.0", "-1", "x", None]).select(integer_or_null(F.col("v"))).collect()]
    assert got == [5, None, -1, None, None]
    got = [r[0] for r in one_column(spark, [1.9, -1.9, 0.0], "double").select(truncate_toward_zero(F.col("v"))).collect()]
    assert got == [1.0, -1.0, 0.0]


def test_cent_rounding_halves_to_even_in_binary(spark):
    # 0.125 x 100 and 2.675 x 100 are exact halves in binary and go to the even cent;
    # 1.005 x 100 lands just below the half and rounds down.
    got = [r[0] for r in one_column(spark, [0.125, 0.375, 2.675, 1.005, -0.125], "double").select(r2(F.col("v"))).collect()]
    assert got == [0.12, 0.38, 2.68, 1.0, -0.12]


def test_strip_space_removes_tabs_and_newlines(spark):
    got = [r[0] for r in one_column(spark, [" TRUE ", "\ttrue\n", "x"]).select(strip_space(F.col("v"))).collect()]
    assert got == ["TRUE", "true", "x"]


@pytest.mark.parametrize("salt", ["a", "b"])
def test_pseudonym_is_stable_and_salted(spark, salt):
    df = one_column(spark, ["DE-CUST-1", "DE-CUST-1", "DE-CUST-2", None, "nan"])
    got = [r[0] for r in df.select(customer_hash(F.col("v"), salt)).collect()]
    assert got[0] == got[1] and got[0] != got[2]
    assert got[3] == got[4]  # a missing reference is hashed as the text 'nan'
    assert all(len(h) == 18 and h.startswith("0x") for h in got)
    other = [r[0] for r in df.select(customer_hash(F.col("v"), salt + "x")).collect()]
    assert other[0] != got[0]
