"""Dense keys against a brute-force numbering, over many partitions and skewed values."""

import random

from pyspark.sql import functions as F

from ladenbuch.operators.keys import dense_index, first_seen
from ladenbuch.operators.stats import quantile_value


def test_dense_index_matches_sorted_positions(spark):
    rng = random.Random(3)
    # Made-up rows: one value holds a third of them, so range partitions must stay correct under skew.
    rows = [(i, "hot" if i % 3 == 0 else f"k{rng.randint(0, 50):02d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, k string").repartition(7)
    got = dense_index(df, [F.col("k").asc(), F.col("id").asc()], "n", partitions=5)
    expected = {r[0]: pos + 1 for pos, r in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert {r["id"]: r["n"] for r in got.collect()} == expected


def test_first_seen_keeps_null_member_and_null_attributes(spark):
    import datetime as dt

    d = dt.date(2024, 1, 1)
    ts = dt.datetime(2024, 1, 2)
    rows = [
        ("T2", d, ts, "A", None),
        ("T1", d, ts, "A", "Berlin"),
        (None, d, ts, "A", "Hessen"),
        ("T3", d, ts, None, "Bayern"),
        ("T4", d + dt.timedelta(days=1), ts, None, "NRW"),
    ]
    silver = spark.createDataFrame(rows, "Transaction_ID string, Date date, Ingested_At timestamp, Key string, City string")
    got = {r["Key"]: r["City"] for r in first_seen(silver, "Key", ["City"]).collect()}
    # Transaction_ID orders ties and a missing ID comes last.
    assert got == {"A": "Berlin", None: "Bayern"}


def test_exact_quantile_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    assert abs(quantile_value(df, "v", 0.9) - 7.9) < 1e-9
    assert quantile_value(df, "v", 0.5) == 2.5
    assert quantile_value(df.where("v is null"), "v", 0.5) is None


def test_quantiles_agree_with_sorted_values(spark):
    import ladenbuch.operators.stats as stats

    rng = random.Random(11)
    # Many ties (a third of the values are 0) and a long tail.
    values = [0.0] * 700 + [round(rng.expovariate(0.01), 2) for _ in range(1400)]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(5)
    ordered = sorted(values)

    def expected(q):
        h = q * (len(ordered) - 1)
        lo = int(h)
        hi = min(lo + 1, len(ordered) - 1)
        return ordered[lo] + (h - lo) * (ordered[hi] - ordered[lo])

    for q in (0.0, 0.25, 0.5, 0.9, 1.0):
        assert abs(stats.quantile_value(df, "v", q) - expected(q)) < 1e-9
