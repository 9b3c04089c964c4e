"""What products, stores, channels and other traits have to do with returned sales."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAITS = [
    "Product_SKU", "Store_Code", "State_Full", "Channel", "Payment_Method", "Lead_Source", "Is_Wholesale", "Customer_Feedback",
]


def return_rate_drivers(silver: DataFrame) -> DataFrame:
    """Returns beyond chance for every value of a trait and every pair of values of two traits.

    Each sale counts once per trait and pair of traits. The counts are partial sums
    before the shuffle, so a value that a third of all sales share costs one row per task.
    """
    def part(first: str, second: str | None = None):
        return F.struct(
            F.lit(first).alias("Trait_1"), F.col(first).cast("string").alias("Value_1"),
            F.lit(second).cast("string").alias("Trait_2"),
            (F.col(second) if second else F.lit(None)).cast("string").alias("Value_2"),
        )

    parts = [part(trait) for trait in TRAITS] + [part(*pair) for pair in combinations(TRAITS, 2)]
    returned = (F.coalesce(F.col("Return_Status"), F.lit(0)) == 1).cast("long")
    counted = (
        silver.select(returned.alias("_returned"), F.explode(F.array(*parts)).alias("_part"))
        .groupBy("_part.Trait_1", "_part.Value_1", "_part.Trait_2", "_part.Value_2")
        .agg(F.count(F.lit(1)).alias("Sales"), F.sum("_returned").alias("Returns"))
    )
    totals = silver.agg(F.count(F.lit(1)).alias("_all"), F.sum(returned).alias("_all_returned"))
    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("Sales", "Returns", "_all", "_all_returned")}
    excess = exact["Returns"] * exact["_all"] - exact["Sales"] * exact["_all_returned"]
    rate = F.col("_all_returned") / F.col("_all")
    spread = F.sqrt(F.col("Sales") * rate * (F.lit(1.0) - rate))
    return (
        counted.withColumn("_all", totals.select("_all").scalar())
        .withColumn("_all_returned", totals.select("_all_returned").scalar())
        .withColumn("Excess_Returns", excess.cast("double") / F.col("_all"))
        .withColumn("Z_Score", F.when((rate > 0) & (rate < 1), F.col("Excess_Returns") / spread))
        .drop("_all", "_all_returned")
    )
