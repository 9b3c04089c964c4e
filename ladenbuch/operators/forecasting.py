"""Forecasts: daily demand per product, return propensity, customer value.

Models are fitted with Spark ML on distributed data; features are built with
DataFrame expressions, and no training set passes through the Spark driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladenbuch.functions import exact_sum

# ---------------------------------------------------------------- demand

FORECAST_HORIZON_DAYS = 28
MIN_SALE_DAYS = 60
# A day's demand counts half as much as that of a day this much later.
HALF_LIFE_DAYS = 180


def daily_demand(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Units per product and calendar day with sales (NULL quantities ignored)."""
    dates = F.broadcast(dim_date.select("Date_Key", "Date"))
    return fact.join(dates, "Date_Key").groupBy("Product_Key", "Date").agg(
        F.coalesce(F.sum("Quantity"), F.lit(0.0)).alias("Units"),
    )


def demand_forecast(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Daily units for the 28 days after the last sale day, per product with 60+ sale days.

    The forecast is the expected demand, so that its total is what replenishment has
    to order: the mean of all days since the first sale, days without sales counted
    as zero and older days weighted less. The weights of all days add up to a
    geometric series, so only days with sales are read.
    """
    last_day = dim_date.agg(F.max("Date")).scalar()
    keep = 0.5 ** (1 / HALF_LIFE_DAYS)
    age = F.datediff(last_day, F.col("Date"))
    demand = daily_demand(fact, dim_date).withColumn("_age", age).groupBy("Product_Key").agg(
        F.count(F.lit(1)).alias("_days"),
        F.sum(F.col("Units") * F.pow(F.lit(keep), F.col("_age"))).alias("_units"),
        ((F.lit(1.0) - F.pow(F.lit(keep), F.max("_age") + 1)) / (1.0 - keep)).alias("_weights"),
    ).where(F.col("_days") >= MIN_SALE_DAYS)
    return demand.select(
        "Product_Key",
        F.explode(F.sequence(F.date_add(last_day, 1), F.date_add(last_day, FORECAST_HORIZON_DAYS))).alias("Forecast_Date"),
        F.greatest(F.col("_units") / F.col("_weights"), F.lit(0.0)).alias("Forecast_Units"),
    )


# ---------------------------------------------------------------- returns

RETURN_CATEGORICAL = ["Channel", "Payment_Method", "Lead_Source", "State_Full", "Postal_Ok", "Feedback_Text"]
RETURN_NUMERIC = ["Quantity", "Unit_Price_EUR", "Revenue_EUR", "Discount_Rate", "Processing_Time_Days",
                  "Wholesale", "Weekday", "Month"]


def return_features(silver: DataFrame) -> DataFrame:
    """Model inputs from a sale's own attributes; the label and identifiers are not inputs."""
    return silver.select(
        "Transaction_ID", "Date",
        F.when(F.col("Return_Status") == 1, F.lit(1.0)).otherwise(F.lit(0.0)).alias("label"),
        *[F.col(c) for c in ["Channel", "Payment_Method", "Lead_Source", "State_Full"]],
        (F.col("Postal_Code_Clean") != "INVALID").cast("string").alias("Postal_Ok"),
        F.coalesce(F.col("Customer_Feedback").cast("string"), F.lit("none")).alias("Feedback_Text"),
        *[F.col(c).cast("double").alias(c) for c in ["Quantity", "Unit_Price_EUR", "Revenue_EUR", "Discount_Rate",
                                                     "Processing_Time_Days"]],
        F.col("Is_Wholesale").cast("double").alias("Wholesale"),
        F.weekday("Date").cast("double").alias("Weekday"),
        F.month("Date").cast("double").alias("Month"),
    )


def return_model() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in RETURN_CATEGORICAL]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in RETURN_CATEGORICAL], outputCols=[f"{c}_oh" for c in RETURN_CATEGORICAL],
        handleInvalid="keep",
    )
    imputer = Imputer(inputCols=RETURN_NUMERIC, outputCols=[f"{c}_im" for c in RETURN_NUMERIC], strategy="median")
    assembler = VectorAssembler(
        inputCols=[f"{c}_oh" for c in RETURN_CATEGORICAL] + [f"{c}_im" for c in RETURN_NUMERIC],
        outputCol="features", handleInvalid="keep",
    )
    # A firm ridge penalty: the signal is a few strong effects (low ratings, channel),
    # and small training sets otherwise overfit the one-hot levels.
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.1,
                               standardization=True)
    return Pipeline(stages=[*indexers, encoder, imputer, assembler, model])


def fit_return_model(silver: DataFrame, cutoff: str) -> PipelineModel:
    """Fits the return model on sales dated before ``cutoff``."""
    train = return_features(silver).where(F.col("Date") < F.to_date(F.lit(cutoff)))
    return return_model().fit(train)


def score_returns(model: PipelineModel, silver: DataFrame, cutoff: str) -> DataFrame:
    """Return probability of every sale dated on or after ``cutoff``."""
    scored = model.transform(return_features(silver).where(F.col("Date") >= F.to_date(F.lit(cutoff))))
    return scored.select("Transaction_ID", vector_to_array("probability")[1].alias("Return_Probability"))


# ---------------------------------------------------------------- customer value

CLV_HORIZON_DAYS = 180


def customer_history(fact: DataFrame, dim_date: DataFrame, as_of) -> DataFrame:
    """Recency, frequency, value and tenure per customer from sales up to ``as_of``."""
    dates = F.broadcast(dim_date.select("Date_Key", "Date"))
    sales = fact.join(dates, "Date_Key").where(F.col("Date") <= F.lit(as_of))
    hist = sales.groupBy("Customer_Key").agg(
        F.count(F.lit(1)).alias("Orders"),
        exact_sum(F.col("Revenue_EUR")).alias("Revenue"),
        F.max("Date").alias("_last"),
        F.min("Date").alias("_first"),
        F.avg("Return_Status").alias("Return_Rate"),
        F.avg("Customer_Feedback").alias("Feedback"),
        F.count_distinct("Date").alias("Active_Days"),
    )
    return hist.select(
        "Customer_Key", "Orders", "Revenue", "Return_Rate", "Feedback", "Active_Days",
        F.datediff(F.lit(as_of), F.col("_last")).cast("double").alias("Recency_Days"),
        F.datediff(F.lit(as_of), F.col("_first")).cast("double").alias("Tenure_Days"),
    )


CLV_FEATURES = ["Orders", "Revenue", "Return_Rate", "Feedback", "Active_Days", "Recency_Days", "Tenure_Days"]


def clv_forecast(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Predicted revenue of each customer over the next 180 days, and the resulting value.

    A gradient-boosted model learns next-180-day revenue from the history up
    to 180 days before the last sale day; it is then applied to each
    customer's full history.
    """
    last_day = dim_date.agg(F.max("Date")).first()[0]
    from datetime import timedelta

    cutoff = last_day - timedelta(days=CLV_HORIZON_DAYS)
    dates = F.broadcast(dim_date.select("Date_Key", "Date"))
    future = (
        fact.join(dates, "Date_Key").where(F.col("Date") > F.lit(cutoff))
        .groupBy("Customer_Key").agg(exact_sum(F.col("Revenue_EUR")).alias("label"))
    )
    # Revenue is heavy-tailed (a few key accounts buy in bulk): the model learns
    # log(1 + revenue), whose back-transform tracks typical customers, not the tail.
    train = (
        customer_history(fact, dim_date, cutoff).join(future, "Customer_Key", "left").fillna(0.0, ["label"])
        .withColumn("label", F.log1p(F.greatest(F.col("label"), F.lit(0.0))))
    )
    imputer = Imputer(inputCols=CLV_FEATURES, outputCols=[f"{c}_im" for c in CLV_FEATURES], strategy="median")
    assembler = VectorAssembler(inputCols=[f"{c}_im" for c in CLV_FEATURES], outputCol="features")
    model = Pipeline(stages=[imputer, assembler, GBTRegressor(labelCol="label", maxIter=30, maxDepth=4, seed=7)]).fit(
        train
    )
    current = customer_history(fact, dim_date, last_day)
    scored = model.transform(current)
    predicted = F.greatest(F.expm1(F.col("prediction")), F.lit(0.0))
    return scored.select(
        "Customer_Key",
        F.col("Revenue").alias("Historic_Revenue_EUR"),
        predicted.alias("Predicted_180d_Revenue_EUR"),
        (F.col("Revenue") + predicted).alias("Predicted_CLV_EUR"),
    )


# ---------------------------------------------------------------- churn

CHURN_HORIZON_DAYS = 90
ACTIVE_DAYS = 365
CHURN_WINDOWS = [30, 90, 180, 365]
# Days on which the model looks back for training, one horizon apart, before the day to predict.
CHURN_LESSONS = 3


def buying_rhythm(silver: DataFrame, days: list) -> DataFrame:
    """How often and how recently each active customer bought, as seen on each of ``days``.

    ``label`` is 1 if no sale follows within the horizon; it means nothing on days whose
    horizon the sales don't cover. A customer is active with a sale in the year before.
    """
    bought = silver.where(F.col("Customer_Ref").isNotNull()).groupBy("Customer_Ref", "Date").agg(F.count(F.lit(1)).alias("_lines"))
    seen = bought.withColumn("As_Of", F.explode(F.array(*[F.lit(day) for day in days])))
    age = F.datediff("As_Of", "Date")
    recency = F.min(F.when(age > 0, age))
    return seen.groupBy("Customer_Ref", "As_Of").agg(
        *[F.log1p(F.count_if((age > 0) & (age <= n)).cast("double")).alias(f"Days_{n}") for n in CHURN_WINDOWS],
        F.log1p(F.coalesce(F.sum(F.when((age > 0) & (age <= ACTIVE_DAYS), F.col("_lines"))), F.lit(0)).cast("double")).alias("Lines"),
        recency.alias("_recency"),
        F.log1p(recency.cast("double")).alias("Recency"),
        F.log1p(F.greatest(F.max(age), F.lit(0)).cast("double")).alias("Tenure"),
        F.when(F.count_if((age <= 0) & (age > -CHURN_HORIZON_DAYS)) > 0, 0.0).otherwise(1.0).alias("label"),
    ).where(F.col("_recency") <= ACTIVE_DAYS)


def fit_churn_model(silver: DataFrame, as_of) -> PipelineModel:
    """Learns from earlier days which customers stopped buying; only sales before ``as_of`` are read."""
    from datetime import timedelta

    days = [as_of - timedelta(days=CHURN_HORIZON_DAYS * n) for n in range(1, CHURN_LESSONS + 1)]
    features = [*[f"Days_{n}" for n in CHURN_WINDOWS], "Lines", "Recency", "Tenure"]
    stages = [
        VectorAssembler(inputCols=features, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
    ]
    return Pipeline(stages=stages).fit(buying_rhythm(silver.where(F.col("Date") < F.lit(as_of)), days))


def churn_risk(model: PipelineModel, silver: DataFrame, as_of) -> DataFrame:
    """Probability that each customer active on ``as_of`` buys nothing within the next 90 days."""
    current = buying_rhythm(silver.where(F.col("Date") < F.lit(as_of)), [as_of])
    return model.transform(current).select("Customer_Ref", vector_to_array("probability")[1].alias("Churn_Probability"))
