"""Held-out quality of the forecasts."""

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ladenbuch import jobs
from ladenbuch.operators import forecasting

from .conftest import data_dir


def test_return_propensity_ranks_and_is_calibrated(spark):
    folder = data_dir("sf0.1")
    silver = jobs.silver_sales(spark, folder)
    scored = jobs.return_propensity(spark, folder)
    labelled = scored.join(silver.select("Transaction_ID", "Return_Status"), "Transaction_ID").withColumn(
        "label", (F.col("Return_Status") == 1).cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="Return_Probability", labelCol="label").evaluate(labelled)
    stats = labelled.agg(F.avg("Return_Probability"), F.avg("label")).first()
    assert auc >= 0.60
    assert abs(stats[0] - stats[1]) <= 0.03
    assert labelled.count() == silver.where(F.col("Date") >= F.lit(dt.date(2025, 9, 1))).count()


def test_demand_forecast_beats_recent_mean_in_backtest(spark):
    g = jobs.gold_layer(spark, data_dir("sf0.1"))
    last = g.dim_date.agg(F.max("Date")).first()[0]
    cut = last - dt.timedelta(days=28)
    keep = g.dim_date.where(F.col("Date") <= F.lit(cut))
    fact = g.fact.join(keep.select("Date_Key"), "Date_Key", "left_semi")
    forecast = forecasting.demand_forecast(fact, keep)
    assert forecast.where("Forecast_Units < 0").count() == 0
    daily = forecasting.daily_demand(g.fact, g.dim_date)
    products = forecast.select("Product_Key").distinct()
    days = spark.createDataFrame([(cut + dt.timedelta(days=i),) for i in range(1, 29)], "Date date")
    # Test-side brute force over a few hundred products and 28 days.
    actual = products.crossJoin(days).join(
        daily, ["Product_Key", "Date"], "left").fillna(0.0, ["Units"])
    base = daily.where((F.col("Date") >= F.lit(cut - dt.timedelta(days=6))) & (F.col("Date") <= F.lit(cut))).groupBy(
        "Product_Key").agg((F.sum("Units") / 7.0).alias("Mean"))
    scored = actual.join(forecast.withColumnRenamed("Forecast_Date", "Date"), ["Product_Key", "Date"]).join(
        base, "Product_Key", "left").fillna(0.0, ["Mean"])
    err = scored.agg(F.avg(F.abs(F.col("Forecast_Units") - F.col("Units"))),
                     F.avg(F.abs(F.col("Mean") - F.col("Units"))),
                     F.sum("Forecast_Units"), F.sum("Units")).first()
    assert err[0] <= err[1]
    assert abs(err[2] / err[3] - 1) <= 0.2


def test_clv_forecast_beats_run_rate_on_held_out_half_year(spark):
    g = jobs.gold_layer(spark, data_dir("sf0.01"))
    last = g.dim_date.agg(F.max("Date")).first()[0]
    cut = last - dt.timedelta(days=180)
    keep = g.dim_date.where(F.col("Date") <= F.lit(cut))
    history = g.fact.join(keep.select("Date_Key"), "Date_Key", "left_semi")
    predicted = forecasting.clv_forecast(history, keep)
    assert predicted.where("Predicted_180d_Revenue_EUR < 0").count() == 0
    actual = g.fact.join(g.dim_date.select("Date_Key", "Date"), "Date_Key").where(F.col("Date") > F.lit(cut)).groupBy(
        "Customer_Key").agg(F.sum("Revenue_EUR").alias("actual"))
    run_rate = forecasting.customer_history(history, keep, cut).select(
        "Customer_Key", (F.col("Revenue") / F.greatest(F.col("Tenure_Days"), F.lit(1.0)) * 180).alias("run_rate"))
    scored = predicted.join(actual, "Customer_Key", "left").fillna(0.0, ["actual"]).join(run_rate, "Customer_Key")
    err = scored.agg(
        F.avg(F.abs(F.col("Predicted_180d_Revenue_EUR") - F.col("actual"))),
        F.avg(F.abs(F.col("run_rate") - F.col("actual"))),
        F.avg(F.abs(F.col("actual"))),
    ).first()
    assert err[0] < err[1] and err[0] < err[2]
