"""Retail analytics on Spark.

Cleans a dirty multi-channel sales extract into a silver table, models it as a
star schema with repeatable surrogate keys, and serves analytical, reporting,
data-quality, streaming and forecasting jobs over it. Every job is a Spark
DataFrame plan; nothing passes whole through the Spark driver.
"""

__version__ = "0.1.0"
