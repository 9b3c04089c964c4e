"""Incremental loads: daily silver merges and stable customer keys.

Daily silver merge
    Each ingest day (UTC) of the raw extract is one batch. A batch appends its
    rows, reduced to one candidate per transaction, to a log tagged with the
    ingest day; a progress table records the days a run applied, written only after
    that run's data. Rows are new if the log does not hold them, so files may arrive
    in any order. The stored silver as of any day is the winning
    candidate per transaction over the log up to that day, so a later row for
    a known transaction replaces or removes its silver row, and imputation
    follows the rows so far. A run that stops before recording its progress is
    ignored on read and its days are applied again by the next run, so every
    day counts exactly once. The silver table itself is stored with all its columns
    and remembers the state of the source it was made from, so that a source
    without new or replaced files is not read again.

Stable customer keys
    Members known from an earlier dimension keep key and attributes; new
    members get the next keys in silver order.
"""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladenbuch import settings
from ladenbuch.functions import parse_sale_date, utc_day
from ladenbuch.operators import cleaning, dimensions
from ladenbuch.operators.keys import first_seen, number_members


def _of_runs(rows: DataFrame, progress: DataFrame) -> DataFrame:
    """Rows whose ingest day and run are in ``progress``; rows without an ingestion time form a day too."""
    done = progress.select(F.col("Ingest_Day").alias("_day"), F.col("Run").alias("_run"))
    return rows.join(done, F.col("Ingest_Day").eqNullSafe(F.col("_day")) & (F.col("Run") == F.col("_run")), "left_semi")


class DailySilverLog:
    """Day-partitioned log of transaction candidates with a progress table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = os.path.join(self.root, "log")
        self.progress_path = os.path.join(self.root, "progress")
        self.silver_path = os.path.join(self.root, "silver")
        self.versions_path = os.path.join(self.root, "versions")

    def _read(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def applied_days(self) -> DataFrame | None:
        return self._read(self.progress_path)

    def apply(self, raw: DataFrame, max_days: int | None = None) -> list:
        """Applies pending ingest days in day order (all, or the first ``max_days``); returns them.

        A day is pending while a transaction's winning row of that day is not in the log,
        however late the row arrived and whatever its ingestion time.
        """
        # The free-text notes never reach silver, so the log does not keep them.
        kept = [c for c in cleaning.SILVER_INPUT_COLUMNS if c != "Sale_Date"]
        days = raw.select(utc_day(F.col("Ingested_At")).alias("Ingest_Day"), *kept, cleaning.ROW_ID)
        # Within one day only the winning row of each transaction can matter later.
        fresh = cleaning.latest_per_transaction(days, within=["Ingest_Day"])
        log = self._applied_rows()
        if log is not None:
            digest = cleaning.row_digest([c for c in kept if c != "Ingested_At"])
            fresh = fresh.withColumn("_digest", digest).join(log.select(digest.alias("_digest")), "_digest", "left_anti")
            fresh = fresh.drop("_digest")
        fresh = fresh.persist()
        try:
            pending = fresh.select("Ingest_Day").distinct().orderBy("Ingest_Day")
            if max_days is not None:
                pending = pending.limit(max_days)
            chosen = [r["Ingest_Day"] for r in pending.collect()]
            if not chosen:
                return []
            run = settings.new_run_id()
            progress = self.spark.createDataFrame([(day, run) for day in chosen], "Ingest_Day date, Run string")
            batch = _of_runs(fresh.withColumn("Run", F.lit(run)), progress)
            # Sorted by day so Parquet statistics prune files for reads as of a day.
            batch.sortWithinPartitions("Ingest_Day").write.mode("append").parquet(
                self.log_path
            )
            progress.write.mode("append").parquet(self.progress_path)
            return chosen
        finally:
            fresh.unpersist()

    def _applied_rows(self) -> DataFrame | None:
        """Log rows of the runs that recorded their progress."""
        done = self.applied_days()
        if done is None:
            return None
        return _of_runs(self.spark.read.parquet(self.log_path), done)

    def winners(self, as_of=None) -> DataFrame:
        """Winning raw row per transaction over the applied days (up to ``as_of``)."""
        log = self._applied_rows()
        if as_of is not None:
            log = log.where(F.col("Ingest_Day") <= F.lit(as_of))
        return cleaning.latest_per_transaction(log)

    def silver(self, as_of=None) -> DataFrame:
        valid = self.winners(as_of).withColumn("Sale_Date", parse_sale_date(F.col("Date"))).where(
            F.col("Sale_Date").isNotNull()
        )
        return cleaning.silver_from_valid(valid, settings.pseudonym_salt(self.spark))

    def _state(self, source: str) -> str:
        return sha256(f"{source}|{settings.pseudonym_salt(self.spark)}".encode()).hexdigest()

    def stored(self, source: str) -> DataFrame | None:
        """The stored silver table, if it was made from this state of the source and with the session's salt."""
        versions = self._read(self.versions_path)
        last = versions.orderBy(F.desc("Version")).first() if versions is not None else None
        if last is None or last["Source"] != self._state(source):
            return None
        return self.spark.read.parquet(os.path.join(self.silver_path, f"run={last['Run']}"))

    def store(self, source: str) -> DataFrame:
        """Stores silver over all applied days as the table's next version; earlier versions stay readable."""
        versions = self._read(self.versions_path)
        number = (versions.agg(F.max("Version")).first()[0] or 0) + 1 if versions is not None else 1
        run = settings.new_run_id()
        winners = self.winners().persist()
        try:
            valid = winners.withColumn("Sale_Date", parse_sale_date(F.col("Date"))).where("Sale_Date IS NOT NULL")
            silver = cleaning.silver_from_valid(valid, settings.pseudonym_salt(self.spark))
            silver.sortWithinPartitions("Date").write.parquet(os.path.join(self.silver_path, f"run={run}"))
        finally:
            winners.unpersist()
        # Recorded last, so that a stop before leaves the earlier version in place.
        self.spark.createDataFrame([(number, run, self._state(source))], "Version long, Run string, Source string").coalesce(
            1).write.mode("append").parquet(self.versions_path)
        return self.spark.read.schema(silver.schema).parquet(os.path.join(self.silver_path, f"run={run}"))


def incremental_customer_keys(earlier: DataFrame, current_silver: DataFrame) -> DataFrame:
    """Customer dimension that keeps earlier keys and numbers new members after them."""
    known = earlier.select("Customer_Ref", "Customer_Hash", "City", "State_Full", "Customer_Key").withColumn(
        "Is_New", F.lit(False)
    )
    members = first_seen(current_silver, "Customer_Ref", ["Customer_Hash", "City", "State_Full"])
    new = members.join(earlier.select("Customer_Ref"), members["Customer_Ref"].eqNullSafe(earlier["Customer_Ref"]),
                       "left_anti")
    top = earlier.agg(F.coalesce(F.max("Customer_Key"), F.lit(0))).first()[0]
    numbered = number_members(new, "Customer_Key", start=int(top) + 1).select(
        "Customer_Ref", "Customer_Hash", "City", "State_Full", "Customer_Key", F.lit(True).alias("Is_New")
    )
    return known.unionByName(numbered)


def earlier_customer_dimension(raw: DataFrame, cutoff_micros: int, salt: str) -> DataFrame:
    """Customer dimension over only the raw rows ingested before the cutoff instant."""
    before = raw.where(F.unix_micros(F.col("Ingested_At")) < F.lit(cutoff_micros))
    silver = cleaning.silver_from_valid(cleaning.dedup_valid(before), salt)
    return dimensions.dim_customers(silver)
