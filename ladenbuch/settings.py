"""Business constants and session-level settings.

The constants are the business rules of the sales clean-up and analytics;
they are stated once here so every job uses the same values.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Discount codes accepted at checkout and the rate each grants (exact, case-sensitive).
DISCOUNT_RATES = {"BLACKFRIDAY": 0.20, "WELCOME5": 0.05, "SUMMER10": 0.10}
# German standard VAT rate (MwSt) applied to every sale.
VAT_RATE = 0.19
# German VAT rates by the tax class of a product.
VAT_RATES = {"standard": VAT_RATE, "reduced": 0.07}
# State abbreviations written out in full in the silver table.
STATE_NAMES = {"NRW": "Nordrhein-Westfalen"}
# Constant put in place of free-text notes.
REDACTED_NOTE = "[REDACTED-GDPR]"
# Text that a missing customer reference is pseudonymised as.
MISSING_REF_TEXT = "nan"
# Marketing spend is simulated as this share of revenue.
SIMULATED_SPEND_SHARE = 0.05
# What-if revenue uplift: the target factor and the increment factor.
UPLIFT_FACTOR = 1.15
UPLIFT_INCREMENT = 0.15
# Out-of-stock signal: short-term demand above this multiple of long-term demand.
OOS_SPIKE_RATIO = 1.3
# Risk tier above which a spike is critical.
CRITICAL_SPIKE_RATIO = 2.0
# Trailing window lengths, in rows, of the demand moving averages.
SHORT_WINDOW_ROWS = 7
LONG_WINDOW_ROWS = 30
# Flat customer acquisition cost used by the value/cost quadrants, in euro.
FLAT_CAC_EUR = 18.50
# A shipment is delayed from this many processing days on.
DELAY_DAYS = 9
# Percentile of processing days that raises a logistics alert.
ALERT_PERCENTILE = 0.9
# Safety factors of the replenishment quantity.
SAFETY_FACTOR_CRITICAL = 1.5
SAFETY_FACTOR_DEFAULT = 1.2
# Valid sale years (the range a nanosecond timestamp can hold).
MIN_SALE_YEAR = 1678
MAX_SALE_YEAR = 2261
# Alert label of processing-delay alerts.
ALERT_TYPE = "PROCESSING_DELAY_P90"
# Sales span of the extract, used by the daily exchange-rate calendar.
SALES_SPAN_START = "2024-03-01"
SALES_SPAN_END = "2026-02-28"

SALT_CONF = "spark.ladenbuch.pseudonymSalt"
DEFAULT_SALT = "ladenbuch-default-salt"
TABLES_CONF = "spark.ladenbuch.tableRoot"
SALT_BUCKETS_CONF = "spark.ladenbuch.saltBuckets"


def pseudonym_salt(spark: SparkSession) -> str:
    """Salt of customer pseudonyms; set ``spark.ladenbuch.pseudonymSalt`` in production."""
    return spark.conf.get(SALT_CONF, DEFAULT_SALT) or DEFAULT_SALT


def salt_buckets(spark: SparkSession) -> int:
    """Number of buckets a hot join key (the NULL member) is spread over.

    ``spark.ladenbuch.saltBuckets`` if set, otherwise the shuffle parallelism
    (at least 32): rows without a key can be a large share of the fact, and
    spreading them over every reducer costs only that many copies of one
    dimension row.
    """
    configured = spark.conf.get(SALT_BUCKETS_CONF, None)
    if configured:
        return int(configured)
    return max(32, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder that cuts lineage, from ``spark.checkpoint.dir``.

    A local session without the setting gets a private temporary folder; a
    cluster session must name a shared folder, since a machine-local one would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder on the cluster")
        configured = tempfile.mkdtemp(prefix="ladenbuch-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def table_root(spark: SparkSession) -> str:
    """Root folder of the tables the jobs write.

    ``spark.ladenbuch.tableRoot`` if set, otherwise a folder inside the shared
    checkpoint folder.
    """
    root = spark.conf.get(TABLES_CONF, None)
    if root:
        return root.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return os.path.join(base.rstrip("/"), "ladenbuch-tables")


def new_run_id() -> str:
    """A fresh, sortable identifier for one job run."""
    import time

    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
