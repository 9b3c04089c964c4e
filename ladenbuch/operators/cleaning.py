"""Cleaning the raw sales extract into the silver table.

Stages, in the order the business rules fix:

1. rows equal in every column are one row;
2. per Transaction_ID (all NULL IDs one group) the row with the greatest raw
   ``Date`` text wins, a NULL date above any text, then the later
   ``Ingested_At``; this runs before parsing, so a winner with a bad date loses
   its whole transaction;
3. the date is parsed strictly and rows without a valid day are dropped;
4. prices, discounts, VAT and revenue are derived, flags normalised, missing
   channels imputed, managers coded and customers pseudonymised.

Stage 1 changes no winner of stage 2 (copies share date and ingestion time), so
the silver path skips it and needs a single shuffle, before which no rows are
sorted. Rows without a transaction ID, which can be many, are reduced within each
input partition instead. The audit and the quarantine label every raw row with the
stage that removed it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladenbuch import settings
from ladenbuch.functions import (
    customer_hash,
    integer_or_null,
    joined_texts,
    number_or_null,
    parse_sale_date,
    r2,
    separated_texts,
    strip_space,
    truncate_toward_zero,
)
from ladenbuch.sources.schemas import SALES_TEXT_COLUMNS

RAW_COLUMNS = SALES_TEXT_COLUMNS + ["Ingested_At"]
ROW_ID = "_row_id"

PRICING_COLUMNS = [
    "Postal_Code_Clean", "Discount_Rate", "Unit_Price_EUR", "Quantity", "Tax_Rate_MwSt",
    "Net_Price_EUR", "Net_Total_Calc", "VAT_Amount", "Gross_Total_Calc", "Revenue_EUR",
    "Currency_Normalised", "FX_Rate_Applied",
]
STANDARD_COLUMNS = [
    "Channel", "Payment_Method", "Lead_Source", "Return_Status", "Is_Wholesale", "State_Full",
    "Regional_Manager_ID", "Customer_Hash", "Internal_Note_GDPR", "Customer_Feedback",
    "Processing_Time_Days",
]
SILVER_COLUMNS = (
    ["Transaction_ID", "Date", "Customer_Ref", "Product_SKU", "Store_Code", "Shipping_ID", "City",
     "State", "Ingested_At"]
    + PRICING_COLUMNS
    + STANDARD_COLUMNS
)
IMPUTED_COLUMNS = ["Channel", "Payment_Method", "Lead_Source"]
# Raw columns the silver table is derived from (the free-text notes are not).
SILVER_INPUT_COLUMNS = [c for c in SALES_TEXT_COLUMNS if c != "Internal_Notes"] + ["Ingested_At", "Sale_Date"]

# Winner of a transaction: greatest raw Date text (NULL first), latest ingestion,
# then the earliest-read row so that reruns pick the same row.
def winner_order() -> list:
    return [F.col("Date").desc_nulls_first(), F.col("Ingested_At").desc(), F.col(ROW_ID).asc()]


def with_row_ids(raw: DataFrame) -> DataFrame:
    """Tags each raw row with an identity fixed by its position in the input files.

    Must be applied straight on a file scan, whose splits and row order are
    deterministic, so every branch of a plan and every recomputed partition
    sees the same identities. After a shuffle the order of rows within a
    partition depends on fetch order; write such data out and read it back
    before tagging it.
    """
    return raw.select(*RAW_COLUMNS, F.monotonically_increasing_id().alias(ROW_ID))


def latest_per_transaction(raw: DataFrame, within: list[str] | None = None) -> DataFrame:
    """Stage 2: the winning row of each Transaction_ID (per ``within`` group if given)."""
    w = Window.partitionBy(*(within or []), "Transaction_ID").orderBy(*winner_order())
    return raw.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_whole_rows(raw: DataFrame) -> DataFrame:
    """Stage 2 for rows with all their columns: the same winners as :func:`latest_per_transaction`.

    Ranking with a row number makes Spark sort each input partition before the shuffle
    to drop losers early. Few rows lose, and whole rows of a large file do not fit in
    memory, so here the winner is the row without a predecessor and sorting waits until
    the rows are spread. The rows without an ID form one group and give a single row.
    """
    w = Window.partitionBy("Transaction_ID").orderBy(*winner_order())
    named = raw.where(F.col("Transaction_ID").isNotNull()).withColumn("_beaten", F.lag(F.lit(True)).over(w))
    unnamed = raw.where(F.col("Transaction_ID").isNull()).orderBy(*winner_order()).limit(1)
    return named.where(F.col("_beaten").isNull()).drop("_beaten").unionByName(unnamed)


def latest_dated_row(raw: DataFrame) -> DataFrame:
    """Per Transaction_ID the row with the latest readable sale day, with ``Sale_Date``.

    The dates-first alternative to stage 2: rows without a readable date are
    dropped before a winner is chosen. Ties go to the later ingestion, then to the
    smallest row, column by column.
    """
    order = [F.col("Sale_Date").desc(), F.col("Ingested_At").desc(), *[F.col(c).asc_nulls_first() for c in RAW_COLUMNS]]
    dated = drop_invalid_dates(parse_dates(raw))
    rank = F.row_number().over(Window.partitionBy("Transaction_ID").orderBy(*order))
    return dated.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def row_digest(columns: list[str] = SALES_TEXT_COLUMNS) -> Column:
    """SHA-256 over raw text columns and the ingestion time; lengths keep values apart, and NULL differs from empty text."""
    texts = [F.col(c) for c in columns] + [F.unix_micros("Ingested_At").cast("string")]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def dedup_full_rows(raw: DataFrame) -> DataFrame:
    """Stage 1 alone: the row identity of one row per set of rows equal in every column (NULL equals NULL).

    The earliest-read copy is kept. Only digests are shuffled, not the notes, and a
    large group of copies is reduced within each input partition before that.
    """
    return raw.groupBy(row_digest().alias("_digest")).agg(F.min(ROW_ID).alias(ROW_ID)).select(ROW_ID)


def parse_dates(rows: DataFrame) -> DataFrame:
    """Stage 3: ``Sale_Date`` parsed strictly from the raw date text, NULL when invalid."""
    return rows.withColumn("Sale_Date", parse_sale_date(F.col("Date")))


def drop_invalid_dates(rows: DataFrame) -> DataFrame:
    """Stage 3: keeps only rows with a valid sale day."""
    return rows.where(F.col("Sale_Date").isNotNull())


def dedup_valid(raw: DataFrame, dates_first: bool = False) -> DataFrame:
    """Stages 1-3: one row per surviving transaction, raw columns plus ``Sale_Date``.

    With ``dates_first`` a transaction survives if any of its rows has a readable date.

    ``raw`` carries row identities (see :func:`with_row_ids`), which stay on.
    """
    return latest_dated_row(raw) if dates_first else drop_invalid_dates(parse_dates(latest_whole_rows(raw)))


def silver_input(raw: DataFrame, dates_first: bool = False) -> DataFrame:
    """The rows of :func:`dedup_valid` with the columns silver derives from.

    The columns that no winner depends on are one text while the rows are shuffled and
    sorted. The free-text notes are never read.
    """
    if dates_first:
        return dedup_valid(raw, dates_first).select(*SILVER_INPUT_COLUMNS)
    ranked = ["Transaction_ID", "Date", "Ingested_At"]
    texts = [c for c in SILVER_INPUT_COLUMNS if c not in [*ranked, "Sale_Date"]]
    valid = dedup_valid(raw.select(*ranked, ROW_ID, joined_texts(texts).alias("_texts")))
    return separated_texts(valid, "_texts", texts).select(*SILVER_INPUT_COLUMNS)


def recover_lost_sales(raw: DataFrame) -> DataFrame:
    """Transactions that dates-first cleaning keeps and silver loses, with the unreadable date that blocked them."""
    winners = latest_per_transaction(raw.select("Transaction_ID", "Date", "Ingested_At", ROW_ID))
    lost = winners.where(parse_sale_date(F.col("Date")).isNull()).select(
        F.col("Transaction_ID").alias("_id"), F.col("Date").alias("Blocking_Date")
    )
    kept = dedup_valid(raw, dates_first=True).join(lost, F.col("Transaction_ID").eqNullSafe(F.col("_id")))
    return pricing_columns(kept).select(
        "Transaction_ID", F.col("Sale_Date").alias("Date"), "Blocking_Date", "Customer_Ref", "Product_SKU", "Store_Code",
        "Shipping_ID", "Quantity", "Revenue_EUR", return_status_default(F.col("Return_Status")).alias("Return_Status"), "Ingested_At",
    )


def postal_code_clean(postal: Column) -> Column:
    """Five-digit postal code from a number printed as text; anything else is ``INVALID``.

    The number is truncated toward zero (a missing code counts as 0); values from
    1000 to 99999 are zero-padded to five digits, all others and junk are invalid.
    """
    value = truncate_toward_zero(F.coalesce(number_or_null(postal), F.when(postal.isNull(), F.lit(0.0))))
    return F.when(value.between(1000, 99999), F.lpad(value.cast("int").cast("string"), 5, "0")).otherwise(
        F.lit("INVALID")
    )


def discount_rate(code: Column) -> Column:
    """Rate of an exactly matching, case-sensitive discount code; 0 for anything else."""
    rates = F.create_map(*[x for k, v in settings.DISCOUNT_RATES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(rates, code), F.lit(0.0)).cast("double")


def numeric_coerce(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Price and quantity text as doubles; junk becomes NULL and the row stays."""
    return rows.withColumns({c: number_or_null(F.col(c)) for c in columns})


def vat_pricing(rows: DataFrame) -> DataFrame:
    """Net price, net total, VAT and gross in cents, in the order the business rules fix.

    Net price = price x (1 - discount), unrounded; net = r2(net price x quantity);
    VAT = r2(net x 0.19); gross = r2(net + VAT). A missing operand gives NULL.
    """
    out = rows.withColumn("Tax_Rate_MwSt", F.lit(settings.VAT_RATE))
    out = out.withColumn("Net_Price_EUR", F.col("Unit_Price_EUR") * (F.lit(1.0) - F.col("Discount_Rate")))
    out = out.withColumn("Net_Total_Calc", r2(F.col("Net_Price_EUR") * F.col("Quantity")))
    out = out.withColumn("VAT_Amount", r2(F.col("Net_Total_Calc") * F.lit(settings.VAT_RATE)))
    return out.withColumn("Gross_Total_Calc", r2(F.col("Net_Total_Calc") + F.col("VAT_Amount")))


def currency_normalise(rows: DataFrame) -> DataFrame:
    """All sales are in euro: revenue is the gross total (VAT and returned sales included)."""
    return rows.withColumns(
        {
            "Currency_Normalised": F.lit("EUR"),
            "FX_Rate_Applied": F.lit(1.0),
            "Revenue_EUR": F.col("Gross_Total_Calc"),
        }
    )


def pricing_columns(rows: DataFrame) -> DataFrame:
    """Postal code, discount, numeric price and quantity, net, VAT, gross and revenue."""
    out = rows.withColumns(
        {
            "Postal_Code_Clean": postal_code_clean(F.col("Postal_Code")),
            "Discount_Rate": discount_rate(F.col("Discount_Code")),
        }
    )
    out = numeric_coerce(out, ["Unit_Price_EUR", "Quantity"])
    return currency_normalise(vat_pricing(out))


def column_modes(rows: DataFrame, columns: list[str]) -> dict[str, str | None]:
    """Most frequent non-NULL value of each column, ties to the smallest in code-point order.

    One small aggregate; the three values come back to the Spark driver as scalars.
    """
    row = rows.agg(*[F.mode(c, deterministic=True).alias(c) for c in columns]).first()
    return {c: (row[c] if row is not None else None) for c in columns}


def impute_mode(rows: DataFrame, modes: dict[str, str | None]) -> DataFrame:
    """Fills NULLs of each column with its mode; no trimming or case folding."""
    return rows.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast("string")) for c, v in modes.items()})


def return_status_default(status: Column) -> Column:
    """Return status as an integer truncated toward zero; missing or junk is 0."""
    return F.coalesce(truncate_toward_zero(number_or_null(status)).try_cast("int"), F.lit(0))


def wholesale_flag(flag: Column) -> Column:
    """True only for ``true`` after stripping white space and lower-casing; ``1``, ``yes`` and NULL are false."""
    return F.coalesce(F.lower(strip_space(flag)) == F.lit("true"), F.lit(False))


def state_standardise(state: Column) -> Column:
    """Abbreviated state names written out; other values and NULL pass unchanged."""
    names = F.create_map(*[x for k, v in settings.STATE_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(names, state), state)


def manager_codes(rows: DataFrame) -> DataFrame:
    """Zero-based position of each distinct non-NULL manager name in code-point order.

    Regional managers are staff, so their distinct names number in the tens to
    hundreds whatever the sales volume; numbering them in one window is bounded.
    """
    names = rows.select("Regional_Manager").where(F.col("Regional_Manager").isNotNull()).distinct()
    position = F.row_number().over(Window.orderBy("Regional_Manager")) - F.lit(1)
    return names.withColumn("Regional_Manager_ID", position.cast("int"))


def category_codes(rows: DataFrame, managers: DataFrame) -> DataFrame:
    """Adds ``Regional_Manager_ID``: the manager's code, -1 for a missing name."""
    out = rows.join(F.broadcast(managers), "Regional_Manager", "left")  # one row per member of staff
    return out.withColumn("Regional_Manager_ID", F.coalesce(F.col("Regional_Manager_ID"), F.lit(-1)))


def standardise_columns(
    rows: DataFrame, salt: str, modes: dict[str, str | None] | None = None, managers: DataFrame | None = None
) -> DataFrame:
    """Imputation, flags, state names, manager codes, pseudonym and integer columns.

    Modes and manager codes are computed over ``rows`` unless given.
    """
    modes = modes if modes is not None else column_modes(rows, IMPUTED_COLUMNS)
    managers = managers if managers is not None else manager_codes(rows)
    out = impute_mode(rows, modes).withColumns(
        {
            "Return_Status": return_status_default(F.col("Return_Status")),
            "Is_Wholesale": wholesale_flag(F.col("Is_Wholesale")),
            "State_Full": state_standardise(F.col("State")),
            "Customer_Hash": customer_hash(F.col("Customer_Ref"), salt),
            "Internal_Note_GDPR": F.lit(settings.REDACTED_NOTE),
            "Customer_Feedback": integer_or_null(F.col("Customer_Feedback")),
            "Processing_Time_Days": integer_or_null(F.col("Processing_Time_Days")),
        }
    )
    return category_codes(out, managers)


def silver_from_valid(valid: DataFrame, salt: str) -> DataFrame:
    """Silver columns from the surviving rows; raw manager names and notes are left out."""
    priced = pricing_columns(valid)
    standard = standardise_columns(priced, salt)
    return standard.withColumn("Date", F.col("Sale_Date")).select(*SILVER_COLUMNS)


def silver_sales(raw: DataFrame, salt: str) -> DataFrame:
    """The silver table from raw sales (with row identities), as a lazy plan.

    The surviving rows feed three aggregates (modes, manager codes, the final
    projection); a build that writes silver persists them for its duration
    (see ``ladenbuch.plans.gold.build_silver``).
    """
    return silver_from_valid(dedup_valid(raw).select(*SILVER_INPUT_COLUMNS), salt)


REJECT_DUPLICATE = "duplicate_row"
REJECT_SUPERSEDED = "superseded_id"
REJECT_INVALID_DATE = "invalid_date"


def classify_raw(raw: DataFrame) -> DataFrame:
    """Every raw row with ``Reject_Reason``: NULL for rows that reach silver.

    Of identical rows, the earliest read goes on and the others are
    ``duplicate_row``; grouping all columns is a partial aggregation, so even a
    group of copies holding a large share of the rows is reduced before the
    shuffle. The labels are joined back on the row identity, a unique key.
    """
    keepers = dedup_full_rows(raw)
    winners = latest_per_transaction(raw.select("Transaction_ID", "Date", "Ingested_At", ROW_ID)).select(
        ROW_ID, parse_sale_date(F.col("Date")).isNotNull().alias("_valid")
    )
    labels = keepers.join(winners, ROW_ID, "left").select(
        ROW_ID,
        F.when(F.col("_valid").isNull(), F.lit(REJECT_SUPERSEDED))
        .when(~F.col("_valid"), F.lit(REJECT_INVALID_DATE))
        .alias("_reason"),
        F.lit(True).alias("_keeper"),
    )
    return (
        raw.join(labels, ROW_ID, "left")
        .withColumn(
            "Reject_Reason",
            F.when(F.col("_keeper").isNull(), F.lit(REJECT_DUPLICATE)).otherwise(F.col("_reason")),
        )
        .drop("_reason", "_keeper")
    )


def reject_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that do not reach silver, with raw values and ``Reject_Reason``."""
    return classify_raw(raw).where(F.col("Reject_Reason").isNotNull()).select(*RAW_COLUMNS, "Reject_Reason")


AUDIT_METRICS = [
    "raw_rows", "full_duplicates_removed", "id_duplicates_removed", "invalid_dates_removed",
    "clean_rows", "invalid_postal_codes", "invalid_discount_codes", "null_revenue_rows", "retention_pct",
]


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """One row per metric accounting for every raw row; counts are exact.

    Only counts are needed, so no raw row is joined back to a label: the
    distinct rows, the transaction groups and the surviving rows are counted
    by three aggregations, combined as scalar subqueries in one plan.
    """
    distinct_rows = dedup_full_rows(raw).agg(F.count(F.lit(1))).scalar()
    groups = raw.select("Transaction_ID").distinct().agg(F.count(F.lit(1))).scalar()
    valid_codes = list(settings.DISCOUNT_RATES)
    clean = pricing_columns(dedup_valid(raw)).agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_if(F.col("Postal_Code_Clean") == "INVALID").alias("invalid_postal_codes"),
        F.count_if(F.col("Discount_Code").isNotNull() & ~F.col("Discount_Code").isin(valid_codes)).alias(
            "invalid_discount_codes"
        ),
        F.count_if(F.col("Revenue_EUR").isNull()).alias("null_revenue_rows"),
    )
    counts = raw.agg(F.count(F.lit(1)).alias("raw_rows")).select(
        "raw_rows",
        (F.col("raw_rows") - distinct_rows).alias("full_duplicates_removed"),
        (distinct_rows - groups).alias("id_duplicates_removed"),
        (groups - clean.select("clean_rows").scalar()).alias("invalid_dates_removed"),
        *[clean.select(c).scalar().alias(c) for c in
          ["clean_rows", "invalid_postal_codes", "invalid_discount_codes", "null_revenue_rows"]],
    )
    counts = counts.withColumn(
        "retention_pct",
        r2(F.try_divide(F.col("clean_rows") * F.lit(100.0), F.col("raw_rows").cast("double"))),
    )
    values = counts.select([F.col(m).cast("double").alias(m) for m in AUDIT_METRICS])
    return values.unpivot([], AUDIT_METRICS, "metric", "value")
