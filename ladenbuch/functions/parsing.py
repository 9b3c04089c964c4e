"""Parsing of the text columns of the raw sales extract, as native Spark expressions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladenbuch import settings

# A number: optional sign, ASCII digits, optional decimal point followed by digits.
NUMBER_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# An integer: optional sign and ASCII digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A calendar day written year-month-day, month and day with one or two digits.
ISO_DAY_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def number_or_null(c: Column) -> Column:
    """The number a text spells, as double; junk (decimal comma, words) and NULL give NULL."""
    return F.when(c.rlike(NUMBER_TEXT), c.try_cast("double"))


def integer_or_null(c: Column) -> Column:
    """The integer a text spells, as int; anything else, or out of range, gives NULL."""
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def truncate_toward_zero(x: Column) -> Column:
    """Drops the fraction of a double, staying in double so no range is lost."""
    return x - (x % F.lit(1.0))


def parse_sale_date(c: Column) -> Column:
    """A sale day, only from exact ``Y-M-D`` text naming a real day in the valid year range.

    The text is cast to a day directly: parsing by a pattern goes through a timestamp,
    which is slow and moves days that the session time zone skipped.
    """
    parsed = F.when(c.rlike(ISO_DAY_TEXT), c.try_cast("date"))
    first, last = date(settings.MIN_SALE_YEAR, 1, 1), date(settings.MAX_SALE_YEAR, 12, 31)
    return F.when(parsed.between(F.lit(first), F.lit(last)), parsed)


def strip_space(c: Column) -> Column:
    """Removes leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


# What stands for a missing text among joined ones, and what ends each of them.
_MISSING, _END = "\u0001", "\u0002"


def joined_texts(columns: list[str]) -> Column:
    """Text columns as one text, from which :func:`separated_texts` restores each of them, NULL and empty ones too.

    Every text column of a row costs 16 bytes and more besides its text, so many short
    ones are shuffled and sorted in half the space when joined.
    """
    safe = [F.replace(F.replace(F.col(c), F.lit(_MISSING), F.lit(f"{_MISSING}1")), F.lit(_END), F.lit(f"{_MISSING}2")) for c in columns]
    return F.concat_ws(_END, *[F.coalesce(c, F.lit(_MISSING)) for c in safe])


def separated_texts(rows: DataFrame, joined: str, columns: list[str]) -> DataFrame:
    """``rows`` with the text columns that :func:`joined_texts` put into the column ``joined``, which is dropped."""
    split = rows.withColumn(joined, F.split(joined, _END))
    found = {c: F.col(joined)[i] for i, c in enumerate(columns)}
    texts = {c: F.replace(F.replace(v, F.lit(f"{_MISSING}2"), F.lit(_END)), F.lit(f"{_MISSING}1"), F.lit(_MISSING)) for c, v in found.items()}
    return split.withColumns({c: F.when(found[c] != _MISSING, text) for c, text in texts.items()}).drop(joined)
