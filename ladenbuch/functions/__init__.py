"""Column expressions shared by the jobs: text parsing, money, calendar, pseudonyms."""
from ladenbuch.functions.money import exact_mean, exact_sum, r2
from ladenbuch.functions.parsing import (
    integer_or_null,
    joined_texts,
    number_or_null,
    parse_sale_date,
    separated_texts,
    strip_space,
    truncate_toward_zero,
)
from ladenbuch.functions.pseudonym import customer_hash

__all__ = [
    "customer_hash",
    "exact_mean",
    "exact_sum",
    "integer_or_null",
    "joined_texts",
    "number_or_null",
    "parse_sale_date",
    "r2",
    "separated_texts",
    "strip_space",
    "truncate_toward_zero",
]
