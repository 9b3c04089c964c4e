"""Pseudonymisation of customer references."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ladenbuch import settings


def customer_hash(ref: Column, salt: str) -> Column:
    """Salted SHA-256 pseudonym, 64 bits as ``0x`` and 16 hex digits.

    Repeatable across runs and machines (unlike a per-process hash), and a
    missing reference is hashed as the text ``nan`` so that it too has a member.
    """
    text = F.coalesce(ref, F.lit(settings.MISSING_REF_TEXT))
    digest = F.sha2(F.concat(F.lit(salt), F.lit("\u0000"), text), 256)
    return F.concat(F.lit("0x"), F.substring(digest, 1, 16))
