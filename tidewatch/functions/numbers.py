"""Strict integer parsing for dump and staged fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base-10 integer text with an optional minus.  ``\z`` (not ``$``) so that a
# trailing carriage return is not accepted.
INTEGER_TEXT = r"^-?[0-9]+\z"
# Integer text, or decimal text whose fraction is all zeros (``5.0``).
ZERO_FRACTION_TEXT = r"^-?[0-9]+(\.0+)?\z"


def strict_bigint(text: Column) -> Column:
    """64-bit integer from base-10 text; null for any other text or overflow."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def zero_fraction_bigint(text: Column) -> Column:
    """64-bit integer from integer text or zero-fraction decimal text (``5.0``)."""
    whole = F.regexp_extract(text, r"^(-?[0-9]+)", 1)
    return F.when(text.rlike(ZERO_FRACTION_TEXT), whole.try_cast("bigint"))
