"""Strict text-to-number decoding for wire formats.

Wire fields are decoded with explicit patterns before casting, so that what is
accepted does not depend on the leniency of a cast (Java number syntax such as
``1d`` or ``0x10``, ``Infinity``, surrounding tabs or line breaks).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional minus sign, then ASCII digits; ``\z`` anchors at the very end
# (``$`` would also match before a trailing line break).
INTEGER_PATTERN = r"^-?[0-9]+\z"
# Plain or exponent decimal with an optional sign: 12, -3.5, .5, 5., 1e5, 2.5E-4.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_integer(text: Column) -> Column:
    """64-bit integer, or null. Spaces around the digits are ignored."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Finite double, or null. Spaces around the number are ignored.

    Only an exponent can overflow a double; a value that does is null.
    """
    trimmed = F.trim(text)
    value = trimmed.try_cast("double")
    return F.when(trimmed.rlike(DECIMAL_PATTERN), F.nullif(F.nullif(value, F.lit(float("inf"))), F.lit(float("-inf"))))


def parse_iso_date(text: Column) -> Column:
    """A real calendar date written exactly as yyyy-MM-dd, or null."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
