"""Exact portfolio money, in whole millionths.

Prices are rounded half-up to 6 decimals. What a leg is worth is its quantity times its price; portfolio
values add up what their legs are worth, so they do not depend on any order. Batch and stream use the same
limits: a price from 10^20 on is unknown, and a leg worth 10^30 millionths or more can't be right. Both
count as nothing until a usable price comes, so that one odd line never stops the others.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_UNIT = 1_000_000
PRICE_LIMIT = 10**20
WORTH_LIMIT = 10**30


def price_micros(price: Column) -> Column:
    """A price as a whole number of millionths, null when unknown or out of bounds."""
    return (price.try_cast("decimal(26,6)") * F.lit(MICROS_PER_UNIT)).cast("decimal(26,0)")


def micros_to_value(total: Column) -> Column:
    return (total.cast("decimal(38,0)") / F.lit(MICROS_PER_UNIT)).cast("double")


def python_price_micros(price: float) -> int | None:
    """:func:`price_micros` for a single price inside a Python task."""
    if abs(price) >= PRICE_LIMIT:
        return None
    return int((Decimal(repr(price)) * MICROS_PER_UNIT).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def python_leg_worth(quantity: int | None, micros: int | None) -> int:
    """Quantity times price in millionths; 0 for a leg without a usable quantity or price."""
    worth = (quantity or 0) * (micros or 0)
    return worth if abs(worth) < WORTH_LIMIT else 0
