"""The alert condition language: a field, a strict comparison and a threshold."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported fields: P (price) and V (volume); supported operators: > and <.
PRICE_FIELD = "P"
VOLUME_FIELD = "V"


def rule_matches(field: Column, op: Column, threshold: Column, price: Column, volume: Column) -> Column:
    """True when the observation satisfies the rule.

    Comparisons are strict and case-sensitive; any other field or operator
    (``p``, ``>=``, `` >`` ...) never matches.
    """
    vol = volume.cast("double")
    result = (
        F.when((field == PRICE_FIELD) & (op == ">"), price > threshold)
        .when((field == PRICE_FIELD) & (op == "<"), price < threshold)
        .when((field == VOLUME_FIELD) & (op == ">"), vol > threshold)
        .when((field == VOLUME_FIELD) & (op == "<"), vol < threshold)
        .otherwise(F.lit(False))
    )
    return F.coalesce(result, F.lit(False))
