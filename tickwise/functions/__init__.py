"""Column expressions shared by the operators."""

from tickwise.functions.numbers import parse_decimal, parse_integer, parse_iso_date
from tickwise.functions.batches import BATCH_INTERVAL_US, BATCH_INTERVAL_MS, batch_id_of
from tickwise.functions.rules import rule_matches

__all__ = [
    "parse_decimal",
    "parse_integer",
    "parse_iso_date",
    "BATCH_INTERVAL_US",
    "BATCH_INTERVAL_MS",
    "batch_id_of",
    "rule_matches",
]
