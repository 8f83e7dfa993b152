"""Micro-batch arithmetic.

A micro-batch is a tumbling 2-second window of arrival time. ``batch_id`` is the
window's index since the epoch, so the logical time of a batch is
``batch_id * 2000`` milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_INTERVAL_MS = 2000
BATCH_INTERVAL_US = BATCH_INTERVAL_MS * 1000


def batch_id_of(ts: Column, interval_us: int = BATCH_INTERVAL_US) -> Column:
    """floor(microseconds since epoch / interval), in exact integer arithmetic."""
    micros = F.unix_micros(ts)
    step = F.lit(interval_us).cast("bigint")
    return ((micros - F.pmod(micros, step)) / step).cast("bigint")


def batch_time_ms(batch_id: Column, interval_ms: int = BATCH_INTERVAL_MS) -> Column:
    return batch_id * F.lit(interval_ms).cast("bigint")
