"""Fired alerts from the rising edges of rules, with or without a cooldown, and notifications."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.batches import BATCH_INTERVAL_MS
from tickwise.functions.records import number_text

FIRED_COLUMNS = [
    "batch_id",
    "alert_id",
    "email",
    "symbol",
    "active",
    "delay_ms",
    "last_triggered_ms",
    "op",
    "field",
    "threshold",
]

NOTIFICATION_SUBJECT = "Alert triggered!"


def fired_from_edges(edges: DataFrame) -> DataFrame:
    """Fired alerts from :func:`tickwise.operators.crossings.rising_edges`."""
    return fired_alerts(edges.withColumn("fired", F.lit(True)))


def fired_alerts(states: DataFrame) -> DataFrame:
    """Evaluations that fired, with the rule's registered definition."""
    return states.filter("fired").select(
        "batch_id",
        "alert_id",
        "email",
        "symbol",
        F.lit(True).alias("active"),
        "delay_ms",
        (F.col("batch_id") * F.lit(BATCH_INTERVAL_MS)).alias("last_triggered_ms"),
        "op",
        "field",
        "threshold",
    )


def _cooldown_chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Select firings from rising edges sorted by rule, then batch.

    After a firing at time f, an edge counts only when the evaluation before
    it is later than f + delay: evaluations inside the delay are skipped with
    the rule kept active, and the first one after it can only re-arm.
    """
    current_rule = None
    last_fire_ms = None
    for pdf in batches:
        keep = []
        for sym, aid, batch_id, prev_batch, delay in zip(
            pdf["symbol"], pdf["alert_id"], pdf["batch_id"], pdf["prev_batch"], pdf["delay_ms"]
        ):
            rule = (sym, aid)
            if rule != current_rule:
                current_rule, last_fire_ms = rule, None
            if last_fire_ms is None or (
                not pd.isna(prev_batch) and int(prev_batch) * BATCH_INTERVAL_MS - last_fire_ms > int(delay)
            ):
                last_fire_ms = int(batch_id) * BATCH_INTERVAL_MS
                keep.append(True)
            else:
                keep.append(False)
        yield pdf[pd.Series(keep, index=pdf.index, dtype=bool)]


def fired_alerts_with_cooldown(edges: DataFrame) -> DataFrame:
    """Firings when an active rule is not re-evaluated until ``delay_ms`` has passed since it fired.

    ``edges`` are the rules' rising edges with the batch of the evaluation
    before each (``prev_batch``), as ``rising_edges`` gives them: those of a
    rule follow each other in batch order. Only rising edges can fire, so the
    sequential part scans edges alone, once, in Arrow batches.
    """
    edges = edges.select("symbol", "alert_id", "batch_id", "prev_batch", "delay_ms", "email", "op", "field", "threshold")
    chosen = edges.mapInPandas(_cooldown_chain, schema=edges.schema)
    return fired_alerts(chosen.withColumn("fired", F.lit(True)))


def notifications(fired: DataFrame) -> DataFrame:
    """One outbox message per fired alert: recipient, fixed subject, body ``symbol + op + threshold``."""
    return fired.select(
        "symbol",
        "alert_id",
        "batch_id",
        F.col("email").alias("recipient"),
        F.lit(NOTIFICATION_SUBJECT).alias("subject"),
        F.concat(F.col("symbol"), F.col("op"), number_text(F.col("threshold"))).alias("body"),
    )
