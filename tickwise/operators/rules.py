"""Rule registry, and what rules are evaluated against."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REGISTRY_COLUMNS = ["symbol", "alert_id", "registered_batch", "email", "delay_ms", "op", "field", "threshold"]


def rule_registry(rules: DataFrame) -> DataFrame:
    """One definition per (symbol, alert_id): the earliest batch wins, then the
    smallest (email, delay_ms, op, field, threshold).

    Rules are never updated, deleted or expired. The choice is a keyed
    minimum, so it combines map-side and repeated lines do not matter.
    """
    best = F.min(F.struct("batch_id", "email", "delay_ms", "op", "field", "threshold"))
    return (
        rules.groupBy("symbol", "alert_id")
        .agg(best.alias("r"))
        .select(
            "symbol",
            "alert_id",
            F.col("r.batch_id").alias("registered_batch"),
            "r.email",
            "r.delay_ms",
            "r.op",
            "r.field",
            "r.threshold",
        )
    )


def instrument_observations(quotes: DataFrame, portfolio_values: DataFrame) -> DataFrame:
    """Symbol quotes and portfolio values as one observation table.

    A portfolio is observed as ``(seq 0, price = value, volume 1)``. Portfolio
    observations are never fed back into portfolio values, so portfolios
    cannot nest.
    """
    symbols = quotes.select(
        "batch_id", F.lit("symbol").alias("kind"), "symbol", "seq", "price", "volume"
    )
    portfolios = portfolio_values.select(
        "batch_id",
        F.lit("portfolio").alias("kind"),
        F.col("portfolio").alias("symbol"),
        F.lit(0).cast("bigint").alias("seq"),
        F.col("value").alias("price"),
        F.lit(1).cast("bigint").alias("volume"),
    )
    return symbols.unionByName(portfolios)
