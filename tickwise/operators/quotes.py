"""Per-batch quotes, the tick preview and carried-forward prices.

A symbol's quote for a micro-batch is one of its ticks in that batch (the one
with the smallest ``seq`` by default). Quotes are computed with a keyed
min/max aggregate, which combines map-side: a heavily traded symbol never
lands whole in one task, and a tick captured twice cannot change the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickwise.functions.money import price_micros

QUOTE_COLUMNS = ["batch_id", "symbol", "seq", "price", "volume"]


def batch_quotes(ticks: DataFrame, pick: str = "first") -> DataFrame:
    """One quote per (symbol, batch_id).

    ``pick='first'``: smallest ``seq``, ties by smaller price then volume.
    ``pick='last'``: largest ``seq``, ties by larger price then volume.
    """
    if pick not in ("first", "last"):
        raise ValueError(f"pick must be 'first' or 'last', not {pick!r}")
    best = F.struct("seq", "price", "volume")
    agg = F.min(best) if pick == "first" else F.max(best)
    return (
        ticks.groupBy("symbol", "batch_id")
        .agg(agg.alias("q"))
        .select("batch_id", "symbol", "q.seq", "q.price", "q.volume")
    )


def tick_preview(ticks: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` ticks of every micro-batch, ordered by seq, symbol, price, volume, file, line_no.

    The input may still hold copies of a doubly captured line: copies share
    every column, so a dense rank gives them the same rank and they collapse
    afterwards. The rank filter is planned as a per-partition group limit
    before the shuffle, so only ``n`` rows per batch and partition move.
    """
    order = Window.partitionBy("batch_id").orderBy("seq", "symbol", "price", "volume", "file", "line_no")
    return (
        ticks.withColumn("rank", F.dense_rank().over(order))
        .filter(F.col("rank") <= n)
        .dropDuplicates(["batch_id", "rank"])
        .select("batch_id", F.col("rank").cast("int").alias("rank"), "seq", "symbol", "price", "volume")
    )


def prices_by_batch(quotes: DataFrame, last_batch: Column) -> DataFrame:
    """Each quoted symbol's current quote in every batch from its first quote to ``last_batch``.

    A quote stays valid until the symbol's next quote; batches without ticks
    carry it forward. Windows are per symbol over its quotes only (at most one
    row per batch), so their size is bounded by the number of batches.
    ``quote_batch`` is the batch the carried quote came from.
    """
    per_symbol = Window.partitionBy("symbol").orderBy("batch_id")
    spans = quotes.withColumn("valid_to", F.coalesce(F.lead("batch_id").over(per_symbol) - 1, last_batch))
    return spans.select(
        "symbol",
        F.explode(F.sequence(F.col("batch_id"), F.col("valid_to"))).alias("batch_id"),
        F.col("batch_id").alias("quote_batch"),
        "seq",
        "price",
        "volume",
        price_micros(F.col("price")).alias("price_micros"),
    )


def first_quote_batches(quotes: DataFrame) -> DataFrame:
    """The first batch in which each symbol had a quote."""
    return quotes.groupBy("symbol").agg(F.min("batch_id").alias("first_quote_batch"))
