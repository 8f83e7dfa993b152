"""Portfolio legs: admission, pricing as of registration, repricing per batch and valuation.

A (portfolio, symbol) pair is admitted at the first batch in which a leg for
it appears; all of its legs in that batch add up, and later legs for the pair
are ignored. Legs whose symbol has no quote yet wait until the first quote
(``unpriced='defer'``) or are dropped for good (``unpriced='drop'``).

Prices per batch come from :func:`tickwise.operators.quotes.prices_by_batch`.
Registrations meet them by ``(symbol, batch_id)``, so a symbol held by many
portfolios is spread over all batches instead of one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.operators.series import packed

LEGS_PER_GROUP = 2000

def admitted_pairs(holdings: DataFrame) -> DataFrame:
    """One row per (portfolio, symbol): ``registered_batch`` and the summed quantity of that batch.

    ``holdings`` must hold each source line once. Both steps are keyed
    aggregates that combine map-side. A sum beyond 64 bits is null, and such a pair
    adds nothing to its portfolio's value.
    """
    total = F.sum(F.col("quantity").cast("decimal(19,0)")).try_cast("bigint")
    per_batch = holdings.groupBy("portfolio", "symbol", "batch_id").agg(total.alias("quantity"))
    return (
        per_batch.groupBy("portfolio", "symbol")
        .agg(F.min(F.struct("batch_id", "quantity")).alias("first"))
        .select(
            "portfolio",
            "symbol",
            F.col("first.batch_id").alias("registered_batch"),
            F.col("first.quantity").alias("quantity"),
        )
    )


def leg_registration_prices(pairs: DataFrame, prices: DataFrame, first_quotes: DataFrame) -> DataFrame:
    """Price each admitted pair at its symbol's last quote at or before registration.

    ``priced_batch`` is the registration batch when a quote existed, otherwise
    the symbol's first later quote batch, otherwise null.
    """
    at_registration = prices.select(
        "symbol", F.col("batch_id").alias("registered_batch"), F.col("price").alias("registration_price")
    )
    return (
        pairs.join(at_registration, ["symbol", "registered_batch"], "left")
        .join(first_quotes, "symbol", "left")
        .select(
            "portfolio",
            "symbol",
            "registered_batch",
            "quantity",
            "registration_price",
            # greatest() skips nulls, so a symbol that never ticks is handled explicitly.
            F.when(
                F.col("first_quote_batch").isNotNull(),
                F.greatest(F.col("registered_batch"), F.col("first_quote_batch")),
            ).alias("priced_batch"),
        )
    )


def unpriced_legs(registrations: DataFrame) -> DataFrame:
    """Pairs registered before their symbol had any quote, and when each became priced."""
    return registrations.filter(F.col("registration_price").isNull()).select(
        "portfolio", "symbol", "registered_batch", "quantity", "priced_batch"
    )


def registration_quotes(pairs: DataFrame, prices: DataFrame) -> DataFrame:
    """The stored quote of each symbol named by a pair admitted in a batch.

    Lets a new portfolio be valued in its registration batch without waiting
    for a tick. One row per (symbol, batch) however many portfolios register it.
    """
    registered = pairs.select("symbol", F.col("registered_batch").alias("batch_id")).distinct()
    return registered.join(prices, ["symbol", "batch_id"]).select(
        "symbol", "batch_id", "quote_batch", "seq", "price", "volume"
    )


def leg_prices_by_batch(
    registrations: DataFrame, prices: DataFrame, last_batch: Column, unpriced: str = "defer"
) -> DataFrame:
    """Every priced pair in every batch from ``priced_batch`` to ``last_batch`` with its current price.

    Prices travel as arrays to groups of about ``LEGS_PER_GROUP`` legs of their symbol, so a row for each leg
    and batch arises where it is returned and is never moved.
    """
    if unpriced not in ("defer", "drop"):
        raise ValueError(f"unpriced must be 'defer' or 'drop', not {unpriced!r}")
    legs = registrations.filter(F.col("priced_batch").isNotNull())
    if unpriced == "drop":
        legs = legs.filter(F.col("registration_price").isNotNull())
    groups = legs.groupBy("symbol").agg(F.ceil(F.count(F.lit(1)) / LEGS_PER_GROUP).cast("int").alias("groups"))
    dealt = legs.join(groups, "symbol").withColumn("group", F.pmod(F.xxhash64("portfolio"), "groups").cast("int"))
    series = packed(prices.filter(F.col("batch_id") <= last_batch), ["price"]).join(groups, "symbol").withColumn("group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
    priced = F.arrays_zip(F.col("batches").alias("batch_id"), "price")
    return (
        dealt.drop("groups")
        .join(series.drop("groups"), ["symbol", "group"])
        .select("portfolio", "symbol", "quantity", "priced_batch", F.inline(priced))
        .filter("batch_id >= priced_batch")
        .select("portfolio", "symbol", "batch_id", "quantity", "price")
    )


def priced_at_registration(pairs: DataFrame, first_quotes: DataFrame) -> DataFrame:
    """Pairs whose symbol had a quote when they were registered."""
    return pairs.join(first_quotes, "symbol").filter("first_quote_batch <= registered_batch").drop("first_quote_batch")


def portfolio_values(spans: DataFrame) -> DataFrame:
    """The value in every batch of :func:`tickwise.operators.series.value_spans`."""
    return spans.select("portfolio", F.explode(F.sequence("batch_id", "valid_to")).alias("batch_id"), "value")
