"""Daily bars: decoding stored bar text, the latest bar per symbol, seed ticks and tick budgets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.numbers import parse_decimal, parse_integer, parse_iso_date

BAR_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume", "adj_close"]
TICK_COLUMNS = ["seq", "symbol", "price", "volume"]

# The reference tick total: ten ticks per millisecond of one day.
DEFAULT_TOTAL_TICKS = 864_000_000


def decode_bars(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``symbol,yyyy-MM-dd,open,high,low,close,volume,adj_close`` -> typed bar plus ``accepted``.

    A line is usable when it has a non-empty symbol and a real calendar date;
    number fields that are missing, empty, ``null`` or not numbers are null.
    Fields past the eighth are ignored. Columns named in ``keep`` stay.
    """
    f = F.split(F.col("line"), ",", -1)
    split = lines.select(*keep, "file", F.col("line_no").cast("bigint").alias("line_no"), "line", f.alias("_f"))
    g = F.col("_f")
    record = F.struct(
        F.get(g, 0).alias("symbol"),
        parse_iso_date(F.get(g, 1)).alias("date"),
        parse_decimal(F.get(g, 2)).alias("open"),
        parse_decimal(F.get(g, 3)).alias("high"),
        parse_decimal(F.get(g, 4)).alias("low"),
        parse_decimal(F.get(g, 5)).alias("close"),
        parse_integer(F.get(g, 6)).alias("volume"),
        parse_decimal(F.get(g, 7)).alias("adj_close"),
    )
    # One generated record per line: filters on its fields stay above the
    # generator, so each line is parsed once.
    decoded = split.select(*keep, "file", "line_no", "line", F.inline(F.array(record)))
    accepted = F.coalesce(F.col("symbol") != F.lit(""), F.lit(False)) & F.col("date").isNotNull()
    return decoded.withColumn("accepted", accepted)


def accepted_bars(decoded: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return decoded.filter("accepted").select(*keep, "file", "line_no", *BAR_COLUMNS)


def rejected_bars(decoded: DataFrame) -> DataFrame:
    return decoded.filter(~F.col("accepted")).select("file", "line_no", "line")


def latest_bars(bars: DataFrame) -> DataFrame:
    """The whole bar with the greatest real date per symbol.

    Ties on date go to the larger open, then high, low, close, volume and
    adj_close, with null below any number. A keyed maximum, combined map-side.
    """
    best = F.max(F.struct("date", "open", "high", "low", "close", "volume", "adj_close"))
    return bars.groupBy("symbol").agg(best.alias("b")).select("symbol", *[F.col(f"b.{c}").alias(c) for c in BAR_COLUMNS[1:]])


def seed_ticks(latest: DataFrame) -> DataFrame:
    """A starting tick per latest bar: ``seq -1``, the bar's mid price and its volume.

    ``seq -1`` sorts before every real tick. Bars without high or low give no tick.
    """
    return latest.filter(F.col("high").isNotNull() & F.col("low").isNotNull()).select(
        F.lit(-1).cast("bigint").alias("seq"),
        "symbol",
        ((F.col("high") + F.col("low")) / 2).alias("price"),
        "volume",
    )


def tick_budget(latest: DataFrame, total_ticks: int = DEFAULT_TOTAL_TICKS) -> DataFrame:
    """``n_ticks = ceil(total_ticks / number of latest bars)`` for every symbol, and
    ``avg_volume = volume div n_ticks`` (integer division toward zero)."""
    n_bars: Column = latest.select(F.count(F.lit(1)).alias("n")).scalar()
    numerator = F.lit(total_ticks).cast("bigint") + n_bars - F.lit(1)
    # Integer division: subtract the remainder first so the quotient is exact.
    n_ticks = ((numerator - F.pmod(numerator, n_bars)) / n_bars).cast("bigint")
    budget = latest.withColumn("n_ticks", n_ticks)
    return budget.select("symbol", "n_ticks", F.expr("volume div n_ticks").alias("avg_volume"))
