"""Daily price history: merging bar versions, bars from live ticks, coverage gaps and rule backtests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickwise.operators.bars import BAR_COLUMNS
from tickwise.operators.indexing import with_index
from tickwise.operators.listings import CHUNK_SIZE
from tickwise.operators.crossings import evaluation_counts, observed_series
from tickwise.operators.series import portfolio_series
from tickwise.session import checkpoint_dir

MICROS_PER_DAY = 86_400_000_000


def merge_bars(bars: DataFrame) -> DataFrame:
    """One whole bar per symbol and date, and how many different versions of it there were.

    The version with the larger open wins, then high, low, close, volume and
    adj_close, with null below any number. Rows without symbol or date are left
    out. Repeated bars collapse before the second shuffle.
    """
    values = BAR_COLUMNS[2:]
    versions = bars.filter((F.col("symbol") != "") & F.col("date").isNotNull()).select(*BAR_COLUMNS).distinct()
    return (
        versions.groupBy("symbol", "date")
        .agg(F.max(F.struct(*values)).alias("b"), F.count(F.lit(1)).alias("versions"))
        .select("symbol", "date", *[F.col(f"b.{c}").alias(c) for c in values], "versions")
    )


def bars_from_ticks(ticks: DataFrame) -> DataFrame:
    """One daily bar per symbol and UTC date of arrival.

    ``ticks`` holds ``seq, symbol, price, volume, arrived_at``. Seed ticks
    (``seq -1``), empty symbols and prices of zero or less don't trade. A tick
    sent again counts once, at its first arrival. A day's volume beyond 64 bits
    is null.
    """
    traded = ticks.filter((F.col("seq") != -1) & (F.col("symbol") != "") & (F.col("price") > 0))
    once = traded.groupBy("seq", "symbol", "price", "volume").agg(F.min("arrived_at").alias("arrived_at"))
    micros = F.unix_micros("arrived_at")
    # The remainder is taken off first, so the quotient is a whole number of days.
    day = ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int")
    by_seq = F.struct("seq", "price")
    return (
        once.withColumn("date", F.date_from_unix_date(day))
        .groupBy("symbol", "date")
        .agg(
            F.min(by_seq)["price"].alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max(by_seq)["price"].alias("close"),
            F.sum(F.col("volume").cast("decimal(20,0)")).try_cast("bigint").alias("volume"),
        )
        .withColumn("adj_close", F.col("close"))
    )


def coverage_gaps(symbols: DataFrame, payloads: DataFrame, bars: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Symbols without a bar in a requested date range, cut into the next request chunks.

    ``payloads`` holds ``start_date, end_date, symbols, status``, one row per
    fetch. ``attempts`` counts the fetches of exactly that range that named the
    symbol, ``failed`` the bad ones among them. The requested ranges are few
    (calendar periods) and travel as one array, so bars find their ranges
    without a join.
    """
    all_ranges = payloads.select(F.collect_set(F.struct("start_date", "end_date")).alias("r")).scalar()
    in_range = F.filter("all_ranges", lambda r: (r["start_date"] <= F.col("date")) & (r["end_date"] >= F.col("date")))
    covered = (
        bars.select("symbol", "date")
        .distinct()
        .withColumn("all_ranges", all_ranges)
        .select("symbol", F.explode(in_range).alias("r"))
        .select("symbol", "r.start_date", "r.end_date")
        .distinct()
    )
    fetches = (
        payloads.select("start_date", "end_date", "status", F.explode(F.array_distinct("symbols")).alias("symbol"))
        .groupBy("symbol", "start_date", "end_date")
        .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("status") == "bad").alias("failed"))
    )
    keys = ["symbol", "start_date", "end_date"]
    missing = (
        symbols.select("symbol")
        .distinct()
        .select("symbol", F.explode(all_ranges).alias("r"))
        .select("symbol", "r.start_date", "r.end_date")
        .join(covered, keys, "left_anti")
        .join(fetches, keys, "left")
        .na.fill(0, ["attempts", "failed"])
    )
    numbered = with_index(missing, ["start_date", "end_date", "symbol"], "n")
    firsts = numbered.groupBy("start_date", "end_date").agg(F.min("n").alias("first"))
    place = F.col("n") - F.col("first")
    return numbered.join(firsts, ["start_date", "end_date"]).select(
        "start_date",
        "end_date",
        "symbol",
        ((place - place % chunk_size) / chunk_size).cast("bigint").alias("chunk_id"),
        "attempts",
        "failed",
    )


def last_stored_days(symbols: DataFrame, stored: DataFrame) -> DataFrame:
    """``(symbol, last_date)``: each symbol's last stored day, null without one.

    ``stored`` has ``symbol, date`` and is partitioned by ``start_date, end_date``, the range a bar was
    fetched for. Ranges are read newest first, each by itself, and a range is opened only for symbols that
    may still have a later day in it than was found so far.
    """
    ranges = stored.select("start_date", "end_date").distinct().orderBy(F.desc("end_date"), F.desc("start_date")).collect()  # calendar periods
    found = symbols.select("symbol", F.lit(None).cast("date").alias("last_date")).distinct()
    checkpoint_dir(symbols.sparkSession)
    for start, end in ranges:
        unsettled = F.col("last_date").isNull() | (F.col("last_date") < F.lit(end))
        wanted = found.filter(unsettled)
        if wanted.isEmpty():
            break
        in_range = (
            stored.filter((F.col("start_date") == F.lit(start)) & (F.col("end_date") == F.lit(end)))
            .join(wanted.select("symbol"), "symbol", "left_semi")
            .groupBy("symbol")
            .agg(F.max("date").alias("date"))
        )
        found = found.join(in_range, "symbol", "left").select("symbol", F.greatest("last_date", "date").alias("last_date")).checkpoint()
    return found


def catch_up_requests(last_days: DataFrame, earliest: dt.date, latest: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """``(request_id, start_date, end_date, symbols)`` for the days after each symbol's last stored one.

    ``latest`` has one row, the last day to ask for. Symbols with the same first missing day share
    requests of up to ``chunk_size``.
    """
    due = last_days.select(
        "symbol", F.coalesce(F.date_add("last_date", 1), F.lit(earliest)).alias("start_date"), latest.scalar().alias("end_date")
    ).filter("start_date <= end_date")
    numbered = with_index(due, ["start_date", "symbol"], "n")
    firsts = numbered.groupBy("start_date").agg(F.min("n").alias("first"))
    place = (F.col("n") - F.col("first")) % chunk_size
    return (
        numbered.join(firsts, "start_date")
        .groupBy((F.col("n") - place).alias("request_id"), "start_date", "end_date")
        .agg(F.sort_array(F.collect_list("symbol")).alias("symbols"))
    )


def backtest_rules(registry: DataFrame, history: DataFrame, legs: DataFrame) -> DataFrame:
    """How often each rule would have been evaluated, matched and fired over the daily history.

    Rules meet all observations of their instrument in date order, whenever
    they were registered; delays have no effect. A portfolio is observed on
    every date when one of its symbols has a close. Pairs of rule and
    observation are counted where they arise.
    """
    day = F.unix_date("date").cast("bigint").alias("batch_id")
    closes = history.filter(F.col("close").isNotNull()).select("symbol", day, F.col("close").alias("price"), "volume")
    named = registry.select("symbol").distinct()
    none = F.lit(None).cast("bigint")
    watched = legs.join(named.withColumnRenamed("symbol", "portfolio"), "portfolio", "left_semi")
    values = portfolio_series(watched.select("portfolio", "symbol", "quantity", none.alias("registered_batch")), closes, none, every_quote=True)
    always = registry.withColumn("registered_batch", F.lit(-(2**63)).cast("bigint"))
    counts = evaluation_counts(always, observed_series(closes.join(named, "symbol", "left_semi"), values))
    on = lambda c: F.date_from_unix_date(F.col(c).cast("int")).alias(c)
    return (
        registry.select("symbol", "alert_id")
        .join(counts, ["symbol", "alert_id"], "left")
        .select("symbol", "alert_id", "evaluations", "hits", "firings", on("first_fired"), on("last_fired"))
        .na.fill(0, ["evaluations", "hits", "firings"])
    )
