"""Jobs over stored daily bar text: decoding, latest bars, seed ticks and intraday tick generation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import bars, intraday
from tickwise.sources.text import as_lines, job_output_dir, write_lines, write_single_file
from tickwise.tables import read_table

BAR_LINES = "bar_lines"


def _decoded(spark: SparkSession, root: str) -> DataFrame:
    return bars.decode_bars(read_table(spark, root, BAR_LINES))


def bar_line_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed bars from every usable stored line."""
    return bars.accepted_bars(_decoded(spark, root))


def bar_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Stored lines without a usable symbol and date."""
    return bars.rejected_bars(_decoded(spark, root))


def latest_bars(spark: SparkSession, root: str) -> DataFrame:
    return bars.latest_bars(bar_line_parse(spark, root))


def seed_ticks(spark: SparkSession, root: str) -> DataFrame:
    return bars.seed_ticks(latest_bars(spark, root))


def seed_tick_file(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Stored bars -> latest bar per symbol -> one text file of seed ticks.

    Writes ``seed_ticks.txt`` (one ``seq,symbol,price,volume`` line per symbol)
    and the rejected bar lines under ``output_dir``; returns the seed ticks.
    """
    out = output_dir or job_output_dir(spark, "seed_tick_file")
    decoded = _decoded(spark, root)
    seeds = bars.seed_ticks(bars.latest_bars(bars.accepted_bars(decoded)))
    write_lines(bars.rejected_bars(decoded).selectExpr("concat_ws(',', file, line_no, line) AS value"),
                os.path.join(out, "rejects"))
    write_single_file(as_lines(seeds, bars.TICK_COLUMNS), os.path.join(out, "seed_ticks.txt"))
    return seeds


def tick_budget(spark: SparkSession, root: str, total_ticks: int = bars.DEFAULT_TOTAL_TICKS) -> DataFrame:
    return bars.tick_budget(latest_bars(spark, root), total_ticks)


def _expanded(spark, root, total_ticks, seed, start, numbered: bool = True) -> DataFrame:
    latest = latest_bars(spark, root)
    budget = bars.tick_budget(latest, total_ticks)
    return intraday.expand_bars(budget.join(latest, "symbol"), seed, start, numbered)


def bar_tick_expansion(
    spark: SparkSession,
    root: str,
    total_ticks: int = bars.DEFAULT_TOTAL_TICKS,
    seed: int = intraday.DEFAULT_SEED,
    start: str = "high",
) -> DataFrame:
    """Each usable latest bar upsampled into ``n_ticks`` random-walk intraday prices."""
    return _expanded(spark, root, total_ticks, seed, start, numbered=False).select("symbol", "step", "price", "volume")


def tick_interleave(
    spark: SparkSession,
    root: str,
    total_ticks: int = bars.DEFAULT_TOTAL_TICKS,
    seed: int = intraday.DEFAULT_SEED,
    start: str = "high",
) -> DataFrame:
    """Generated ticks numbered into one global sequence, symbols shuffled within each step."""
    return _expanded(spark, root, total_ticks, seed, start).select("seq", "step", "symbol", "price", "volume")


def intraday_tick_generation(
    spark: SparkSession,
    root: str,
    total_ticks: int = bars.DEFAULT_TOTAL_TICKS,
    seed: int = intraday.DEFAULT_SEED,
    start: str = "high",
    output_dir: str | None = None,
    compression: str | None = "gzip",
) -> DataFrame:
    """Stored bars -> latest bars -> budget -> random walk -> numbered ticks, written as tick text.

    The returned frame is the written ticks read back, so the walk runs once.
    """
    out = output_dir or job_output_dir(spark, "intraday_tick_generation")
    decoded = _decoded(spark, root)
    write_lines(bars.rejected_bars(decoded).selectExpr("concat_ws(',', file, line_no, line) AS value"),
                os.path.join(out, "rejects"))
    latest = bars.latest_bars(bars.accepted_bars(decoded))
    ticks = intraday.expand_bars(bars.tick_budget(latest, total_ticks).join(latest, "symbol"), seed, start)
    ticks_dir = os.path.join(out, "ticks")
    # 864M default ticks are ~21 GB as plain text; gzip keeps the files several times smaller.
    write_lines(as_lines(ticks, bars.TICK_COLUMNS), ticks_dir, compression=compression)
    return spark.read.schema("seq bigint, symbol string, price double, volume bigint").option("quote", "").csv(ticks_dir)
