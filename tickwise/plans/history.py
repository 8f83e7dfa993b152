"""Jobs over the daily price history: merging it, rolling the day over, finding gaps and backtesting rules."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import bars, history, listings
from tickwise.plans.alerting import AlertReplay
from tickwise.plans.bars import BAR_LINES, bar_line_parse
from tickwise.plans.ingest import QUOTE_PAYLOADS, alpha_symbols, payload_bars, quote_payload_ingest, symbol_directory
from tickwise.session import checkpoint_dir
from tickwise.sources import payloads as pl
from tickwise.sources.text import as_lines, job_output_dir, path_exists, read_lines_text, write_lines, write_single_file
from tickwise.tables import read_table

EARLIEST_DAY = dt.date(2005, 1, 1)  # asked for when nothing of a symbol is stored


def price_history(spark: SparkSession, root: str) -> DataFrame:
    """Stored and fetched daily bars as one history with a single bar per symbol and date."""
    stored = bar_line_parse(spark, root).select(*bars.BAR_COLUMNS)
    return history.merge_bars(stored.unionByName(payload_bars(spark, root).select(*bars.BAR_COLUMNS)))


def backfill_gaps(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Listed symbols whose requested date ranges still have no bars, as the next requests.

    Writes the symbol directory under ``output_dir`` and works from that text.
    """
    out = output_dir or job_output_dir(spark, "backfill_gaps")
    symbol_directory(spark, root, out)
    fields = F.split("value", r"\|", -1)
    directory = read_lines_text(spark, os.path.join(out, "directory")).select(fields[0].alias("symbol"))
    routed = pl.route_payloads(read_table(spark, root, QUOTE_PAYLOADS))
    return history.coverage_gaps(listings.alpha_symbols(directory), routed, payload_bars(spark, root))


def end_of_day_rollover(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Live ticks -> daily bars, added to the stored bars -> seed ticks of the next session.

    Writes the new bars as text (``bars``) and one file ``seed_ticks.txt`` under
    ``output_dir``; returns each symbol's latest bar with its seed price.
    """
    out = output_dir or job_output_dir(spark, "end_of_day_rollover")
    new_bars = history.bars_from_ticks(AlertReplay(spark, root).decoded_ticks.filter("accepted"))
    bars_dir = os.path.join(out, "bars")
    write_lines(as_lines(new_bars, bars.BAR_COLUMNS), bars_dir)
    columns = ["file", "line_no", "line"]
    written = read_lines_text(spark, bars_dir).select(
        F.lit("live").alias("file"), F.lit(0).cast("bigint").alias("line_no"), F.col("value").alias("line")
    )
    stored = read_table(spark, root, BAR_LINES).select(*columns)
    checkpoint_dir(spark)
    latest = bars.latest_bars(bars.accepted_bars(bars.decode_bars(stored.unionByName(written)))).checkpoint()
    write_single_file(as_lines(bars.seed_ticks(latest), bars.TICK_COLUMNS), os.path.join(out, "seed_ticks.txt"))
    return latest.withColumn("seed_price", (F.col("high") + F.col("low")) / 2)


def stored_bars(spark: SparkSession, bars_dir: str) -> DataFrame:
    """Bars read back from the text that the ingest stores per date range; ``start_date, end_date`` prune it."""
    lines = spark.read.schema("value string, start_date date, end_date date").text(bars_dir, lineSep="\n")
    named = lines.select("start_date", "end_date", F.lit("").alias("file"), F.lit(0).alias("line_no"), F.col("value").alias("line"))
    return bars.accepted_bars(bars.decode_bars(named, keep=["start_date", "end_date"]), keep=["start_date", "end_date"]).drop("file", "line_no")


def catch_up(
    spark: SparkSession, symbols: DataFrame, latest: DataFrame, store: str, answer: Callable[[DataFrame], DataFrame], earliest: dt.date = EARLIEST_DAY
) -> DataFrame:
    """Fetch the days that ``store`` lacks for ``symbols``, add them to it and return them.

    ``store`` is the ingest's folder: its ``bars`` are read back to find each symbol's last day, new bars go
    under the range they were asked for. ``answer`` adds the ``payload`` of each request. Failed requests go
    to ``quarantine`` and are asked again by the next run, as nothing of them is stored.
    """
    checkpoint_dir(spark)
    last_days = history.last_stored_days(symbols, stored_bars(spark, os.path.join(store, "bars")))
    requests = history.catch_up_requests(last_days, earliest, latest).withColumn("url", listings.request_url()).checkpoint()
    routed = pl.route_payloads(answer(requests).checkpoint()).checkpoint()  # each request is sent once
    failed = routed.filter(F.col("status") == pl.BAD).select("request_id", "start_date", "end_date", "symbols", "payload")
    failed.write.mode("append").partitionBy("start_date", "end_date").parquet(os.path.join(store, "quarantine"))
    good = routed.filter(F.col("status") == pl.GOOD).select("start_date", "end_date", "payload")
    found = pl.extract_bars(good).filter("date IS NOT NULL AND date BETWEEN start_date AND end_date")
    best = F.max(F.struct("open", "high", "low", "close", "volume", "adj_close")).alias("bar")
    new = found.groupBy("symbol", "date", "start_date", "end_date").agg(best)
    new = new.select("symbol", "date", "bar.*", "start_date", "end_date").checkpoint()
    ranges = ["start_date", "end_date"]
    write_lines(as_lines(new, bars.BAR_COLUMNS, keep=ranges), os.path.join(store, "bars"), partition_by=ranges, mode="append")
    return new


def history_catch_up(spark: SparkSession, root: str, output_dir: str | None = None, fetcher: pl.Fetcher | None = None) -> DataFrame:
    """Each listed symbol's days after its last stored one: fetched, stored and returned.

    The stored history is what :func:`tickwise.plans.ingest.quote_payload_ingest` keeps under ``output_dir``,
    written there first if the folder has none. Without a ``fetcher`` the bar lines answer the requests.
    """
    store = output_dir or job_output_dir(spark, "history_catch_up")
    if not path_exists(spark, os.path.join(store, "bars")):
        quote_payload_ingest(spark, root, store)
    known = bar_line_parse(spark, root)
    answer = (lambda r: pl.fetch_payloads(r, fetcher)) if fetcher else (lambda r: pl.payloads_of_bars(r, known))
    return catch_up(spark, alpha_symbols(spark, root), known.select(F.max("date")), store, answer)


def rule_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Every registered rule run over the full daily history of its symbol or portfolio."""
    replay = AlertReplay(spark, root)
    return history.backtest_rules(replay.registry, price_history(spark, root), replay.pairs)
