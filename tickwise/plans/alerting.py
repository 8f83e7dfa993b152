"""The alerting jobs over the three watched-folder line tables, replayed as batch.

Every micro-batch is a column (``batch_id``), so each streaming result has a
deterministic batch twin. Within a batch: ticks update quotes, then rules and
legs register, then portfolios are valued, then rules are evaluated.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import alerts, crossings, decode, feed_audit, portfolios, quotes, rule_ids, rules, series
from tickwise.session import checkpoint_dir
from tickwise.sources.text import job_output_dir, path_exists, read_lines_text, write_single_file
from tickwise.tables import read_table
from tickwise.sources.lines import (
    PORTFOLIO_LINES,
    RULE_LINES,
    TICK_LINES,
    distinct_lines,
    last_batch,
    read_lines,
)


@dataclass
class AlertReplay:
    """Lazily built DataFrames of one replay over a folder of line tables."""

    spark: SparkSession
    root: str
    pick: str = "first"

    # Raw line tables, micro-batch attached.
    @cached_property
    def tick_lines(self) -> DataFrame:
        return read_lines(self.spark, self.root, TICK_LINES)

    @cached_property
    def rule_lines(self) -> DataFrame:
        return read_lines(self.spark, self.root, RULE_LINES)

    @cached_property
    def portfolio_lines(self) -> DataFrame:
        return read_lines(self.spark, self.root, PORTFOLIO_LINES)

    @cached_property
    def last_batch(self) -> Column:
        """``L``: the latest micro-batch of any line, as a scalar subquery."""
        return last_batch(self.tick_lines, self.rule_lines, self.portfolio_lines).scalar()

    # Decoding.
    @cached_property
    def decoded_ticks(self) -> DataFrame:
        return decode.decode_ticks(self.tick_lines)

    @cached_property
    def decoded_rules(self) -> DataFrame:
        return decode.decode_rules(self.rule_lines)

    @cached_property
    def decoded_portfolios(self) -> DataFrame:
        return decode.decode_portfolios(distinct_lines(self.portfolio_lines))

    @cached_property
    def ticks(self) -> DataFrame:
        """Accepted ticks; copies of a doubly captured line are not removed (quotes ignore them)."""
        return decode.accepted_ticks(self.decoded_ticks)

    @cached_property
    def holdings(self) -> DataFrame:
        return decode.explode_legs(self.decoded_portfolios)

    # Quotes and rules.
    @cached_property
    def quotes(self) -> DataFrame:
        return quotes.batch_quotes(self.ticks, self.pick)

    @cached_property
    def registry(self) -> DataFrame:
        return rules.rule_registry(decode.accepted_rules(self.decoded_rules))

    # Portfolios.
    @cached_property
    def pairs(self) -> DataFrame:
        return portfolios.admitted_pairs(self.holdings)

    @cached_property
    def prices(self) -> DataFrame:
        """Carried-forward quotes, only for symbols some portfolio holds."""
        held = self.pairs.select("symbol").distinct()
        return quotes.prices_by_batch(self.quotes.join(held, "symbol", "left_semi"), self.last_batch)

    @cached_property
    def registrations(self) -> DataFrame:
        return portfolios.leg_registration_prices(self.pairs, self.prices, quotes.first_quote_batches(self.quotes))

    def leg_prices(self, unpriced: str = "defer") -> DataFrame:
        return portfolios.leg_prices_by_batch(self.registrations, self.prices, self.last_batch, unpriced)

    def portfolio_values(self, unpriced: str = "defer") -> DataFrame:
        legs = self.pairs if unpriced == "defer" else portfolios.priced_at_registration(self.pairs, quotes.first_quote_batches(self.quotes))
        return portfolios.portfolio_values(series.value_spans(series.portfolio_series(legs, self.quotes, self.last_batch)))

    # Alerts.
    @cached_property
    def observations(self) -> DataFrame:
        return rules.instrument_observations(self.quotes, self.portfolio_values())

    @cached_property
    def watched(self) -> DataFrame:
        """Series of the symbols and portfolios that have rules."""
        named = self.registry.select("symbol").distinct()
        legs = self.pairs.join(named.withColumnRenamed("symbol", "portfolio"), "portfolio", "left_semi")
        return crossings.observed_series(
            self.quotes.join(named, "symbol", "left_semi"), series.portfolio_series(legs, self.quotes, self.last_batch)
        )

    @cached_property
    def states(self) -> DataFrame:
        return crossings.evaluations(self.registry, self.watched)

    @cached_property
    def edges(self) -> DataFrame:
        return crossings.rising_edges(self.registry, self.watched)

    @cached_property
    def fired(self) -> DataFrame:
        return alerts.fired_from_edges(self.edges)

    @cached_property
    def fired_with_cooldown(self) -> DataFrame:
        return alerts.fired_alerts_with_cooldown(self.edges)


# ---------------------------------------------------------------- decoding jobs


def tick_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed ticks with their micro-batch, one row per distinct line."""
    r = AlertReplay(spark, root)
    return decode.accepted_ticks(decode.decode_ticks(distinct_lines(r.tick_lines)))


def tick_rejects(spark: SparkSession, root: str) -> DataFrame:
    r = AlertReplay(spark, root)
    return decode.rejected(decode.decode_ticks(distinct_lines(r.tick_lines)), "tick")


def rule_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed rules with their micro-batch, one row per distinct line."""
    r = AlertReplay(spark, root)
    return decode.accepted_rules(decode.decode_rules(distinct_lines(r.rule_lines)))


def portfolio_legs(spark: SparkSession, root: str) -> DataFrame:
    """One holding row per leg of every accepted portfolio line."""
    return AlertReplay(spark, root).holdings


def portfolio_pack(spark: SparkSession, root: str) -> DataFrame:
    """Holding rows packed back into canonical portfolio lines."""
    return decode.pack_portfolios(AlertReplay(spark, root).holdings)


def input_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every undecodable tick, rule and portfolio line, with its identity and raw text."""
    r = AlertReplay(spark, root)
    parts = [
        decode.rejected(decode.decode_ticks(distinct_lines(r.tick_lines)), "tick"),
        decode.rejected(decode.decode_rules(distinct_lines(r.rule_lines)), "rule"),
        decode.rejected(r.decoded_portfolios, "portfolio"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def tick_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per tick file and batch: rejected lines, re-sent and late ticks, and quotes that old ticks overwrote."""
    r = AlertReplay(spark, root)
    return feed_audit.tick_file_audit(decode.decode_ticks(distinct_lines(r.tick_lines)), r.quotes)


# ---------------------------------------------------------------- quotes and rules


def batch_quotes(spark: SparkSession, root: str) -> DataFrame:
    """The earliest tick of every symbol in every micro-batch."""
    return AlertReplay(spark, root).quotes


def batch_quotes_last(spark: SparkSession, root: str) -> DataFrame:
    """The latest tick of every symbol in every micro-batch."""
    return AlertReplay(spark, root, pick="last").quotes


def batch_tick_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first ten ticks of every micro-batch."""
    return quotes.tick_preview(AlertReplay(spark, root).ticks, 10)


def rule_registry(spark: SparkSession, root: str) -> DataFrame:
    """Registered rules, first definition per (symbol, alert_id)."""
    return AlertReplay(spark, root).registry.select(*rules.REGISTRY_COLUMNS)


# ---------------------------------------------------------------- portfolios


def leg_registration_prices(spark: SparkSession, root: str) -> DataFrame:
    return AlertReplay(spark, root).registrations


def unpriced_legs(spark: SparkSession, root: str) -> DataFrame:
    return portfolios.unpriced_legs(AlertReplay(spark, root).registrations)


def registration_quotes(spark: SparkSession, root: str) -> DataFrame:
    r = AlertReplay(spark, root)
    return portfolios.registration_quotes(r.pairs, r.prices)


def leg_prices_by_batch(spark: SparkSession, root: str) -> DataFrame:
    return AlertReplay(spark, root).leg_prices()


def portfolio_values(spark: SparkSession, root: str) -> DataFrame:
    return AlertReplay(spark, root).portfolio_values()


def portfolio_values_drop_unpriced(spark: SparkSession, root: str) -> DataFrame:
    return AlertReplay(spark, root).portfolio_values(unpriced="drop")


# ---------------------------------------------------------------- alerts


def instrument_observations(spark: SparkSession, root: str) -> DataFrame:
    return AlertReplay(spark, root).observations


def rule_evaluations(spark: SparkSession, root: str) -> DataFrame:
    return AlertReplay(spark, root).states.select("symbol", "alert_id", "batch_id", "kind", F.col("active").alias("hit"))


def alert_states(spark: SparkSession, root: str) -> DataFrame:
    return AlertReplay(spark, root).states


def replay_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Which alert rules fired, and in which micro-batch (rising edges; delays ignored)."""
    return AlertReplay(spark, root).fired


def replay_alerts_cooldown(spark: SparkSession, root: str) -> DataFrame:
    """Fired alerts with each rule's delay applied after it fires."""
    return AlertReplay(spark, root).fired_with_cooldown


def alert_notifications(spark: SparkSession, root: str) -> DataFrame:
    """One outbox message per fired alert."""
    return alerts.notifications(AlertReplay(spark, root).fired)


# ---------------------------------------------------------------- rule submissions


def rule_id_assignment(spark: SparkSession, root: str, rule_folder: str | None = None) -> DataFrame:
    """Number newly submitted rules after the last issued id and publish them as one file.

    ``rule_folder`` is the watched folder of rule text files; ids published there
    by earlier runs count as issued. Returns the numbered lines.
    """
    folder = rule_folder or os.path.join(job_output_dir(spark, "rule_id_assignment"), "rules")
    lines = AlertReplay(spark, root).rule_lines
    if path_exists(spark, folder):
        published = read_lines_text(spark, folder).select(
            F.lit("published").alias("file"), F.lit(0).alias("line_no"), F.lit(None).cast("timestamp").alias("arrived_at"),
            F.lit(None).cast("bigint").alias("batch_id"), F.col("value").alias("line"),
        )
        lines = lines.unionByName(published)
    existing = decode.accepted_rules(decode.decode_rules(lines))
    checkpoint_dir(spark)
    numbered = rule_ids.assign_rule_ids(read_table(spark, root, "rule_submissions"), existing).checkpoint()
    publish_rule_file(numbered, folder, f"submitted-{uuid.uuid4().hex}.txt")
    return numbered


def publish_rule_file(numbered: DataFrame, rule_folder: str, file_name: str) -> str:
    """Publish numbered rule lines as one new file in the watched rule folder.

    The file is staged and renamed into place, so the rule stream never reads
    it half written. The next numbering run reads the folder again and
    continues after the ids published here.
    """
    target = f"{rule_folder.rstrip('/')}/{file_name}"
    write_single_file(numbered.select(F.col("line").alias("value")), target)
    return target
