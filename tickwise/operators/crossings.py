"""Rules run over the observations of their instrument.

An instrument's observations come as arrays (:mod:`tickwise.operators.series`) to each group of at most about
``RULES_PER_GROUP`` of its rules, so a heavily watched instrument is shared by many tasks and no pair of rule and
observation is ever sorted or moved.

To find what fires, thresholds are sorted and every observation is placed among them: what lies between its
place and that of the observation before are the rules it turned true. That work grows with rules, observations
and alerts, not with their pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.batches import BATCH_INTERVAL_MS
from tickwise.operators.series import array_of, packed

RULES_PER_GROUP = 2000
_PAIRS_AT_ONCE = 1_000_000

_RULE = ["alert_id", "registered_batch", "email", "delay_ms", "op", "field", "threshold"]
PORTFOLIO, SYMBOL = 0, 1  # a portfolio is observed before a symbol of the same batch


class Seen:
    """Observations of one instrument in order; each holds from ``batch`` up to ``until``."""

    def __init__(self, parts: list[tuple], each_batch: bool) -> None:
        kinds = {part[0] for part in parts}
        columns = [[], [], [], [], []]
        for kind, at, price, volume, ends in parts:
            until = at if ends is None else np.append(at[1:] - 1, ends)
            if kind == PORTFOLIO and (each_batch or len(kinds) > 1):  # the two kinds take turns
                times = until - at + 1
                at, price = np.repeat(at, times) + _counted(times), np.repeat(price, times)
                until = at
            volume = np.ones(len(at)) if volume is None else volume.astype(np.float64)
            for column, values in zip(columns, (at, until, np.full(len(at), kind), price, volume)):
                column.append(values)
        batch, until, kind, price, volume = map(np.concatenate, columns)
        order = np.lexsort((kind, batch))
        self.batch, self.until, self.kind = batch[order], until[order], kind[order]
        self.values = {"P": price[order], "V": volume[order]}


def _counted(times: np.ndarray) -> np.ndarray:
    """0, 1, ... ``times[0]`` - 1, 0, 1, ... ``times[1]`` - 1, and so on."""
    return np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)


def observed_series(quotes: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Quotes of symbols and :func:`tickwise.operators.series.portfolio_series` in one shape."""
    symbols = packed(quotes, ["price", "volume"]).withColumns({"kind": F.lit(SYMBOL), "ends": F.lit(None).cast("bigint")})
    valued = portfolios.withColumnRenamed("portfolio", "symbol").withColumns({"kind": F.lit(PORTFOLIO), "volume": F.lit(None).cast("array<bigint>")})
    return symbols.unionByName(valued)


def over_rules(
    registry: DataFrame, observed: DataFrame, run: Callable[[pa.Table, Seen], Iterator[dict[str, pa.Array]]], schema: str, each_batch: bool = False
) -> DataFrame:
    """Rows that ``run`` makes of a group of rules and the observations of their instrument.

    ``schema`` starts with ``symbol string``, which is added here. With ``each_batch`` a portfolio is one
    observation in every batch, else one for each value.
    """
    registry = registry.filter("registered_batch IS NOT NULL")
    groups = registry.groupBy("symbol").agg(F.ceil(F.count(F.lit(1)) / RULES_PER_GROUP).alias("groups"))
    rules = registry.join(groups, "symbol").withColumn("group", F.pmod(F.xxhash64("alert_id"), F.col("groups")).cast("int"))
    fanned = observed.join(groups, "symbol").withColumn("group", F.explode(F.sequence(F.lit(0), F.col("groups").cast("int") - 1)))
    rows = rules.select("symbol", "group", *_RULE).unionByName(fanned.drop("groups"), allowMissingColumns=True)
    names = [column.strip().split(" ")[0] for column in schema.split(",")]

    def of_group(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules, parts = [], []
        for batch in batches:
            series = batch.column("batches")
            if series.null_count:
                rules.append(batch.select(_RULE).filter(series.is_null()))
            at, price, volume, kind, ends = (batch.column(c) for c in ("batches", "price", "volume", "kind", "ends"))
            for row in np.flatnonzero(series.is_valid().to_numpy(zero_copy_only=False)).tolist():
                own = array_of(volume, row) if volume[row].is_valid else None
                parts.append((kind[row].as_py(), array_of(at, row), array_of(price, row), own, ends[row].as_py()))
        if not rules or not parts:
            return
        for columns in run(pa.Table.from_batches(rules).combine_chunks(), Seen(parts, each_batch)):
            size = len(next(iter(columns.values())))
            columns["symbol"] = pa.repeat(key[0], size)
            yield pa.RecordBatch.from_arrays([columns[name] for name in names], names)

    return rows.groupBy("symbol", "group").applyInArrow(of_group, schema)


def _numbers(rules: pa.Table, name: str) -> np.ndarray:
    return rules.column(name).to_numpy()


def _by_condition(rules: pa.Table) -> Iterator[tuple[str, str, np.ndarray]]:
    """``(field, op, rows)`` of the rules that can match."""
    field, op = (np.array(rules.column(c).to_pylist(), dtype=object) for c in ("field", "op"))
    for f in ("P", "V"):
        for o in ("<", ">"):
            rows = np.flatnonzero((field == f) & (op == o))
            if len(rows):
                yield f, o, rows


def _edges(rules: pa.Table, seen: Seen) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(rule, observation, is_first)`` of every evaluation at which a rule becomes true."""
    registered, threshold = _numbers(rules, "registered_batch"), _numbers(rules, "threshold")
    first = np.searchsorted(seen.until, registered)  # the first observation that each rule meets
    found = []
    for field, op, rows in _by_condition(rules):
        rows = rows[np.argsort(threshold[rows], kind="stable")]
        limits, value = threshold[rows], seen.values[field]
        met = rows[first[rows] < len(value)]
        hit = value[first[met]] > threshold[met] if op == ">" else value[first[met]] < threshold[met]
        found.append((met[hit], first[met[hit]], np.ones(hit.sum(), bool)))
        # True strictly beyond the threshold: of ">" those before the place, of "<" those from the place on.
        place = np.searchsorted(limits, value, "left" if op == ">" else "right")
        low, high = (place[:-1], place[1:]) if op == ">" else (place[1:], place[:-1])
        times = np.maximum(high - low, 0)
        ends = np.cumsum(times)
        start = 0
        while start < len(times):  # in parts, as rules that are registered later drop out
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + _PAIRS_AT_ONCE, "right")))
            part = times[start:stop]
            at = np.repeat(np.arange(start + 1, min(stop, len(times)) + 1), part)
            rule = rows[np.repeat(low[start:stop], part) + _counted(part)]
            known = first[rule] < at
            found.append((rule[known], at[known], np.zeros(known.sum(), bool)))
            start = stop
    if not found:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, bool)
    rule, at, is_first = map(np.concatenate, zip(*found))
    order = np.lexsort((at, rule))
    return rule[order], at[order], is_first[order]


def rising_edges(registry: DataFrame, observed: DataFrame) -> DataFrame:
    """Every evaluation at which a rule becomes true, with the batch of the evaluation before (``prev_batch``).

    The edges of a rule follow each other in batch order, in one partition.
    """

    def run(rules: pa.Table, seen: Seen) -> Iterator[dict[str, pa.Array]]:
        rule, at, is_first = _edges(rules, seen)
        batch = np.maximum(seen.batch[at], _numbers(rules, "registered_batch")[rule])
        before = pa.array(seen.until[at - 1], mask=is_first)
        for i in range(0, len(rule), 100_000):
            part = slice(i, i + 100_000)
            own = rules.take(pa.array(rule[part])).combine_chunks()
            columns = {name: own.column(name).combine_chunks() for name in _RULE}
            yield columns | {"batch_id": pa.array(batch[part]), "prev_batch": before[part]}

    schema = (
        "symbol string, alert_id bigint, registered_batch bigint, email string, delay_ms bigint, op string, field string, "
        "threshold double, batch_id bigint, prev_batch bigint"
    )
    return over_rules(registry, observed, run, schema)


def _hits(rules: pa.Table, seen: Seen) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``(rules, met, hit, fired)``, the last three with a row for each rule and a column for each observation."""
    registered, threshold = _numbers(rules, "registered_batch"), _numbers(rules, "threshold")
    first = np.searchsorted(seen.batch, registered)
    condition = np.full(len(registered), None, dtype=object)
    for field, op, rows in _by_condition(rules):
        condition[rows] = field + op
    size = max(1, _PAIRS_AT_ONCE // len(seen.batch))
    for i in range(0, len(registered), size):
        rows = np.arange(i, min(i + size, len(registered)))
        met = np.arange(len(seen.batch)) >= first[rows, None]
        hit = np.zeros(met.shape, bool)
        for field in ("P", "V"):
            for op, compare in (("<", np.less), (">", np.greater)):
                own = condition[rows] == field + op
                hit[own] = compare(seen.values[field], threshold[rows[own], None])
        hit &= met
        fired = hit.copy()
        fired[:, 1:] &= ~hit[:, :-1]
        yield rows, met, hit, fired


def evaluations(registry: DataFrame, observed: DataFrame) -> DataFrame:
    """Every rule at every observation from its registration on: did it match, did it fire, and when did it last fire.

    ``active`` is whether it matches; ``fired`` marks a match after none, or a first one; ``last_triggered_ms``
    is the time of the latest firing so far.
    """

    def run(rules: pa.Table, seen: Seen) -> Iterator[dict[str, pa.Array]]:
        ids = _numbers(rules, "alert_id")
        for rows, met, hit, fired in _hits(rules, seen):
            rule, at = np.nonzero(met)
            latest = np.maximum.accumulate(np.where(fired, np.arange(len(seen.batch)), -1), axis=1)[met]
            yield {
                "alert_id": pa.array(ids[rows[rule]]), "batch_id": pa.array(seen.batch[at]), "place": pa.array(seen.kind[at].astype(np.int8)),
                "active": pa.array(hit[met]), "fired": pa.array(fired[met]),
                "last_triggered_ms": pa.array(seen.batch[latest] * BATCH_INTERVAL_MS, mask=latest < 0),
            }

    schema = "symbol string, alert_id bigint, batch_id bigint, place tinyint, active boolean, fired boolean, last_triggered_ms bigint"
    kind = F.when(F.col("place") == PORTFOLIO, "portfolio").otherwise("symbol")
    return over_rules(registry, observed, run, schema, each_batch=True).select(
        "symbol", "alert_id", "batch_id", kind.alias("kind"), "active", "fired", "last_triggered_ms"
    )


def evaluation_counts(registry: DataFrame, observed: DataFrame) -> DataFrame:
    """How often each rule is evaluated, matches and fires, and the batches of its first and last firing."""

    def run(rules: pa.Table, seen: Seen) -> Iterator[dict[str, pa.Array]]:
        ids = _numbers(rules, "alert_id")
        for rows, met, hit, fired in _hits(rules, seen):
            never = ~fired.any(axis=1)
            yield {
                "alert_id": pa.array(ids[rows]), "evaluations": pa.array(met.sum(axis=1)), "hits": pa.array(hit.sum(axis=1)),
                "firings": pa.array(fired.sum(axis=1)), "first_fired": pa.array(seen.batch[fired.argmax(axis=1)], mask=never),
                "last_fired": pa.array(seen.batch[len(seen.batch) - 1 - fired[:, ::-1].argmax(axis=1)], mask=never),
            }

    schema = "symbol string, alert_id bigint, evaluations bigint, hits bigint, firings bigint, first_fired bigint, last_fired bigint"
    return over_rules(registry, observed, run, schema)
