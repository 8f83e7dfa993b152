"""Observations as time series, and portfolios valued from the series of what they hold.

What happened to a symbol or portfolio travels as arrays, up to ``CHUNK`` batches in a row, rather than as a row
for each batch. Portfolios are dealt to shares: a share gets its legs and the prices of the symbols in them
once, however many of its portfolios hold a symbol. So a portfolio is valued where its legs are, and what each
leg is worth in each batch never leaves the task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.money import MICROS_PER_UNIT, price_micros, python_leg_worth

CHUNK = 256
LEGS_PER_SHARE = 40_000
LEAST_SHARES = 32

_EXACT = 2**53  # whole numbers up to here are exact as floating point


def packed(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``batch_id`` and ``columns`` of each symbol as arrays in batch order, one row for each ``CHUNK`` batches."""
    of = F.struct("batch_id", *columns)
    chunks = (
        rows.filter("batch_id IS NOT NULL")
        .groupBy("symbol", F.floor(F.col("batch_id") / CHUNK).alias("chunk"))
        .agg(F.sort_array(F.collect_list(of)).alias("s"))
    )
    return chunks.select("symbol", F.col("s.batch_id").alias("batches"), *[F.col(f"s.{c}").alias(c) for c in columns])


def array_of(column: pa.Array, row: int) -> np.ndarray:
    """One row of an array column, without a copy where it has no nulls."""
    return column[row].values.to_numpy(zero_copy_only=False)


class _Prices:
    """Quotes of one symbol: batches and prices in millionths."""

    def __init__(self, parts: list[tuple[np.ndarray, np.ndarray, list | None]]) -> None:
        parts.sort(key=lambda part: part[0][0])
        self.batches = np.concatenate([part[0] for part in parts])
        if any(part[2] is not None for part in parts):  # some price is beyond 64 bits
            whole = [wide or micros.tolist() for _, micros, wide in parts]
            self.micros = np.array([int(m or 0) for part in whole for m in part], dtype=object)
        else:
            self.micros = np.concatenate([part[1] for part in parts])
        self.most = int(max(abs(int(self.micros.max())), abs(int(self.micros.min()))))


def _value(legs: list[tuple[_Prices, int, int | None]], every_quote: bool) -> tuple[np.ndarray, np.ndarray]:
    """Batches in which a portfolio's value is new, and the value from then on."""
    small = all(prices.micros.dtype != object for prices, _, _ in legs) and sum(abs(quantity) * prices.most for prices, quantity, _ in legs) < _EXACT
    at, changes = [], []
    for prices, quantity, since in legs:
        first = 0 if since is None else max(int(np.searchsorted(prices.batches, since, "right")) - 1, 0)
        batches, micros = prices.batches[first:], prices.micros[first:]
        if small:
            worth = micros.astype(np.int64) * quantity
        else:
            worth = np.array([python_leg_worth(quantity, int(m)) for m in micros], dtype=object)
        if since is not None and batches[0] < since:
            batches = np.concatenate([[since], batches[1:]])
        at.append(batches)
        changes.append(np.concatenate([worth[:1], worth[1:] - worth[:-1]]))
    batches, changes = np.concatenate(at), np.concatenate(changes)
    order = np.argsort(batches, kind="stable")
    batches, totals = batches[order], np.cumsum(changes[order])
    last = np.append(batches[1:] != batches[:-1], True)  # of the changes in a batch
    batches, totals = batches[last], totals[last]
    if not every_quote:
        new = np.append(True, totals[1:] != totals[:-1])
        batches, totals = batches[new], totals[new]
    return batches, (totals / MICROS_PER_UNIT).astype(np.float64)


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    starts = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(np.concatenate(arrays), kind))


def _valued(rows: list[tuple[str, np.ndarray, np.ndarray, int]]) -> pa.RecordBatch:
    names, batches, values, ends = zip(*rows)
    columns = [pa.array(names, pa.string()), _lists(batches, pa.int64()), _lists(values, pa.float64()), pa.array(ends, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["portfolio", "batches", "price", "ends"])


def portfolio_series(legs: DataFrame, quotes: DataFrame, last_batch: Column, every_quote: bool = False) -> DataFrame:
    """``(portfolio, batches, price, ends)``: the batches in which each portfolio's value changes, and its values.

    ``legs`` has one row per portfolio and symbol, with ``quantity`` and ``registered_batch``. A leg counts
    from there on or, if its symbol has no quote yet, from the first one on. The last value of a row holds
    up to ``ends``, which is ``last_batch`` for the latest. With ``every_quote`` all quotes of its symbols are
    listed, changed value or not, and ``ends`` is null. Sums are exact, in whole millionths.
    """
    shares = legs.select(F.greatest(F.lit(LEAST_SHARES), F.ceil(F.count(F.lit(1)) / LEGS_PER_SHARE))).scalar()
    dealt = legs.withColumn("share", F.pmod(F.xxhash64("portfolio"), shares).cast("int"))
    used = dealt.select("symbol", "share").distinct()
    held = quotes.join(legs.select("symbol").distinct(), "symbol", "left_semi")
    micros = price_micros(F.col("price"))
    prices = packed(held.select("symbol", "batch_id", micros.alias("micros")), ["micros"])
    fits = F.transform("micros", lambda m: F.coalesce(m, F.lit(0)).try_cast("bigint"))
    wide = F.when(F.exists(fits, lambda m: m.isNull()), F.transform("micros", lambda m: m.cast("string")))
    prices = prices.select("symbol", "batches", F.transform(fits, lambda m: F.coalesce(m, F.lit(0))).alias("micros"), wide.alias("wide"))
    none = {"batches": "array<bigint>", "micros": "array<bigint>", "wide": "array<string>"}
    rows = dealt.select(
        "share", "symbol", "portfolio", F.coalesce("quantity", F.lit(0)).alias("quantity"), "registered_batch", last_batch.alias("last_batch"),
        *[F.lit(None).cast(kind).alias(name) for name, kind in none.items()],
    ).unionByName(prices.join(used, "symbol"), allowMissingColumns=True)

    def value(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held_by, last = defaultdict(list), defaultdict(list), None
        for batch in batches:
            symbols, portfolios, quantities, since, ends = (
                batch.column(c).to_pylist() for c in ("symbol", "portfolio", "quantity", "registered_batch", "last_batch")
            )
            series, micros, wide = (batch.column(c) for c in ("batches", "micros", "wide"))
            for row, priced in enumerate(series.is_valid().to_pylist()):
                if priced:
                    parts[symbols[row]].append((array_of(series, row), array_of(micros, row), wide[row].as_py()))
                else:
                    last = ends[row]
                    held_by[portfolios[row]].append((symbols[row], quantities[row], since[row]))
        prices = {symbol: _Prices(own) for symbol, own in parts.items()}
        parts.clear()
        # A value holds until the next one, or with ``every_quote`` only where it is listed.
        ends_of = lambda at, i: None if every_quote else int(at[i + CHUNK]) - 1 if i + CHUNK < len(at) else last
        out = []
        for portfolio, own in held_by.items():
            own = [(prices[symbol], quantity, since) for symbol, quantity, since in own if symbol in prices]
            at, values = _value(own, every_quote) if own else ([], [])
            for i in range(0, len(at), CHUNK):
                out.append((portfolio, at[i : i + CHUNK], values[i : i + CHUNK], ends_of(at, i)))
            if len(out) >= 1000:
                yield _valued(out)
                out = []
        if out:
            yield _valued(out)

    return rows.groupBy("share").applyInArrow(value, "portfolio string, batches array<bigint>, price array<double>, ends bigint")


def value_spans(series: DataFrame) -> DataFrame:
    """:func:`portfolio_series` as one row ``(portfolio, batch_id, valid_to, value)`` for each value."""
    following = F.concat(F.slice("batches", F.lit(2), F.size("batches")), F.array(F.col("ends") + 1))
    spans = F.arrays_zip(F.col("batches").alias("batch_id"), following.alias("following"), F.col("price").alias("value"))
    return series.select("portfolio", F.inline(spans)).select("portfolio", "batch_id", (F.col("following") - 1).alias("valid_to"), "value")
