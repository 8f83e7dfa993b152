"""Intraday ticks upsampled from daily bars.

Each usable latest bar becomes ``n_ticks`` intraday ticks by a seeded random
walk: starting from the bar's high (or mid price),
``delta = sqrt(p / 10) * z1``; the next price is ``p + delta``, reflected to
``|delta|`` when that would fall to 0.00001 or below. Volumes are
``ceil(max(avg + avg / 4 * z2, 1))``.

The normals are derived from a counter-based generator keyed by
``(seed, symbol)`` and indexed by step, so they depend on nothing but
``(seed, symbol, step)``: reruns and any partitioning give identical rows.
Ticks are numbered ``seq = step * N + position``, where ``position`` is a keyed
pseudo-random permutation of the N symbols for each step, computed per symbol
without a global sort.

The walk is a sequential recurrence, so each symbol's walk runs in one Python
task; it is produced in bounded chunks and the symbols run in parallel.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.operators.indexing import with_index

DEFAULT_SEED = 91234
CHUNK_STEPS = 1 << 20
MIN_PRICE = 0.00001

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX2 = np.uint64(0x94D049BB133111EB)
_TWO_POW_MINUS_53 = 1.0 / float(1 << 53)

EXPANSION_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("step", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)


def _mix64(z: np.ndarray) -> np.ndarray:
    """The splitmix64 output function (wrapping uint64 arithmetic)."""
    z = (z ^ (z >> np.uint64(30))) * _MIX1
    z = (z ^ (z >> np.uint64(27))) * _MIX2
    return z ^ (z >> np.uint64(31))


def _stream(key: int, counters: np.ndarray) -> np.ndarray:
    """Outputs number ``counters`` of the splitmix64 stream seeded with ``key``."""
    with np.errstate(over="ignore"):
        return _mix64(np.uint64(key) + (counters.astype(np.uint64) + np.uint64(1)) * _GOLDEN)


def _key(*parts: object) -> int:
    digest = hashlib.blake2b("\x1f".join(str(p) for p in parts).encode("utf-8"), digest_size=8).digest()
    return int.from_bytes(digest, "little")


def normals(seed: int, symbol: str, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent standard normals per step (Box-Muller on two uniforms)."""
    key = _key("walk", seed, symbol)
    h1 = _stream(key, steps * 2)
    h2 = _stream(key, steps * 2 + 1)
    u1 = ((h1 >> np.uint64(11)).astype(np.float64) + 1.0) * _TWO_POW_MINUS_53  # (0, 1]
    u2 = (h2 >> np.uint64(11)).astype(np.float64) * _TWO_POW_MINUS_53  # [0, 1)
    r = np.sqrt(-2.0 * np.log(u1))
    return r * np.cos(2.0 * math.pi * u2), r * np.sin(2.0 * math.pi * u2)


def walk(start: float, z1: np.ndarray) -> np.ndarray:
    """The price recurrence over one chunk of steps, from the previous price ``start``."""
    sqrt, price = math.sqrt, float(start)
    prices = [
        price := moved if (moved := price + (delta := sqrt(price) * z)) > MIN_PRICE else abs(delta)
        for z in (z1 / sqrt(10.0)).tolist()
    ]
    return np.array(prices)


def volumes(avg_volume: int, z2: np.ndarray) -> np.ndarray:
    return np.ceil(np.maximum(avg_volume + avg_volume / 4.0 * z2, 1.0)).astype(np.int64)


def permuted_positions(seed: int, n: int, index: int, steps: np.ndarray) -> np.ndarray:
    """Position of symbol ``index`` among ``n`` symbols at each step.

    Every step draws a factor without a common divisor with ``n`` and a shift; ``index * factor +
    shift`` modulo ``n`` then takes each position ``0 .. n-1`` exactly once over the symbols.
    """
    if n <= 1:
        return np.zeros(len(steps), dtype=np.int64)
    factors = np.flatnonzero(np.gcd(np.arange(n), n) == 1)
    drawn = _stream(_key("order-step", seed), steps)
    factor = factors[((drawn >> np.uint64(32)) % np.uint64(len(factors))).astype(np.int64)]
    shift = ((drawn & np.uint64(0xFFFFFFFF)) % np.uint64(n)).astype(np.int64)
    return (index * factor + shift) % n


def _expand_partition(seed: int, start: str, numbered: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pandas().itertuples(index=False):
                n_ticks, n_symbols = int(row.n_ticks), int(row.n_symbols)
                price = float(row.high) if start == "high" else (float(row.high) + float(row.low)) / 2.0
                price = max(price, MIN_PRICE)  # zero and negative bars give ticks too
                for lo in range(0, n_ticks, CHUNK_STEPS):
                    steps = np.arange(lo, min(n_ticks, lo + CHUNK_STEPS), dtype=np.int64)
                    z1, z2 = normals(seed, row.symbol, steps)
                    prices = walk(price, z1)
                    price = float(prices[-1])
                    symbol = pa.repeat(row.symbol, len(steps))
                    ticks = {"step": steps, "symbol": symbol, "price": prices, "volume": volumes(int(row.avg_volume), z2)}
                    if numbered:
                        order = permuted_positions(seed, n_symbols, int(row.symbol_index), steps)
                        ticks = {"seq": steps * n_symbols + order, **ticks}
                    yield pa.RecordBatch.from_pydict(ticks)

    return run


def expand_bars(
    budgeted: DataFrame, seed: int = DEFAULT_SEED, start: str = "high", numbered: bool = True
) -> DataFrame:
    """Upsample each usable bar (symbol, high, low, n_ticks, avg_volume) into numbered intraday ticks.

    Output: ``seq, step, symbol, price, volume``, without ``seq`` unless ``numbered``. Bars with a null high, low
    or volume give no ticks.
    """
    if start not in ("high", "mid"):
        raise ValueError(f"start must be 'high' or 'mid', not {start!r}")
    usable = budgeted.filter(
        F.col("high").isNotNull() & F.col("low").isNotNull() & F.col("avg_volume").isNotNull()
    ).select("symbol", "high", "low", "n_ticks", "avg_volume")
    n_symbols = usable.select(F.count(F.lit(1))).scalar()
    indexed = with_index(usable, ["symbol"], "symbol_index").withColumn("n_symbols", n_symbols)
    schema = EXPANSION_SCHEMA if numbered else "step bigint, symbol string, price double, volume bigint"
    # One symbol per task where possible: the walk is the unit of sequential work.
    spread = indexed.repartitionByRange(max(1, indexed.sparkSession.sparkContext.defaultParallelism * 4), "symbol_index")
    return spread.mapInArrow(_expand_partition(seed, start, numbered), schema=schema)
