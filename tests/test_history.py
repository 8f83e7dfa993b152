"""Daily history jobs on hand-worked rows (all made up for the tests)."""

import datetime as dt
import os

import pytest

from tests.conftest import tables
from tests.test_moved_rows import moved_rows
from tickwise.operators import history
from tickwise.plans import history as jobs

BAR = "symbol string, date date, open double, high double, low double, close double, volume bigint, adj_close double"
D1, D2, D3 = dt.date(2023, 12, 29), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
UTC = dt.timezone.utc


def test_history_keeps_one_whole_version(spark):
    low, high, blank = (1.0, 9.0, 1.0, 1.0, 5, 1.0), (2.0, 3.0, None, 2.0, None, 2.0), (None,) * 6
    rows = [("A", D1, *low), ("A", D1, *low), ("A", D1, *high), ("A", D1, *blank), ("A", D2, *blank),
            ("a", D1, *low), ("", D1, *low), (None, D1, *low), ("A", None, *low)]
    got = {tuple(r) for r in history.merge_bars(spark.createDataFrame(rows, BAR)).collect()}
    assert got == {("A", D1, *high, 3), ("A", D2, *blank, 1), ("a", D1, *low, 1)}


def test_bars_from_ticks(spark):
    night = dt.datetime(2024, 1, 2, 23, 59, 59, 999999, tzinfo=UTC)
    rows = [
        (7, "A", 5.0, 10, night), (3, "A", 6.0, 10, night), (3, "A", 4.0, 1, night), (9, "A", 4.5, 2, night),
        (9, "A", 4.5, 2, night + dt.timedelta(hours=2)),  # sent again the next day
        (-1, "A", 99.0, 1, night), (1, "", 1.0, 1, night), (1, "A", 0.0, 1, night),
        (1, "B", 1.0, 2**63 - 1, night + dt.timedelta(microseconds=1)), (2, "B", 1.0, 1, night + dt.timedelta(hours=1)),
    ]
    ticks = spark.createDataFrame(rows, "seq bigint, symbol string, price double, volume bigint, arrived_at timestamp")
    got = {tuple(r) for r in history.bars_from_ticks(ticks).select(*history.BAR_COLUMNS).collect()}
    assert got == {("A", D2, 4.0, 6.0, 4.0, 4.5, 23, 4.5), ("B", D3, 1.0, 1.0, 1.0, 1.0, None, 1.0)}


def test_gaps_are_cut_into_requests(spark):
    names = [f"S{c}" for c in "ABCDEFGHIJ"]
    fetches = [(D1, D2, ["SA", "SB", "SB"], "bad"), (D1, D2, ["SB"], "good"), (D3, D3, ["SA"], "good")]
    payloads = spark.createDataFrame(fetches, "start_date date, end_date date, symbols array<string>, status string")
    bars = spark.createDataFrame([("SA", D2), ("SC", D3), ("SC", None)], "symbol string, date date")
    symbols = spark.createDataFrame([(n,) for n in names + ["SA"]], "symbol string")
    got = {(r["start_date"], r["symbol"]): tuple(r)[3:] for r in history.coverage_gaps(symbols, payloads, bars).collect()}
    first = [n for n in names if n != "SA"]
    second = [n for n in names if n != "SC"]
    want = {(D1, n): (i // 8, 2 if n == "SB" else 0, 1 if n == "SB" else 0) for i, n in enumerate(first)}
    want |= {(D3, n): (i // 8, 1 if n == "SA" else 0, 0) for i, n in enumerate(second)}
    assert got == want


def test_backtest_counts_rises_of_symbols_and_portfolios(spark):
    bar = lambda s, d, close, volume: (s, d, None, None, None, close, volume, None)
    prices = spark.createDataFrame(
        [bar("A", D1, 10.0, 5), bar("A", D2, 12.0, None), bar("A", D3, 11.5, 5), bar("B", D2, 100.25, 1), bar("B", D3, None, 9)],
        BAR,
    )
    legs = spark.createDataFrame([("_P", "A", 10), ("_P", "B", -1), ("_P", "C", 7)], "portfolio string, symbol string, quantity bigint")
    rules = [("A", 1, ">", "P", 11.0), ("A", 2, ">", "V", 1.0), ("_P", 3, ">", "P", 50.0), ("_P", 4, "<", "P", 15.0), ("C", 5, ">", "P", 0.0)]
    registry = spark.createDataFrame(
        [(s, i, 77, "x@example.com", 10**9, op, f, t) for s, i, op, f, t in rules],
        "symbol string, alert_id bigint, registered_batch bigint, email string, delay_ms bigint, op string, field string, threshold double",
    )
    # _P is worth 100, then 120 - 100.25, then 115 - 100.25.
    got = {r["alert_id"]: tuple(r)[2:] for r in history.backtest_rules(registry, prices, legs).collect()}
    assert got == {
        1: (3, 2, 1, D2, D2), 2: (3, 2, 2, D1, D3), 3: (3, 1, 1, D1, D1), 4: (3, 1, 1, D3, D3), 5: (0, 0, 0, None, None),
    }


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_jobs_keep_their_keys(spark, scratch_dir, scale):
    root = tables(scale)
    keys = {"price_history": ["symbol", "date"], "rule_backtest": ["symbol", "alert_id"]}
    for name, key in keys.items():
        rows = getattr(jobs, name)(spark, root)
        assert rows.count() == rows.select(*key).distinct().count() > 0
    gaps = jobs.backfill_gaps(spark, root, os.path.join(scratch_dir, "gaps"))
    assert gaps.filter("failed > attempts").count() == 0
    assert gaps.groupBy("start_date", "end_date", "chunk_id").count().filter("count > 8").count() == 0
    rolled = jobs.end_of_day_rollover(spark, root, os.path.join(scratch_dir, "day"))
    seeds = spark.read.text(os.path.join(scratch_dir, "day", "seed_ticks.txt"))
    assert rolled.filter("seed_price IS NOT NULL").count() == seeds.count() > 0


def test_backtest_moves_no_row_for_each_pair(spark):
    # Made-up closes: 40 portfolios hold the same symbol, and each has a rule.
    days = [D1 + dt.timedelta(days=i) for i in range(200)]
    prices = spark.createDataFrame([("A", d, None, None, None, 1.0 + i % 3, 1, None) for i, d in enumerate(days)], BAR)
    legs = spark.createDataFrame([(f"_P{i}", "A", i) for i in range(40)], "portfolio string, symbol string, quantity bigint")
    registry = spark.createDataFrame(
        [(f"_P{i}", i, 0, "x@example.com", 0, ">", "P", 2.5 * i) for i in range(40)],
        "symbol string, alert_id bigint, registered_batch bigint, email string, delay_ms bigint, op string, field string, threshold double",
    )
    found = history.backtest_rules(registry, prices, legs)
    assert {(r["evaluations"], r["hits"], r["firings"]) for r in found.filter("alert_id > 0").collect()} == {(200, 66, 66)}
    found.collect()
    assert moved_rows(found._jdf.queryExecution().executedPlan()) < 2000
