"""Catching up the stored history: against a plain version over the same tables, and with a fetcher that fails."""

import datetime as dt
import os
from collections import defaultdict

from tests.conftest import tables
from tickwise.operators.history import last_stored_days
from tickwise.plans import bars, history

NUMBERS = ["open", "high", "low", "close", "volume", "adj_close"]


def test_old_ranges_are_opened_only_for_symbols_not_found_in_newer_ones(spark, scratch_dir):
    ranges = {"2023-01-01": "2023-06-30", "2023-07-01": "2023-12-31", "2024-01-01": "2024-06-30"}
    days = {"2024-01-01": ["AAA,2024-06-28", "BBB,2024-06-30"], "2023-07-01": ["CCC,2023-12-29", "AAA,2023-12-29"], "2023-01-01": ["AAA,2023-01-02"]}
    rows = [(line, start, ranges[start]) for start, lines in days.items() for line in lines]
    folder = os.path.join(scratch_dir, "bars")
    spark.createDataFrame(rows, "value string, start_date string, end_date string").write.partitionBy("start_date", "end_date").text(folder)
    stored, symbols = history.stored_bars(spark, folder), spark.createDataFrame([("AAA",), ("BBB",), ("CCC",)], "symbol string")
    opened = defaultdict(int)
    filtered = type(stored).filter

    def counted(df, condition):
        if "start_date" in str(condition) and df is stored:
            opened[str(condition)] += 1
        return filtered(df, condition)

    type(stored).filter = counted
    try:
        found = {r.symbol: str(r.last_date) for r in last_stored_days(symbols, stored).collect()}
    finally:
        type(stored).filter = filtered
    assert found == {"AAA": "2024-06-28", "BBB": "2024-06-30", "CCC": "2023-12-29"}
    assert len(opened) == 2
