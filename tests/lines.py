"""Small line tables built by the tests: batch ``b`` arrives 2*b seconds after the epoch."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
LINE_SCHEMA = pa.schema(
    [("file", pa.string()), ("line_no", pa.int32()), ("arrived_at", pa.timestamp("us", tz="UTC")), ("line", pa.string())]
)


def arrival(batch: int) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=2 * batch, milliseconds=500)


def line_rows(batches: dict[int, list[str]], prefix: str) -> list[tuple]:
    """One file per batch; rows ``(file, line_no, arrived_at, line)``."""
    rows = []
    for b, lines in sorted(batches.items()):
        for i, line in enumerate(lines, start=1):
            rows.append((f"{prefix}-{b}.txt", i, arrival(b), line))
    return rows


def write_table(root: str, name: str, rows: list[tuple]) -> None:
    cols = list(zip(*rows)) if rows else [[], [], [], []]
    table = pa.table({f.name: pa.array(list(c), f.type) for f, c in zip(LINE_SCHEMA, cols)}, schema=LINE_SCHEMA)
    pq.write_table(table, os.path.join(root, f"{name}.parquet"))


# Hand-worked scenario (made-up ticks, rules and portfolio for the test).
SCENARIO_TICKS = {
    0: ["0,AAA,90,100", "1,AAA,150,100", "2,BBB,50,400"],
    1: ["3,AAA,110,100", "4,BBB,50,600"],
    2: ["5,AAA,100,100"],
    3: ["6,AAA,120,100", "7,BBB,40,700"],
    4: ["8,AAA,250,100"],
}
SCENARIO_RULES = {
    0: [
        "0,a@example.com,AAA,3000,>,P,100",
        "1,b@example.com,AAA,0,<,P,200",
        "2,c@example.com,BBB,0,>,V,500",
        "3,d@example.com,_PF,0,>,P,2000",
        "4,e@example.com,AAA,0,>=,P,1",
    ],
    2: ["5,f@example.com,BBB,0,<,P,60"],
}
SCENARIO_PORTFOLIOS = {0: ["_PF,AAA:10,BBB:20"]}
# (batch, alert_id) of every firing without and with the cooldown.
SCENARIO_FIRED = {(0, 1), (1, 0), (1, 2), (1, 3), (3, 0), (3, 5), (4, 3)}
SCENARIO_FIRED_COOLDOWN = SCENARIO_FIRED - {(3, 0)}


def write_scenario(root: str) -> None:
    write_table(root, "tick_lines", line_rows(SCENARIO_TICKS, "ticks"))
    write_table(root, "rule_lines", line_rows(SCENARIO_RULES, "rules"))
    write_table(root, "portfolio_lines", line_rows(SCENARIO_PORTFOLIOS, "portfolios"))
