"""Threshold search against evaluating every rule at every observation, on random made-up lines."""

import random

from tests.lines import line_rows, write_table
from tickwise.plans import alerting


def test_fires_what_evaluating_every_pair_fires(spark, scratch_dir):
    chance = random.Random(8)
    names, ids = ["AAA", "BBB", "CCC", "_P", "_Q"], iter(range(10_000))  # CCC is a symbol and a portfolio
    tick = lambda: f"{next(ids)},{chance.choice(names[:3])},{chance.randrange(1, 6)},{chance.randrange(1, 4)}"
    rule = lambda: (
        f"{chance.randrange(120)},a@example.com,{chance.choice(names)},{chance.choice([0, 3000, 9000])},{chance.choice('<<>>=')},"
        f"{chance.choice('PPPVx')},{chance.choice([0, 1, 2, 3, 4, 5, 10, 20, 30])}"
    )
    some = lambda line, most: {b: [line() for _ in range(chance.randrange(most))] for b in range(40)}
    write_table(scratch_dir, "tick_lines", line_rows(some(tick, 4), "t"))
    write_table(scratch_dir, "rule_lines", line_rows(some(rule, 8), "r"))
    write_table(scratch_dir, "portfolio_lines", line_rows({2: ["_P,AAA:3,BBB:2"], 9: ["_Q,AAA:-1,CCC:4", "CCC,BBB:5"]}, "p"))
    states = alerting.alert_states(spark, scratch_dir).filter("fired")
    want = sorted((r.symbol, r.alert_id, r.batch_id) for r in states.collect())
    found = alerting.replay_alerts(spark, scratch_dir)
    assert len(want) > 60
    assert sorted((r.symbol, r.alert_id, r.batch_id) for r in found.collect()) == want
