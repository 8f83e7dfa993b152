"""Jobs don't move a row for each pair of leg and quote, or of rule and observation, and set none of them aside."""

import os

import pytest

from tests.lines import line_rows, write_table
from tickwise.plans import alerting

BATCHES, PORTFOLIOS, RULES = 200, 40, 40


def moved_rows(plan) -> int:
    """Rows that the shuffles of an executed plan wrote."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        return moved_rows(plan.executedPlan())
    if name.endswith("QueryStage"):
        return moved_rows(plan.plan())
    metrics, children = plan.metrics(), plan.children()
    own = metrics.apply("shuffleRecordsWritten").value() if metrics.contains("shuffleRecordsWritten") else 0
    return own + sum(moved_rows(children.apply(i)) for i in range(children.size()))


def _set_aside(spark) -> int:
    return sum(name.startswith("part-") for _, _, names in os.walk(spark.sparkContext.getCheckpointDir().removeprefix("file:")) for name in names)


@pytest.mark.parametrize("job", ["replay_alerts", "replay_alerts_cooldown", "alert_notifications", "rule_evaluations", "alert_states", "portfolio_values", "instrument_observations", "portfolio_values_drop_unpriced"])
def test_no_row_for_each_pair_ismoved_rows(spark, scratch_dir, job):
    # Made-up lines: every portfolio holds both symbols, and every rule watches one of them or the first portfolio.
    ticks = {b: [f"{2 * b},AAA,{100 + b % 7},{b}", f"{2 * b + 1},BBB,{50 + b % 5},{b}"] for b in range(BATCHES)}
    watched = ["AAA", "BBB", "_P0"]
    rules = {0: [f"{i},a@example.com,{watched[i % 3]},0,>,P,{50 + i}" for i in range(RULES)]}
    write_table(scratch_dir, "tick_lines", line_rows(ticks, "t"))
    write_table(scratch_dir, "rule_lines", line_rows(rules, "r"))
    write_table(scratch_dir, "portfolio_lines", line_rows({0: [f"_P{i},AAA:1,BBB:{i}" for i in range(PORTFOLIOS)]}, "p"))
    before = _set_aside(spark)
    found = getattr(alerting, job)(spark, scratch_dir)
    assert len(found.collect()) > 50
    assert _set_aside(spark) == before
    assert moved_rows(found._jdf.queryExecution().executedPlan()) < 3 * 2 * BATCHES + 10 * (PORTFOLIOS + RULES)


def test_prices_of_legs_are_not_moved(spark, scratch_dir):
    # Made-up lines: every portfolio holds both symbols.
    ticks = {b: [f"{2 * b},AAA,{100 + b % 7},{b}", f"{2 * b + 1},BBB,{50 + b % 5},{b}"] for b in range(BATCHES)}
    write_table(scratch_dir, "tick_lines", line_rows(ticks, "t"))
    write_table(scratch_dir, "rule_lines", [])
    write_table(scratch_dir, "portfolio_lines", line_rows({0: [f"_P{i},AAA:1,BBB:{i}" for i in range(PORTFOLIOS)]}, "p"))
    found = alerting.leg_prices_by_batch(spark, scratch_dir)
    pairs = 2 * BATCHES * PORTFOLIOS
    assert len(found.collect()) == pairs
    assert moved_rows(found._jdf.queryExecution().executedPlan()) < pairs / 3
