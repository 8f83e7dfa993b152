"""The hand-worked alerting scenario, replayed as batch and as a stream."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq

from tests.lines import SCENARIO_FIRED, SCENARIO_FIRED_COOLDOWN, write_scenario
from tickwise.plans import alerting


def _fired(df):
    return {(r["batch_id"], r["alert_id"]) for r in df.collect()}


def test_replay_fires_on_rising_edges(spark, scratch_dir):
    write_scenario(scratch_dir)
    assert _fired(alerting.replay_alerts(spark, scratch_dir)) == SCENARIO_FIRED


def test_cooldown_skips_rule_zero_in_batch_two(spark, scratch_dir):
    write_scenario(scratch_dir)
    assert _fired(alerting.replay_alerts_cooldown(spark, scratch_dir)) == SCENARIO_FIRED_COOLDOWN


def test_portfolio_values(spark, scratch_dir):
    write_scenario(scratch_dir)
    values = {r["batch_id"]: r["value"] for r in alerting.portfolio_values(spark, scratch_dir).collect()}
    assert values == {0: 1900.0, 1: 2100.0, 2: 2000.0, 3: 2000.0, 4: 3300.0}


def test_sample_is_earliest_tick(spark, scratch_dir):
    write_scenario(scratch_dir)
    quotes = {(r["symbol"], r["batch_id"]): r["price"] for r in alerting.batch_quotes(spark, scratch_dir).collect()}
    assert quotes[("AAA", 0)] == 90.0
    last = {(r["symbol"], r["batch_id"]): r["price"] for r in alerting.batch_quotes_last(spark, scratch_dir).collect()}
    assert last[("AAA", 0)] == 150.0


def test_notification_body(spark, scratch_dir):
    write_scenario(scratch_dir)
    bodies = {r["body"] for r in alerting.alert_notifications(spark, scratch_dir).collect()}
    assert bodies == {"AAA<200.0", "AAA>100.0", "BBB>500.0", "_PF>2000.0", "BBB<60.0"}


def _stage(table_root, folder, name, batches=range(0, 5)):
    # One file per batch (empty ones included), modification times in batch order.
    table = pq.read_table(os.path.join(table_root, f"{name}.parquet"))
    os.makedirs(folder, exist_ok=True)
    for batch in batches:
        part = table.filter(pc.match_substring(table.column("file"), f"-{batch}.txt"))
        path = os.path.join(folder, f"{name}-{batch}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_000_000 + batch, 1_000_000 + batch))
