"""DuckDB reference SQL for the jobs, kept beside them in ``sql/``.

Each ``sql/<query>.sql`` file holds the final statement of one query. The
shared definitions it builds on live in ``sql/_<group>_common.sql`` and are
prefixed as a ``WITH`` list. A query file may begin with further common table
expressions of its own (a list ending before its final ``SELECT``); those are
appended to the shared list.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")

# Which shared definitions each group of queries uses.
GROUPS = {
    "alerting": [
        "tick_parse", "rule_parse", "portfolio_legs", "portfolio_pack", "input_rejects",
        "batch_quotes", "batch_quotes_last", "batch_tick_preview", "rule_registry",
        "leg_registration_prices", "unpriced_legs", "registration_quotes", "leg_prices_by_batch",
        "portfolio_values", "portfolio_values_drop_unpriced", "instrument_observations",
        "rule_evaluations", "alert_states", "replay_alerts", "replay_alerts_cooldown",
        "alert_notifications", "rule_id_assignment", "tick_file_audit",
    ],
    "bars": ["bar_line_parse", "latest_bars", "seed_ticks", "seed_tick_file", "tick_budget"],
    "ingest": ["listing_symbols", "symbol_directory", "alpha_symbols", "symbol_chunks", "backfill_requests"],
}


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
        return fh.read().strip()


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def build_query_from_text(group: str, text: str) -> str:
    """A final statement (optionally preceded by its own common table expressions)
    on top of the shared definitions of ``group``."""
    common = _strip_comments(_read(f"_{group}_common.sql"))
    body = _strip_comments(text.strip())
    if re.match(r"^\s*SELECT\b", body, re.IGNORECASE):
        return f"WITH RECURSIVE {common}\n{body}"
    return f"WITH RECURSIVE {common},\n{body}"


def build_query(group: str, name: str) -> str:
    return build_query_from_text(group, _read(f"{name}.sql"))


def reference_queries() -> dict[str, str]:
    return {name: build_query(group, name) for group, names in GROUPS.items() for name in names}


# A stream's final result equals that of its batch twin.
STREAM_TWINS = {
    "alert_stream": "replay_alerts",
    "alert_stream_cooldown": "replay_alerts_cooldown",
    "notification_outbox": "alert_notifications",
    "live_tick_preview": "batch_tick_preview",
    "live_rule_registry": "rule_registry",
}
LIVE_STATE = ["live_quotes", "live_leg_book", "live_portfolio_values", "live_alert_states"]


def stream_reference_queries() -> dict[str, str]:
    twins = {name: build_query("alerting", twin) for name, twin in STREAM_TWINS.items()}
    return {**twins, **{name: build_query("alerting", name) for name in LIVE_STATE}}
