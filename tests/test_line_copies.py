"""Lines that were captured twice count once, and the feed is neither sorted nor moved more often than needed for that."""

import pytest

from tests.lines import line_rows, write_table
from tests.test_moved_rows import moved_rows
from tickwise.plans import alerting

FILES, LINES = 20, 50


def _write_lines(root: str) -> None:
    """Made-up ticks, and one line that is no tick; the whole feed is captured twice."""
    rows = line_rows({b: [f"{LINES * b + i},S{i},10{b},5" for i in range(LINES)] for b in range(FILES)} | {FILES: ["no tick"]}, "t")
    write_table(root, "tick_lines", rows + rows)
    write_table(root, "rule_lines", [])
    write_table(root, "portfolio_lines", [])


@pytest.mark.parametrize("job, size", [("tick_parse", FILES * LINES), ("input_rejects", 1)])
def test_lines_are_not_sorted_where_they_are_read(spark, scratch_dir, job, size):
    _write_lines(scratch_dir)
    found = getattr(alerting, job)(spark, scratch_dir)
    assert found.count() == found.select("file", "line_no").distinct().count() == size
    plan = found._jdf.queryExecution().executedPlan().toString()
    read = [part.split("FileScan")[0] for part in plan.split("Exchange")[1:]]
    assert read and not any("Sort" in part for part in read)


def test_audit_finds_equal_ticks_in_one_move(spark, scratch_dir):
    _write_lines(scratch_dir)
    found = alerting.tick_file_audit(spark, scratch_dir)
    assert {(row.lines, row.rejected, row.repeated, row.late) for row in found.collect()} == {(LINES, 0, 0, 0), (1, 1, 0, 0)}
    assert moved_rows(found._jdf.queryExecution().executedPlan()) < 6.5 * FILES * LINES
