"""Tests for passing and failing cases of each data quality check type, and for check selection."""

import pytest

from carehouse.quality import checks
from carehouse.quality.suite import WAREHOUSE_CHECKS, select_checks
from tests.support import assert_same_rows, make_df

# Maps each check to its expected counts: (rows or values checked, failures).
CASES = {
    checks.not_null("child", "key"): (6, 2),
    checks.Unique("child", "key"): (2, 1),
    checks.Relationship("child", "key", "parent", "id"): (4, 3),
    checks.accepted_values("child", "name", ["it's", "a\\b"]): (3, 1),
    checks.in_range("child", "key", low=2, high=2): (4, 3),
    checks.RowRule("parent", None, "positive", "id > 0"): (2, 0),
    checks.NotEmpty("parent"): (3, 0),
    checks.NotEmpty("nothing"): (0, 1),
    checks.Unique("nothing", "id"): (0, 0),
}


@pytest.fixture
def tables(spark):
    child_rows = [
        (1, "it's"),
        (1, "a\\b"),
        (1, "other"),
        (2, None),
        (None, None),
        (None, None),
    ]
    return {
        "child": make_df(spark, "key int, name string", child_rows),
        "parent": make_df(spark, "id int", [(2,), (2,), (None,)]),
        "nothing": make_df(spark, "id int", []),
    }


def test_report_counts_match_check_violations(tables):
    expected = [
        (c.table, c.column, c.name, checked, failed, not failed)
        for c, (checked, failed) in CASES.items()
    ]
    assert_same_rows(checks.run_checks(tables, list(CASES)), expected)
    for check, (_, failures) in CASES.items():
        assert check.violations(tables).count() == failures


@pytest.mark.parametrize(
    ("selector", "count"),
    [(None, 36), ("bronze", 10), ("silver", 12), ("gold", 14), ("fact_*", 3)],
)
def test_checks_are_selected_by_layer_or_pattern(selector, count):
    assert len(select_checks(WAREHOUSE_CHECKS, selector)) == count


def test_empty_check_selection_raises(tables):
    with pytest.raises(ValueError, match="no check"):
        checks.run_checks(tables, select_checks(WAREHOUSE_CHECKS, "platinum"))
