"""Reports give the same rows from a stored warehouse as from the raw tables that it was built from."""

from functools import partial

from carehouse.analytics import queries
from carehouse.plans import layers
from carehouse.plans.extraction import extract_diagnoses
from carehouse.session import run_concurrently, temporary_settings
from carehouse.snapshot import RUN_TIME_SETTING, Snapshot
from tests.statements import statement
from tests.support import assert_same_table, run_sql

REPORTS = [
    queries.care_episodes,
    queries.consultation_before_claim,
    queries.cost_per_member_month,
    queries.interaction_seasonality,
    queries.journey_transitions,
    queries.membership_funnel,
    queries.top_diagnoses,
]


def test_reports_read_a_warehouse_without_changing_it(spark, warehouse, messy):
    data = Snapshot(spark, messy)
    layers.load_bronze(warehouse, data.sources(), data.run_time)
    layers.build_silver(warehouse, data.run_time)
    extract_diagnoses(warehouse, data.recorded_replies, data.run_time)
    layers.build_gold(warehouse, data.run_time)
    before = [warehouse.version(table) for table in warehouse.tables()]

    def compare(report):
        assert_same_table(
            report(spark, warehouse.root), run_sql(statement(report.__name__), messy)
        )

    run_concurrently(
        spark, {report.__name__: partial(compare, report) for report in REPORTS}
    )
    assert [warehouse.version(table) for table in warehouse.tables()] == before


def test_the_session_sets_the_day_that_reports_are_as_of(spark, messy):
    with temporary_settings(spark, {RUN_TIME_SETTING: "2024-02-29T12:00"}):
        status = queries.member_status(spark, messy)
    assert_same_table(
        status,
        run_sql(statement("member_status").replace("2025-12-31", "2024-02-29"), messy),
    )
