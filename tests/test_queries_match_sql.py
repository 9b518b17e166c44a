"""Test that each query with a reference SQL statement returns the same columns, types and rows as that statement."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from carehouse.cli import named_queries
from carehouse.models import interactions
from tests.plans import recorded_plans, find_antipatterns
from tests.statements import statement
from tests.support import assert_same_table, run_sql

# Other modules test these queries against brute-force results, within a tolerance or on held-out data.
WITHOUT_SQL = {
    "approx_claim_percentiles",
    "approx_patients",
    "claim_text_to_catalog",
    "consultation_forecast",
    "curated_warehouse",
    "extraction_prompts",
    "few_shot_prompts",
    "member_claim_risk",
    "member_segments",
    "note_catalog_mentions",
    "note_code_classifier",
    "quality_gate",
}
QUERIES = {
    name: query for name, query in named_queries().items() if name not in WITHOUT_SQL
}


@pytest.fixture(scope="module")
def results(spark, request, sample):
    """Run all selected cases concurrently, since small queries spend most of their time waiting."""

    def run_query(name, data_dir):
        with recorded_plans(spark) if data_dir == sample else nullcontext() as plans:
            return plans, QUERIES[name](spark, data_dir).toArrow()

    test_items = [
        item
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]
    cases = dict.fromkeys(
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in test_items
    )
    with ThreadPoolExecutor(6) as pool:
        yield {
            (name, data): pool.submit(run_query, name, request.getfixturevalue(data))
            for name, data in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["messy", "empty", "sample"])
def test_query_matches_reference_sql(results, request, data, name):
    _, actual = results[name, data].result()
    assert_same_table(actual, run_sql(statement(name), request.getfixturevalue(data)))


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["sample"])
def test_plans_have_no_cross_join_global_window_or_row_wise_udf(results, data, name):
    plans, _ = results[name, data].result()
    assert plans and find_antipatterns(plans) == []


def test_detects_global_window_upstream_of_materialized_table(
    spark, sample, monkeypatch
):
    def with_global_window_key(df, slice_by, then_by, name, *_):
        return df.withColumn(
            name, F.row_number().over(Window.orderBy(*slice_by, *then_by))
        )

    monkeypatch.setattr(interactions, "with_gapless_key", with_global_window_key)
    with recorded_plans(spark) as plans:
        QUERIES["gold_rebuild"](spark, sample)
    assert find_antipatterns(plans)
