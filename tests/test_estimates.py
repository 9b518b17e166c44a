"""Test that sketch-based reports stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from carehouse.analytics.activity import approximate_patients, patient_sketches
from carehouse.analytics.queries import approx_claim_percentiles, approx_patients
from tests.statements import statement
from tests.support import collect_sorted_rows, run_sql, sample_dir


@pytest.fixture(params=["messy", "empty", "large"])
def data_dir(request):
    return (
        sample_dir("sf0.1")
        if request.param == "large"
        else request.getfixturevalue(request.param)
    )


def test_patient_estimates_are_within_five_percent(spark, data_dir):
    exact_sql = f"""
        SELECT ['year', 'specialty', '', 'all'][1 + grouping(specialty, y)], specialty, y,
               count(*) AS visits, count(DISTINCT member_id)
        FROM (SELECT *, year(consultation_date) AS y FROM ({statement("silver_consultas")}))
        WHERE member_id IS NOT NULL AND y IS NOT NULL
        GROUP BY ROLLUP (specialty, y)
    """
    for actual, expected in zip(
        collect_sorted_rows(approx_patients(spark, data_dir)),
        collect_sorted_rows(run_sql(exact_sql, data_dir)),
        strict=True,
    ):
        assert actual[:4] == expected[:4]
        assert abs(actual[4] - expected[4]) <= max(2, 0.05 * expected[4])


def test_patient_estimates_are_unaffected_by_duplicates_and_row_order(spark):
    visits_df = spark.range(60_000, numPartitions=1).select(
        F.col("id").alias("member_id"),
        F.length(F.col("id").cast("string")).cast("string").alias("specialty"),
        F.lit("2024-01-01").cast("date").alias("consultation_date"),
    )

    def collect_estimates(df):
        return collect_sorted_rows(
            approximate_patients(patient_sketches(df)).drop("consultations")
        )

    assert collect_estimates(visits_df) == collect_estimates(
        visits_df.union(visits_df).repartition(5)
    )


def test_percentiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    exact_sql = f"""
        SELECT clasf_prov, year(occurrence_date), count(*), list(paid ORDER BY paid)
        FROM ({statement("claim_rows")}) WHERE paid IS NOT NULL GROUP BY ALL
    """
    estimates = collect_sorted_rows(approx_claim_percentiles(spark, data_dir))
    for actual, (*group, amounts) in zip(
        estimates, collect_sorted_rows(run_sql(exact_sql, data_dir)), strict=True
    ):
        assert list(actual[:3]) == group
        tolerance = 0.001 * len(amounts) + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), actual[3:]):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
            )
