"""Test that jobs shuffle and materialize only the required rows when tables are too large to broadcast."""

import re

import pytest
from pyspark.sql import functions as F

from carehouse.extraction import answers
from carehouse.models import curation
from carehouse.models.interactions import interactions
from carehouse.operators import joins, numbering
from carehouse.operators.dedup import keep_last
from carehouse.operators.profile import profile_columns
from carehouse.plans import layers, restatement
from carehouse.quality.screening import split_by_key_validity
from carehouse.session import temporary_settings
from carehouse.snapshot import Snapshot
from carehouse.sources.scratch import materialize
from tests.clinic import CLINIC_TABLES, RUN_TIME, make_clinic_sources
from tests.support import make_df, get_physical_plan, collect_sorted_rows

ROWS = 20_000


@pytest.fixture(autouse=True)
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(joins, "FEW_KEYS", 0)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def count_shuffled_rows(df):
    """Execute the query and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        children = node.children()
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )

    with temporary_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
    return sum_shuffle_records(replanned_df._jdf.queryExecution().executedPlan())


def visits(count):
    """Return valid consultation records for one member, with synthetic notes."""
    visit = {"certificate_number": 1, "fecha_consulta": "2024-05-01", "closure": "nota"}
    return [
        visit | {"id": key, "placed_by": f"MED-{key}"}
        for key in range(100, 100 + count)
    ]


def test_key_validation_shuffles_only_rows_with_invalid_keys(spark):
    df = (
        spark.range(ROWS)
        .union(spark.range(5, 8))
        .select(F.nullif("id", F.lit(0)).alias("key"))
    )
    valid_df, invalid_df = split_by_key_validity(df, "key")
    assert collect_sorted_rows(valid_df) == [
        (key,) for key in range(1, ROWS) if key not in (5, 6, 7)
    ]
    assert collect_sorted_rows(invalid_df) == [
        (key,) for key in (5, 5, 6, 6, 7, 7, None)
    ]
    assert count_shuffled_rows(valid_df) < ROWS / 100


def test_curation_materializes_only_potentially_invalid_rows(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(curation, "materialize", materialize_spy)
    valid_rows = visits(1000)
    invalid_rows = [
        valid_rows[0],
        valid_rows[1] | {"id": 5000},
        valid_rows[2] | {"placed_by": "Z"},
        valid_rows[3] | {"certificate_number": 404},
    ]
    bronze = layers.bronze_builders(
        make_clinic_sources(spark, consultas=valid_rows + invalid_rows), RUN_TIME
    )
    split = curation.split_bronze_tables(bronze, RUN_TIME.date())["silver_consultas"]
    expected_valid = [
        (row["id"], row.get("placed_by"))
        for row in CLINIC_TABLES["consultas"] + valid_rows
    ]
    assert (
        collect_sorted_rows(split.kept.select("consulta_id", "doctor_id"))
        == expected_valid
    )
    expected_rejected = [
        (100, "duplicate"),
        (102, "duplicate"),
        (103, "orphan"),
        (5000, "duplicate"),
    ]
    assert (
        collect_sorted_rows(split.rejected.select("consulta_id", "outcome"))
        == expected_rejected
    )
    assert (
        sum(df.count() for df in materialized_dfs if "closure_json" in df.columns) < 20
    )


def test_restatement_does_not_shuffle_unaffected_interactions(
    spark, warehouse, monkeypatch
):
    shuffled_row_counts = []

    def materialize_spy(df):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return materialize(df)

    layers.load_bronze(
        warehouse, make_clinic_sources(spark, consultas=visits(2000)), RUN_TIME
    )
    layers.build_silver(warehouse, RUN_TIME)
    before_df = warehouse.replace(
        layers.INTERACTION_FACT,
        layers.gold_builders(warehouse, RUN_TIME)[layers.INTERACTION_FACT](),
    )
    corrected_df = (
        warehouse.read("bronze_consultas")
        .filter("id = 107")
        .withColumn("closure", F.lit("otra"))
    )
    monkeypatch.setattr(restatement, "materialize", materialize_spy)
    restatement.restate(
        warehouse,
        {"consultas": restatement.Correction(corrected_df.select("id"), corrected_df)},
        RUN_TIME,
    )

    after_df = warehouse.read(layers.INTERACTION_FACT)
    assert [
        (row.interaction_id, row.closure_json)
        for row in after_df.exceptAll(before_df).collect()
    ] == [("107", "otra")]
    assert after_df.count() == before_df.count() and sum(shuffled_row_counts) < 200


def test_profiling_reads_each_column_once_and_limits_columns_per_scan(spark):
    df = materialize(
        spark.range(100).select(
            *[(F.col("id") % n).alias(f"c{n}") for n in range(1, 10)]
        )
    )
    profile_df = profile_columns({"t": df})
    columns_per_scan = [
        columns.count(":")
        for columns in re.findall(
            r"ReadSchema: struct<(.*?)>", get_physical_plan(profile_df, "formatted")
        )
    ]
    assert sum(columns_per_scan) == 9 and max(columns_per_scan) <= 4
    assert collect_sorted_rows(profile_df) == [
        ("t", f"c{n}", 100, 0, n) for n in range(1, 10)
    ]


def test_member_lookup_uses_shuffled_hash_join_without_sorting(spark, messy):
    snapshot = Snapshot(spark, messy)
    plan = get_physical_plan(interactions(snapshot.events, snapshot.silver_members))
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_gapless_key_scales_beyond_configured_shuffle_partitions_for_large_tables(
    spark, monkeypatch
):
    monkeypatch.setattr(numbering, "_MAX_SLICE_ROWS", ROWS)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        numbered_df = numbering.with_gapless_key(
            spark.range(10 * ROWS), ["id"], [], "number", start=0
        )
        partition_counts = (
            numbered_df.groupBy(F.spark_partition_id())
            .agg(F.count_if(F.col("number") == F.col("id")))
            .collect()
        )
    row_counts = [count for _, count in partition_counts]
    assert sum(row_counts) == 10 * ROWS and max(row_counts) < 2 * ROWS


def test_select_best_outcomes_ranks_only_retried_requests(spark, monkeypatch):
    ranked_row_counts = []

    def keep_last_spy(df, *args):
        ranked_row_counts.append(df.count())
        return keep_last(df, *args)

    monkeypatch.setattr(answers, "keep_last", keep_last_spy)
    single_attempt_rows = [(key, "new", 1, "ok") for key in range(3, 1000)] + [
        (2, "old", 1, "ok")
    ]
    retried_rows = [
        (0, "new", 1, "call_failed"),
        (0, "new", 2, "ok"),
        (1, "old", 1, "ok"),
        (1, "new", 2, "call_failed"),
    ]
    outcomes_df = make_df(
        spark,
        "request_key bigint, setup string, run_no int, status string",
        single_attempt_rows + retried_rows,
    )
    expected = [(0, 2, "ok", 2), (1, 1, "ok", 1), (2, 1, "ok", 0)] + [
        (key, 1, "ok", 1) for key in range(3, 1000)
    ]
    assert collect_sorted_rows(
        answers.select_best_outcomes(outcomes_df, "new")
    ) == expected and ranked_row_counts == [len(retried_rows)]
