"""Test data skew handling: tasks stay balanced when one hot key or duplicated row is a third of the data."""

import re
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carehouse.models.interactions import fact_interacciones_clinicas
from carehouse.operators.joins import lookup_join
from carehouse.operators.numbering import with_gapless_key
from carehouse.operators.ordered import (
    running_total,
    with_row_number,
    with_running_aggregates,
)
from carehouse.plans.increments import validate_deliveries
from carehouse.session import temporary_settings
from carehouse.snapshot import Snapshot
from carehouse.sources.scratch import materialize
from tests.plans import recorded_plans
from tests.statements import statement
from tests.support import (
    assert_same_table,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    sample_dir,
)

ROWS = 300_000

# Simulate a large cluster workload by disabling automatic broadcast joins and lowering the AQE size thresholds.
SKEW_JOIN_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    key = F.nullif(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000), F.lit(7)
    )
    with temporary_settings(spark, SKEW_JOIN_CONF):
        yield spark.range(ROWS, numPartitions=20).select(
            key.alias("key"), F.xxhash64("id").alias("x")
        )


def rows_per_task(df):
    """Return per-task row counts from Parquet metadata, since each task in the sort stage writes one file."""
    return [
        pq.read_metadata(urlparse(file_uri).path).num_rows
        for file_uri in df.inputFiles()
    ]


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(skewed):
    joined_df = lookup_join(skewed, skewed.groupBy("key").count(), "key")
    task_counts_df = joined_df.groupBy("key", F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.max("x"), F.max("count")
    )
    row_counts = [row.rows for row in task_counts_df.collect()]
    assert "skew=true" in get_physical_plan(task_counts_df)
    assert sum(row_counts) == ROWS and max(row_counts) < ROWS / 10


def test_row_numbering_distributes_duplicate_rows_across_tasks(skewed):
    row_counts = rows_per_task(with_row_number(skewed.select("key"), ["key"], "number"))
    assert sum(row_counts) == ROWS and max(row_counts) < ROWS / 10


def test_gapless_key_distributes_duplicate_rows_and_orders_by_tiebreakers(skewed):
    df = skewed.select("key", F.nullif(F.pmod("x", F.lit(3)), F.lit(1)).alias("tie"))
    numbered_df = materialize(with_gapless_key(df, ["key"], ["tie"], "number", start=5))
    assert max(rows_per_task(numbered_df)) < ROWS / 10
    assert collect_sorted_rows(numbered_df) == [
        (number, *row) for number, row in enumerate(collect_sorted_rows(df), start=5)
    ]


def test_fact_table_is_written_once_without_sampling_note_text(spark, warehouse):
    snapshot = Snapshot(spark, sample_dir("sf0.01"))
    with recorded_plans(spark) as plans:
        fact_df = warehouse.replace(
            "fact_x",
            fact_interacciones_clinicas(snapshot.events, snapshot.silver_members),
        )
    *pre_write_plans, write_plan = plans
    assert pre_write_plans and not any("closure" in plan for plan in pre_write_plans)
    assert "rangepartitioning" not in write_plan and "consultas.parquet" in write_plan
    assert_same_table(
        fact_df, run_sql(statement("fact_interacciones_clinicas"), sample_dir("sf0.01"))
    )


def test_delivery_validation_does_not_shuffle_csv_text(spark, warehouse, sample):
    with temporary_settings(spark, SKEW_JOIN_CONF), recorded_plans(
        spark, "formatted"
    ) as plans:
        validate_deliveries(warehouse, Snapshot(spark, sample).raw("deliveries"))
    exchange_inputs = re.findall(r"Exchange\nInput .*", "".join(plans))
    assert exchange_inputs and not any(
        "csv_text" in columns for columns in exchange_inputs
    )


def test_running_aggregates_distribute_hot_key_across_tasks(skewed):
    totals_df = with_running_aggregates(
        skewed.withColumn("x", F.col("key")),
        ["key"],
        ["x"],
        step=running_total(F.lit(1)),
    )
    assert max(rows_per_task(totals_df)) < ROWS / 10
    assert tuple(
        totals_df.filter("key = 0").agg(F.count_distinct("step"), F.max("step")).first()
    ) == (100_040, 100_040)


def test_report_prunes_columns_and_pushes_down_filters(spark, sample):
    plan = get_physical_plan(
        Snapshot(spark, sample).payments.filter("cause = 'ACCIDENTE'").select("paid")
    )
    assert "ReadSchema: struct<pagos:string,causa:string>" in plan
    assert "EqualTo(causa,ACCIDENTE)" in plan
