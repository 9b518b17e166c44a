"""Tests for publishing warehouse tables and materializing intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carehouse.operators.dedup import keep_last
from carehouse.session import run_concurrently, temporary_settings
from carehouse.sources.files import Journal
from carehouse.sources.scratch import (
    materialize,
    materialize_result,
    create_scratch_folder,
)
from carehouse.sources.warehouse import MissingTableError, Warehouse
from tests.plans import recorded_plans
from tests.support import assert_same_rows, make_df


def make_failing_df(spark):
    return spark.range(100, numPartitions=4).filter(
        F.assert_true(F.col("id") != 99, "disk full").isNull()
    )


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(MissingTableError, match="silver_terms"):
        warehouse.read("silver_terms")


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, warehouse):
    original_df = warehouse.replace("dim_x", spark.range(3))
    warehouse.replace("dim_x", warehouse.read("dim_x").filter("id > 1"))
    assert (original_df.count(), warehouse.read("dim_x").count()) == (3, 1)
    (unused_folder,) = warehouse.unused_folders("dim_x")
    assert all(unused_folder in path for path in original_df.inputFiles())


def test_failed_write_publishes_nothing(spark, warehouse):
    warehouse.replace("dim_x", spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace_all(
            {"dim_y": spark.range(5), "dim_x": make_failing_df(spark)}
        )
    with pytest.raises(Exception, match="disk full"):
        warehouse.append("dim_x", make_failing_df(spark))
    with pytest.raises(Exception, match="disk full"):
        warehouse.merge(
            "dim_x", spark.range(1), ["id"], lambda df: df.union(make_failing_df(spark))
        )
    assert warehouse.tables() == ["dim_x"]
    assert_same_rows(warehouse.read("dim_x"), [(0,), (1,), (2,)])


def test_append_and_compact_preserve_rows_and_metadata(spark, warehouse):
    warehouse.append("fact_x", spark.range(2), first=1)
    assert warehouse.append("fact_x", spark.range(1), second=2).count() == 1
    warehouse.compact("fact_x")
    assert len(warehouse.version("fact_x").paths) == 1
    assert warehouse.notes("fact_x") == {"first": 1, "second": 2}
    warehouse.create_views()
    assert_same_rows(spark.sql("SELECT id FROM fact_x"), [(0,), (0,), (1,)])


def count_rows_on_disk(root):
    return sum(
        pq.read_metadata(file).num_rows for file in Path(root).rglob("*.parquet")
    )


def test_merge_write_amplification_is_bounded_for_scattered_keys(spark, tmp_path):
    def make_batch(version, step):
        return spark.range(0, 200_000, step).withColumn("edition", F.lit(version))

    def upsert(batch_df):
        warehouse.merge(
            "dim_x",
            batch_df,
            ["id"],
            lambda candidates_df: keep_last(candidates_df, ["id"], ["edition"]),
        )

    warehouse = Warehouse(spark, tmp_path / "with space")
    upsert(make_batch(1, 1))
    for version in (3, 2):
        row_count_before = count_rows_on_disk(warehouse.root)
        upsert(make_batch(version, 1000))
        assert count_rows_on_disk(warehouse.root) - row_count_before == 2 * 200
    assert_same_rows(
        warehouse.read("dim_x").groupBy("edition").count(), [(1, 199_800), (3, 200)]
    )


def test_upserts_deletes_and_appends_apply_in_order_and_survive_compaction(
    spark, warehouse
):
    def make_rows_df(*values):
        return make_df(spark, "id long, text string", values)

    def make_keys_df(*values):
        return make_rows_df(*[(value, None) for value in values]).select("id")

    warehouse.replace(
        "dim_x", make_rows_df((1, "a"), (1, "b"), (2, "c"), (None, "d")), first=1
    )
    warehouse.replace_keys(
        "dim_x", make_keys_df(1, 2, 3), make_rows_df((1, "e"), (3, "f"))
    )
    appended_rows = [(2, "g"), (3, "h"), (None, "i")]
    assert_same_rows(
        warehouse.append("dim_x", make_rows_df(*appended_rows)), appended_rows
    )
    warehouse.replace_keys("dim_x", make_keys_df(3), make_rows_df())
    expected = [(1, "e"), (2, "g"), (None, "d"), (None, "i")]
    assert_same_rows(warehouse.read("dim_x"), expected)
    assert warehouse.unused_folders("dim_x") == []

    warehouse.replace_keys(
        "dim_x", make_df(spark, "text string", [("i",)]), make_rows_df()
    )
    warehouse.compact("dim_x")
    assert_same_rows(warehouse.read("dim_x"), expected[:3])
    assert (warehouse.version("dim_x").changes, warehouse.notes("dim_x")) == (
        [],
        {"first": 1},
    )


def test_journal_returns_latest_entry(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"))
    assert journal.latest() is None
    for number in range(12):
        journal.append({"number": number, "text": "ñ"})
        assert journal.latest() == {"number": number, "text": "ñ"}


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert Path(create_scratch_folder(spark, "a").removeprefix("file:")).is_dir()


def test_materialize_result_cleans_up_intermediate_files_across_threads(spark):
    existing_df = materialize(spark.range(3))
    intermediate_files = []

    def run_job():
        (step_df,) = run_concurrently(
            spark, {"step": lambda: materialize(existing_df.filter("id > 0"))}
        ).values()
        intermediate_files.extend(step_df.inputFiles())
        return step_df

    assert (materialize_result(spark, run_job).count(), existing_df.count()) == (2, 3)
    assert intermediate_files and not any(
        Path(file.removeprefix("file:")).exists() for file in intermediate_files
    )


def test_cluster_without_checkpoint_dir_raises_error():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "rows"
        )


def test_large_change_set_is_not_broadcast_despite_small_file_size(spark, warehouse):
    def get_latest_records(df):
        return df.groupBy("id").agg(F.max("batch").alias("batch"))

    with recorded_plans(spark) as plans:
        for batch in range(3):
            changes = spark.range(
                batch * 100_000, batch * 100_000 + 300_000
            ).withColumn("batch", F.lit(batch))
            warehouse.merge(
                "silver_x", materialize(changes), ["id"], get_latest_records
            )
        counts = (
            warehouse.read("silver_x").groupBy("batch").agg(F.count("*"), F.min("id"))
        )
        assert_same_rows(
            counts, [(0, 100_000, 0), (1, 100_000, 100_000), (2, 300_000, 200_000)]
        )
    assert "BroadcastHashJoin [coalesce(id" not in "".join(plans)


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, warehouse):
    def write_and_get_codecs(table):
        warehouse.replace(table, spark.range(10, numPartitions=1))
        files = Path(warehouse.root, "silver", table).rglob("*.parquet")
        return {
            pq.read_metadata(file).row_group(0).column(0).compression for file in files
        }

    assert write_and_get_codecs("silver_x") == {"ZSTD"}
    with temporary_settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        assert write_and_get_codecs("silver_y") == {"SNAPPY"}
