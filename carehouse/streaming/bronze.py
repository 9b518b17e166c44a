"""Exactly-once streaming ingestion of delivered files into bronze tables."""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carehouse.operators.frames import union_all
from carehouse.operators.joins import find_existing_keys, with_match_flag
from carehouse.operators.profile import null_cells
from carehouse.plans.increments import ARRIVAL_ORDER, REJECTED_FILES, delivered_bronze
from carehouse.session import run_concurrently
from carehouse.sources.deliveries import OK, REPEAT, inspect_deliveries, rejected_files
from carehouse.sources.schemas import FEEDS, Source
from carehouse.sources.scratch import materialize
from carehouse.sources.warehouse import Warehouse
from carehouse.streaming.runner import MicroBatch, process_available_batches

LOADED_FILES = "loaded_deliveries"


def load_new_deliveries(
    warehouse: Warehouse, deliveries: DataFrame, run_time: datetime
) -> None:
    """Append a stream's accepted files to their bronze tables, and quarantine the rejected ones.

    The digests of loaded files are persisted, so duplicate files are detected no matter how late they arrive.
    """

    def load_batch(batch: MicroBatch) -> None:
        def append_to_bronze(inspected_df: DataFrame) -> None:
            def append_feed(source: Source) -> None:
                if not batch.is_in(source.bronze_table):
                    records = delivered_bronze(inspected_df, source, run_time).drop(
                        *ARRIVAL_ORDER
                    )
                    warehouse.append(source.bronze_table, records, **batch.receipt)

            run_concurrently(
                warehouse.spark,
                {feed: partial(append_feed, source) for feed, source in FEEDS.items()},
            )

        ingest_file_batch(
            batch,
            LOADED_FILES,
            {feed: source.bronze_table for feed, source in FEEDS.items()},
            append_to_bronze,
        )

    process_available_batches(deliveries, warehouse, "deliveries", load_batch)


def ingest_file_batch(
    batch: MicroBatch,
    manifest_table: str,
    targets: Mapping[str, str],
    write: Callable[[DataFrame], None],
) -> None:
    """Validate a batch of files, quarantine rejects, load the rest with `write`, and record them in `manifest_table`.

    `targets` maps each feed to its target table. A file counts as a duplicate only while that table still contains it:
    after a refresh has overwritten the table, the file can be loaded again.
    """
    # Appends and upserts preserve a table's metadata, while an overwrite resets it.
    warehouse = batch.warehouse
    first_batch_key = f"{batch.stream}_since"
    if batch.is_in(manifest_table):
        return
    inspected_df = materialize(inspect_deliveries(batch.rows), warehouse.spark)
    if warehouse.exists(manifest_table):
        first_batches = {
            feed: warehouse.notes(table).get(first_batch_key, batch.number)
            for feed, table in targets.items()
        }
        first_batch = F.coalesce(
            *[
                F.when(F.col("feed") == feed, batch_id)
                for feed, batch_id in first_batches.items()
            ]
        )
        active_files = warehouse.read(manifest_table).filter(
            F.col("batch_no") >= first_batch
        )
        duplicate_digests = materialize(
            find_existing_keys(
                active_files, inspected_df.filter(F.col("status") == OK), ["digest"]
            )
        )
        status = F.when(F.col("is_resent"), REPEAT).otherwise(F.col("status"))
        inspected_df = with_match_flag(
            inspected_df, duplicate_digests, "digest", "is_resent"
        ).withColumn("status", status)

    if not batch.is_in(REJECTED_FILES):
        warehouse.append(REJECTED_FILES, rejected_files(inspected_df), **batch.receipt)
    write(inspected_df)
    for version in map(warehouse.version, targets.values()):
        if first_batch_key not in version.notes:
            warehouse.publish(version, **{first_batch_key: batch.number})

    # Record the digests last so that a replayed batch does not flag its own files as duplicates.
    loaded_files = inspected_df.filter(F.col("status") == OK).select(
        "digest", "file_id", "feed", "file_name", "record_count"
    )
    warehouse.append(
        manifest_table,
        loaded_files.withColumn("batch_no", F.lit(batch.number)),
        **batch.receipt,
    )


def rows_per_source_file(warehouse: Warehouse) -> DataFrame:
    """Count rows and null cells per source file for each bronze table that receives deliveries."""
    return union_all(
        warehouse.read(source.bronze_table)
        .groupBy(F.lit(source.bronze_table).alias("table_name"), "_source_file")
        .agg(F.count("*").alias("row_count"), null_cells(source.columns))
        for source in FEEDS.values()
    )
