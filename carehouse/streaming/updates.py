"""Incrementally update silver and gold from member changes and delivered files between full refreshes.

Incoming records are first appended to a bronze log, which determines the latest record per id. Results are therefore
independent of batch boundaries and replays, and only the latest records are propagated downstream.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carehouse.functions.text import null_if_empty
from carehouse.models.bronze import with_lineage
from carehouse.models.members import DELETE
from carehouse.operators.dedup import keep_last
from carehouse.operators.joins import lookup_join
from carehouse.plans.increments import ARRIVAL_ORDER, delivered_bronze
from carehouse.plans.layers import BRONZE_TO_SILVER
from carehouse.plans.restatement import Correction, restate
from carehouse.session import run_concurrently
from carehouse.sources.schemas import CERTIFICATES, FEEDS, Source
from carehouse.sources.scratch import materialize
from carehouse.sources.warehouse import Warehouse
from carehouse.streaming.bronze import ingest_file_batch
from carehouse.streaming.runner import MicroBatch, process_available_batches

APPLIED_FILES_TABLE = "applied_deliveries"
MEMBER_CHANGES_TABLE = "bronze_certificate_changes"


def update_warehouse(
    warehouse: Warehouse,
    changes: DataFrame | None,
    deliveries: DataFrame | None,
    run_time: datetime,
) -> None:
    """Process all new data in the member change stream, and then in the delivered file stream."""
    if changes is not None:
        process_available_batches(
            changes,
            warehouse,
            "member_updates",
            partial(_apply_changes, run_time=run_time),
        )
    if deliveries is not None:
        process_available_batches(
            deliveries,
            warehouse,
            "delivered_updates",
            partial(_apply_deliveries, run_time=run_time),
        )


def _apply_changes(batch: MicroBatch, run_time: datetime) -> None:
    """Apply the latest change per member. Empty strings become null, as they do in CSV sources."""
    string_cols = {
        name: null_if_empty(F.col(name))
        for name in CERTIFICATES.columns_of_type("string")
    }
    changes = with_lineage(
        batch.rows.withColumns(string_cols), "certificate_changes", run_time
    )
    latest_df = _log(
        batch,
        MEMBER_CHANGES_TABLE,
        changes,
        CERTIFICATES.key,
        ["changed_at", "change_id"],
    )
    correction = Correction(
        latest_df.select(CERTIFICATES.key),
        latest_df.filter(F.col("change_type") != DELETE),
    )
    restate(
        batch.warehouse,
        {CERTIFICATES.name: correction},
        run_time,
        batch.is_in,
        **batch.receipt,
    )


def _apply_deliveries(batch: MicroBatch, run_time: datetime) -> None:
    """Replace all rows for each id with its latest delivered record. Records without an id are only logged."""

    def propagate_updates(inspected_df: DataFrame) -> None:
        def build_correction(source: Source) -> Correction:
            records = delivered_bronze(inspected_df, source, run_time)
            latest_df = _log(
                batch,
                f"bronze_{source.name}_updates",
                records,
                source.key,
                ARRIVAL_ORDER,
            )
            return Correction(latest_df.select(source.key), latest_df)

        jobs = {
            feed: partial(build_correction, source) for feed, source in FEEDS.items()
        }
        restate(
            batch.warehouse,
            run_concurrently(batch.warehouse.spark, jobs),
            run_time,
            batch.is_in,
            **batch.receipt,
        )

    ingest_file_batch(
        batch,
        APPLIED_FILES_TABLE,
        {feed: BRONZE_TO_SILVER[FEEDS[feed].bronze_table] for feed in FEEDS},
        propagate_updates,
    )


def _log(
    batch: MicroBatch, table: str, records: DataFrame, key: str, order: list[str]
) -> DataFrame:
    """Append a batch's records to a log table, and return those that have just become the latest for their key."""
    if not batch.is_in(table):
        batch.warehouse.append(
            table, records.withColumn("batch_no", F.lit(batch.number)), **batch.receipt
        )
    log_df = batch.warehouse.read(table)
    is_current_batch = F.col("batch_no") == batch.number
    key_history = lookup_join(
        log_df, log_df.filter(is_current_batch).select(key).distinct(), key, "left_semi"
    )
    return materialize(
        keep_last(key_history, [key], [*order, -F.col("batch_no")]).filter(
            is_current_batch
        )
    )
