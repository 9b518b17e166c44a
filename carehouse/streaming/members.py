"""Maintain the member register from a CDC feed with late, duplicate or out-of-order events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carehouse.models.members import DELETE
from carehouse.operators.dedup import keep_last
from carehouse.sources.schemas import CERTIFICATES
from carehouse.sources.warehouse import Warehouse
from carehouse.streaming.runner import MicroBatch, process_available_batches

# Each row records the latest change applied to it. Deleted members are kept as tombstones, so that
# a late-arriving older change cannot reinsert them.
REGISTER = "member_register"


def initialize_register(warehouse: Warehouse, certificates: DataFrame) -> None:
    """Write the initial snapshot of the register, which any change supersedes."""
    cdc_defaults = {
        "last_change_id": F.lit(None).cast("bigint"),
        "changed_at": F.lit(None).cast("timestamp"),
        "is_deleted": F.lit(False),
    }
    warehouse.replace(
        REGISTER, certificates.select(*CERTIFICATES.columns).withColumns(cdc_defaults)
    )


def apply_member_changes(warehouse: Warehouse, changes: DataFrame) -> None:
    """Merge a stream of inserts, updates and deletes into the register, keeping the latest change per member."""
    updates = changes.select(
        *CERTIFICATES.columns,
        F.col("change_id").alias("last_change_id"),
        "changed_at",
        (F.col("change_type") == DELETE).alias("is_deleted"),
    )

    def upsert_batch(batch: MicroBatch) -> None:
        if not batch.is_in(REGISTER):
            warehouse.merge(
                REGISTER, batch.rows, ["id"], _latest_state, **batch.receipt
            )

    process_available_batches(updates, warehouse, "member_changes", upsert_batch)


def current_members(warehouse: Warehouse) -> DataFrame:
    """Return the non-deleted members, each with the id of the latest change applied."""
    return (
        warehouse.read(REGISTER)
        .filter(~F.col("is_deleted"))
        .select(*CERTIFICATES.columns, "last_change_id")
    )


def _latest_state(rows: DataFrame) -> DataFrame:
    return keep_last(rows, ["id"], ["changed_at", "last_change_id"])
