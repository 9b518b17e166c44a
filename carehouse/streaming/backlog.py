"""Maintain the backlog of notes awaiting a valid answer from streams of notes and model replies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carehouse.extraction.inference import select_notes
from carehouse.extraction.replies import OK, PENDING, parse_replies
from carehouse.operators.frames import union_all
from carehouse.sources.scratch import materialize
from carehouse.sources.warehouse import Warehouse
from carehouse.streaming.runner import (
    MicroBatch,
    process_available_batches,
    is_new_in_batch,
    with_batch_time,
)

# Unanswered consultations, including those whose failed calls arrived before their note.
UNANSWERED = "unanswered_consultations"


def update_backlog(
    warehouse: Warehouse,
    consultas: DataFrame,
    replies: DataFrame,
    state_partitions: int | None = None,
) -> None:
    """Merge new notes and failed calls into the backlog table, and remove answered notes.

    The state store holds one entry per consultation, to track indefinitely whether it was answered,
    and one per failed call, to deduplicate calls that are logged twice.
    """
    is_ok = F.col("status") == OK
    failed_call = F.struct("replied_at", "reply_id", "status")
    call_keys = F.when(is_ok, F.array(F.lit(None))).otherwise(
        F.array(F.lit(None), failed_call)
    )
    events = union_all(
        [
            parse_replies(replies).select(
                "consulta_id",
                is_ok.alias("is_answered"),
                F.explode(call_keys).alias("call"),
            ),
            select_notes(consultas).select(
                "consulta_id",
                F.lit(False).alias("is_answered"),
                F.lit(True).alias("has_note"),
            ),
        ]
    )
    flag_aggs = F.bool_or("has_note").alias("has_note"), F.bool_or("is_answered").alias(
        "is_answered"
    )
    new_call_count = (
        (F.isnotnull("call") & is_new_in_batch()).cast("bigint").alias("calls")
    )
    state_updates = (
        with_batch_time(events)
        .groupBy("consulta_id", "call")
        .agg(*flag_aggs, new_call_count)
    )

    def aggregate_unanswered(df: DataFrame) -> DataFrame:
        merged_df = df.groupBy("consulta_id").agg(
            *flag_aggs, F.sum("calls").alias("calls"), F.max("call").alias("call")
        )
        return merged_df.filter(~F.col("is_answered"))

    def upsert_batch(batch: MicroBatch) -> None:
        changes = materialize(batch.rows, warehouse.spark)
        if not batch.is_in(UNANSWERED):
            warehouse.merge(
                UNANSWERED,
                changes,
                ["consulta_id"],
                aggregate_unanswered,
                **batch.receipt
            )

    process_available_batches(
        state_updates, warehouse, "extraction_backlog", upsert_batch, state_partitions
    )


def read_backlog(warehouse: Warehouse) -> DataFrame:
    """Return each unanswered note with its call count and the status of its latest call."""
    unanswered_df = warehouse.read(UNANSWERED).filter("has_note")
    return unanswered_df.select(
        "consulta_id",
        "calls",
        F.coalesce("call.status", F.lit(PENDING)).alias("last_status"),
        F.col("call.replied_at").alias("last_replied_at"),
    )
