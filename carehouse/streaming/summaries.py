"""Running aggregates that each batch updates incrementally, without rescanning earlier rows.

The state store tracks which keys have been seen. The stored totals are aggregated by day or by code.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carehouse.functions.numbers import zero_if_null
from carehouse.models.dimensions import (
    merge_statistics,
    mean_age,
    with_holder_statistics,
)
from carehouse.operators.frames import union_all
from carehouse.operators.joins import lookup_join
from carehouse.sources.scratch import materialize
from carehouse.sources.warehouse import Warehouse
from carehouse.streaming.runner import (
    MicroBatch,
    process_available_batches,
    deduplicate_stream_keys,
)

DAILY_INTERACTIONS = "daily_interactions"
DIAGNOSIS_TOTALS = "diagnosis_totals"


def update_daily_interactions(
    warehouse: Warehouse, events: DataFrame, state_partitions: int | None = None
) -> None:
    """Count total (`received`) and distinct (`interactions`) events per type and day in a `union_source_events` stream.

    Events without an id cannot be deduplicated, so each one counts as distinct.
    """
    group_cols = ["interaction_type", "interaction_date"]
    has_id = F.isnotnull("interaction_id")
    received_df = events.select(
        *group_cols,
        F.lit(1).alias("received"),
        (~has_id).cast("int").alias("interactions")
    )
    distinct_df = deduplicate_stream_keys(
        events.filter(has_id), [*group_cols, "interaction_id"]
    ).select(*group_cols, F.lit(0).alias("received"), F.lit(1).alias("interactions"))

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_cols).agg(
            F.sum("received").alias("received"),
            F.sum("interactions").alias("interactions"),
        )

    def update_totals(batch: MicroBatch) -> None:
        batch.add_to(DAILY_INTERACTIONS, batch.rows, aggregate_totals)

    process_available_batches(
        received_df.union(distinct_df),
        warehouse,
        DAILY_INTERACTIONS,
        update_totals,
        state_partitions,
    )


def update_diagnosis_statistics(
    warehouse: Warehouse,
    claims: DataFrame,
    members: DataFrame,
    catalog: DataFrame,
    state_partitions: int | None = None,
) -> None:
    """Update the statistics per catalog code from a stream of silver claims. `members` and `catalog` are static."""
    pair_cols = ["cie10_code", "certificate_number"]
    coded_claims = claims.filter(F.isnotnull("cie10_code")).select(
        *pair_cols, "occurrence_date", F.lit(False).alias("is_new_pair")
    )
    new_pairs = deduplicate_stream_keys(coded_claims, pair_cols).withColumn(
        "is_new_pair", F.lit(True)
    )

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return df.groupBy("cie10_code").agg(
            F.sum("patients").alias("patients"), *merge_statistics()
        )

    def update_totals(batch: MicroBatch) -> None:
        pair_stats = batch.rows.groupBy(*pair_cols).agg(
            F.count_if(~F.col("is_new_pair")).alias("diagnoses"),
            F.bool_or("is_new_pair").alias("is_new_pair"),
            F.min("occurrence_date").alias("first_occurrence_date"),
            F.max("occurrence_date").alias("last_occurrence_date"),
        )
        # Adaptive query execution is disabled for stateful streams, so run the joins in the warehouse's session.
        matched_df = lookup_join(
            materialize(pair_stats, warehouse.spark),
            catalog.select("cie10_code"),
            "cie10_code",
            "left_semi",
        )
        new_patients = F.when(F.col("is_new_pair"), F.col("holders"))
        increments = with_holder_statistics(matched_df, members).withColumn(
            "patients", new_patients
        )
        batch.add_to(DIAGNOSIS_TOTALS, increments, aggregate_totals)

    process_available_batches(
        union_all([coded_claims, new_pairs]),
        warehouse,
        DIAGNOSIS_TOTALS,
        update_totals,
        state_partitions,
    )


def diagnosis_statistics(warehouse: Warehouse) -> DataFrame:
    """Return exact patient and occurrence counts, mean age and date range for each code claimed so far."""
    return warehouse.read(DIAGNOSIS_TOTALS).select(
        "cie10_code",
        zero_if_null("patients").alias("total_patients"),
        zero_if_null("occurrences").alias("total_occurrences"),
        mean_age().alias("avg_age"),
        "first_occurrence_date",
        "last_occurrence_date",
    )
