"""Incremental load jobs that apply delivered files to the warehouse without a full rebuild."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carehouse.models.bronze import with_lineage
from carehouse.models.claims import (
    CORE_CLAIM_COLUMNS,
    claim_payments,
    get_latest_payments,
)
from carehouse.models.interactions import (
    fact_interacciones_clinicas,
    union_source_events,
)
from carehouse.models.silver import silver_claims, silver_consultas, silver_terms
from carehouse.operators.dedup import keep_first, keep_last
from carehouse.operators.joins import find_existing_keys
from carehouse.plans.layers import INTERACTION_FACT
from carehouse.plans.restatement import Correction, correct_silver, last_interaction_key
from carehouse.sources.deliveries import (
    OK,
    parse_accepted_records,
    inspect_deliveries,
    inspect_feeds,
    rejected_files,
)
from carehouse.sources.schemas import CLAIMS, CONSULTAS, TERMS, Source
from carehouse.sources.scratch import materialize
from carehouse.sources.warehouse import Warehouse

REJECTED_FILES = "quarantine_deliveries"
CURRENT_CLAIMS = "silver_current_claims"
ARRIVAL_ORDER = ["file_id", "record_no"]


def validate_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Return each file's validation status and write rejected files in full to `quarantine_deliveries`."""
    rejected_text = F.when(F.col("status") != OK, F.col("csv_text")).alias("csv_text")
    status_columns = ["file_id", "feed", "file_name", "status", "record_count"]
    inspected_df = materialize(
        inspect_deliveries(deliveries).select(
            *status_columns, "delivered_at", rejected_text
        )
    )
    warehouse.replace(REJECTED_FILES, rejected_files(inspected_df))
    return inspected_df.select(*status_columns)


def delivered_bronze(
    inspected_df: DataFrame, source: Source, run_time: datetime
) -> DataFrame:
    """Return a feed's accepted records as bronze rows, with source file and record number lineage."""
    return with_lineage(
        parse_accepted_records(inspected_df, source), F.col("file_name"), run_time
    ).drop("file_name")


def load_delivered(
    warehouse: Warehouse, deliveries: DataFrame, source: Source, run_time: datetime
) -> DataFrame:
    """Overwrite `bronze_delivered_<feed>` with the records from that feed's accepted files."""
    records = delivered_bronze(inspect_feeds(deliveries, source), source, run_time)
    return warehouse.replace(f"bronze_delivered_{source.name}", records)


def upsert_consultations(
    warehouse: Warehouse, deliveries: DataFrame, run_time: datetime
) -> None:
    """Upsert the latest delivered record per consultation id into silver, replacing all rows with that id."""
    records = delivered_bronze(
        inspect_feeds(deliveries, CONSULTAS), CONSULTAS, run_time
    ).filter(F.isnotnull("id"))
    latest_df = materialize(keep_last(records, ["id"], ARRIVAL_ORDER))
    correct_silver(
        warehouse,
        CONSULTAS.name,
        Correction(latest_df.select("id"), latest_df),
        run_time,
    )


def initialize_current_claims(warehouse: Warehouse, claims: DataFrame) -> None:
    """Initialize the merge target for delivered claims with the latest payment of each bronze claim."""
    null_arrival_columns = {name: F.lit(None).cast("bigint") for name in ARRIVAL_ORDER}
    latest_df = get_latest_payments(claims).drop("copies")
    warehouse.replace(
        CURRENT_CLAIMS,
        latest_df.withColumns({"outcome": F.lit("kept"), **null_arrival_columns}),
    )


def upsert_claims(
    warehouse: Warehouse, deliveries: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert delivered claims into the current claims by id. The latest delivered record overwrites the entire row.

    Rows store their arrival order, so replayed or out-of-order files never overwrite newer data.
    """
    records = delivered_bronze(
        inspect_feeds(deliveries, CLAIMS), CLAIMS, run_time
    ).filter(F.isnotnull("siniestro"))
    incoming_df = claim_payments(records, *ARRIVAL_ORDER).select(
        *CORE_CLAIM_COLUMNS, F.lit("inserted").alias("outcome"), *ARRIVAL_ORDER
    )

    def resolve_conflicts(df: DataFrame) -> DataFrame:
        in_initial_load = F.bool_or(F.col("outcome") != "inserted").alias("from_start")
        outcome = (
            F.when(F.isnull("file_id"), "kept")
            .when(F.col("from_start"), "updated")
            .otherwise("inserted")
        )
        latest_df = keep_last(df, ["claim_id"], ARRIVAL_ORDER, in_initial_load)
        return latest_df.withColumn("outcome", outcome).drop("from_start")

    warehouse.merge(
        CURRENT_CLAIMS, materialize(incoming_df), ["claim_id"], resolve_conflicts
    )
    return warehouse.read(CURRENT_CLAIMS)


def append_interactions(
    warehouse: Warehouse, deliveries: DataFrame, members: DataFrame, run_time: datetime
) -> DataFrame:
    """Append and return delivered interactions whose id is not in the fact table. Existing keys never change.

    Records are deduplicated by id, keeping the first delivered. Records with a null id are dropped.
    """
    inspected_df = materialize(
        inspect_feeds(deliveries, CONSULTAS, CLAIMS, TERMS).drop("csv_text")
    )

    def get_deduplicated_records(source: Source) -> DataFrame:
        records = delivered_bronze(inspected_df, source, run_time).filter(
            F.isnotnull(source.key)
        )
        return keep_first(records, [source.key], ARRIVAL_ORDER)

    delivered_events = materialize(
        union_source_events(
            silver_consultas(get_deduplicated_records(CONSULTAS)),
            silver_claims(get_deduplicated_records(CLAIMS)),
            silver_terms(get_deduplicated_records(TERMS)),
        )
    )
    fact = warehouse.read(INTERACTION_FACT)
    join_keys = ["interaction_type", "interaction_id"]
    new_events = materialize(
        delivered_events.join(
            find_existing_keys(fact, delivered_events, join_keys),
            join_keys,
            "left_anti",
        )
    )
    return warehouse.append(
        INTERACTION_FACT,
        fact_interacciones_clinicas(
            new_events, members, last_interaction_key(warehouse) + 1
        ),
    )
