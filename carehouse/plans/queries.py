"""Entry points that each run one warehouse job on a `Snapshot` directory and return its output."""

from dataclasses import asdict
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carehouse.models.claims import CORE_CLAIM_COLUMNS
from carehouse.models.interactions import fact_interacciones_clinicas
from carehouse.operators.frames import create_report_df, union_all
from carehouse.operators.profile import profile_columns
from carehouse.plans import curation, gates, increments, layers
from carehouse.session import run_concurrently
from carehouse.snapshot import Snapshot
from carehouse.sources.warehouse import Warehouse

_GATE_REPORT_SCHEMA = "run_name string, layer string, status string, failed_checks bigint, failures bigint, published boolean"


def silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze, then rebuild and profile only silver with a later run time. Bronze lineage is preserved."""
    snapshot = Snapshot(spark, data_dir)
    layers.load_bronze(snapshot.warehouse, snapshot.sources(), snapshot.run_time)
    layers.build_silver(snapshot.warehouse, snapshot.run_time + timedelta(hours=3))
    silver_tables = snapshot.warehouse.read_all(layers.SILVER_TABLES)
    ingestion_times = union_all(
        df.agg(
            F.lit(table).alias("table_name"), F.max("_ingested_at").alias("ingested_at")
        )
        for table, df in silver_tables.items()
    )
    return profile_columns(silver_tables).join(ingestion_times, "table_name")


def gold_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver and the inferred diagnoses, then rebuild only gold from them and profile it."""
    snapshot = Snapshot(spark, data_dir)
    snapshot.warehouse.replace_all(
        {**snapshot.silver_tables(), layers.INFERRED_DIAGNOSIS_FACT: snapshot.inferred}
    )
    layers.build_gold(snapshot.warehouse, snapshot.run_time)
    gold_tables = snapshot.warehouse.read_all(layers.GOLD_TABLES)
    comparable_tables = {
        table: df.drop("extraction_reasoning") for table, df in gold_tables.items()
    }
    return profile_columns(comparable_tables)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a gated refresh twice: on the raw sources, and with invalid keys quarantined."""
    snapshot = Snapshot(spark, data_dir)
    sources = snapshot.sources()
    raw_warehouse = Warehouse.temporary(spark)
    screened_warehouse = Warehouse.temporary(spark)
    runs = {
        "raw": lambda: gates.gated_refresh(raw_warehouse, sources, snapshot.run_time),
        "screened": lambda: gates.gated_refresh(
            screened_warehouse,
            gates.quarantine_invalid_keys(screened_warehouse, sources),
            snapshot.run_time,
        ),
    }
    records = [
        {"run_name": name, **asdict(outcome), "published": outcome.published}
        for name, outcomes in run_concurrently(spark, runs).items()
        for outcome in outcomes
    ]
    return create_report_df(spark, records, _GATE_REPORT_SCHEMA)


def curated_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze, build curated silver and gold, and return each table's row counts by outcome."""
    snapshot = Snapshot(spark, data_dir)
    layers.load_bronze(snapshot.warehouse, snapshot.sources(), snapshot.run_time)
    return curation.curate(snapshot.warehouse, snapshot.run_time).report


def strict_type_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver consultations and claims only if all type conversions succeed, and report any failures."""
    snapshot = Snapshot(spark, data_dir)
    layers.load_bronze(
        snapshot.warehouse, snapshot.sources("consultas", "claims"), snapshot.run_time
    )
    return gates.build_silver_strictly(snapshot.warehouse)


def claims_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split claims into silver and quarantine tables, and return the quarantined rows with rejection reasons."""
    snapshot = Snapshot(spark, data_dir)
    return gates.quarantine_claims(
        snapshot.warehouse,
        snapshot.bronze("claims"),
        snapshot.silver_members,
        snapshot.catalog,
    ).select(
        F.col("siniestro").alias("claim_id"),
        F.col("numcertificado").alias("certificate_number"),
        F.col("cie10").alias("cie10_code"),
        "fecha_ocurrido",
        "reasons",
    )


def claims_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated claims, upsert the delivered claims, and return the merged table."""
    snapshot = Snapshot(spark, data_dir)
    increments.initialize_current_claims(snapshot.warehouse, snapshot.bronze("claims"))
    merged_df = increments.upsert_claims(
        snapshot.warehouse, snapshot.raw("deliveries"), snapshot.run_time
    )
    return merged_df.select(*CORE_CLAIM_COLUMNS, "outcome", "file_id")


def fact_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the interaction fact table, then append and return the delivered interactions not already in it."""
    snapshot = Snapshot(spark, data_dir)
    snapshot.warehouse.replace(
        layers.INTERACTION_FACT,
        fact_interacciones_clinicas(snapshot.events, snapshot.silver_members),
    )
    appended_df = increments.append_interactions(
        snapshot.warehouse,
        snapshot.raw("deliveries"),
        snapshot.silver_members,
        snapshot.run_time,
    )
    return appended_df.drop(
        "claim_id", "closure_json", "_ingested_at", "year", "month", "day_of_week"
    )
