"""Entry points that build one warehouse table or run one cleaning step on a `Snapshot` directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carehouse.models import claims, consultations, dimensions, interactions, members
from carehouse.plans.layers import INTERACTION_FACT, silver_builders
from carehouse.snapshot import Snapshot


def silver_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write members with standardized column names and a computed age."""
    snapshot = Snapshot(spark, data_dir)
    return snapshot.warehouse.replace("silver_members", snapshot.silver_members)


def silver_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write coverage periods with their durations."""
    snapshot = Snapshot(spark, data_dir)
    return snapshot.warehouse.replace("silver_terms", snapshot.terms)


def silver_consultas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write consultations with parsed dates, warning about dates that fail to parse."""
    snapshot = Snapshot(spark, data_dir)
    with silver_builders(
        {"bronze_consultas": snapshot.bronze("consultas")}, snapshot.run_time
    ) as builders:
        snapshot.warehouse.replace_all(builders)
    return snapshot.warehouse.read("silver_consultas")


def silver_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write claims with parsed spreadsheet dates."""
    snapshot = Snapshot(spark, data_dir)
    return snapshot.warehouse.replace("silver_claims", snapshot.claims)


def silver_diagnosticos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the diagnosis catalog with standardized column names."""
    snapshot = Snapshot(spark, data_dir)
    return snapshot.warehouse.replace("silver_diagnosticos", snapshot.catalog)


def dim_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the member dimension with age groups."""
    snapshot = Snapshot(spark, data_dir)
    return snapshot.warehouse.replace("dim_members", snapshot.members)


def fact_interacciones_clinicas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table of all consultations, claims and membership starts, and return it in date order."""
    snapshot = Snapshot(spark, data_dir)
    fact = interactions.fact_interacciones_clinicas(
        snapshot.events, snapshot.silver_members
    )
    return snapshot.warehouse.replace(INTERACTION_FACT, fact).orderBy("interaction_key")


def dim_diagnosticos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the diagnosis dimension with per-code statistics, and return it by descending patient count."""
    snapshot = Snapshot(spark, data_dir)
    diagnoses = dimensions.dim_diagnosticos(
        snapshot.catalog,
        snapshot.claims,
        snapshot.inferred,
        snapshot.silver_members,
        snapshot.run_time,
    )
    return snapshot.warehouse.replace("dim_diagnosticos", diagnoses).orderBy(
        F.desc("total_patients"), "diagnosis_key"
    )


def claims_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all claim dates and amounts, listing the columns that fail to parse in each row."""
    return claims.claims_typed(Snapshot(spark, data_dir).raw("claims"))


def claim_code_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize claim diagnosis codes and report catalog matches before and after normalization."""
    snapshot = Snapshot(spark, data_dir)
    return claims.code_normalization(snapshot.claims, snapshot.catalog)


def claim_text_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a code from the description for claims whose own code is not in the catalog."""
    snapshot = Snapshot(spark, data_dir)
    return claims.suggest_codes(snapshot.claims, snapshot.catalog)


def claims_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate claims by ID, keeping the latest payment."""
    return claims.get_latest_payments(Snapshot(spark, data_dir).bronze("claims"))


def consultas_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate visits, including those recorded under multiple IDs."""
    return consultations.deduplicate_visits(Snapshot(spark, data_dir).consultas)


def closure_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the reason, diagnosis, plan, vital signs and medications from JSON notes."""
    return consultations.parse_closure_fields(Snapshot(spark, data_dir).notes)


def member_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 member dimension, with a validity interval for each version."""
    snapshot = Snapshot(spark, data_dir)
    versions = members.member_history(
        snapshot.raw("certificates"), snapshot.raw("certificate_changes")
    )
    return snapshot.warehouse.replace("dim_member_history", versions)


def member_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve duplicate member registrations to a shared person ID."""
    return members.identity_clusters(Snapshot(spark, data_dir).silver_members)
