"""Entry points that each run one data quality report on a `Snapshot` directory."""

from pyspark.sql import DataFrame, SparkSession

from carehouse.models.interactions import (
    CLAIM,
    CONSULTATION,
    MEMBERSHIP_START,
    fact_interacciones_clinicas,
)
from carehouse.plans import layers
from carehouse.quality import keys, timeliness
from carehouse.quality.checks import run_checks
from carehouse.quality.suite import BUSINESS_RULES
from carehouse.snapshot import Snapshot


def warehouse_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all three layers and run the 36 not-null, uniqueness and relationship checks on them."""
    snapshot = Snapshot(spark, data_dir)
    bronze_tables = layers.bronze_builders(snapshot.sources(), snapshot.run_time)
    snapshot.warehouse.replace_all(
        {
            **bronze_tables,
            **snapshot.silver_tables(),
            layers.INFERRED_DIAGNOSIS_FACT: snapshot.inferred,
        }
    )
    layers.build_gold(snapshot.warehouse, snapshot.run_time)
    return layers.check_warehouse(snapshot.warehouse).drop("checked")


def rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate silver against the business rules: row counts, accepted values, ranges and date ordering."""
    report = run_checks(Snapshot(spark, data_dir).silver_tables(), BUSINESS_RULES)
    return report.drop("column_name").withColumnRenamed("check_name", "rule_name")


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List null and duplicate source keys, distinguishing exact duplicates from conflicting rows."""
    return keys.key_violations(Snapshot(spark, data_dir).sources())


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign key coverage between the sources."""
    return keys.key_coverage(Snapshot(spark, data_dir).sources())


def orphan_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List interactions whose member or certificate is missing from `silver_members`."""
    snapshot = Snapshot(spark, data_dir)
    return keys.orphan_interactions(snapshot.events, snapshot.silver_members)


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the interaction fact table and reconcile its row counts and grain against its sources."""
    snapshot = Snapshot(spark, data_dir)
    fact = snapshot.warehouse.replace(
        layers.INTERACTION_FACT,
        fact_interacciones_clinicas(snapshot.events, snapshot.silver_members),
    )
    sources = {
        CONSULTATION: snapshot.consultas,
        CLAIM: snapshot.claims,
        MEMBERSHIP_START: snapshot.terms,
    }
    return keys.fact_reconciliation(fact, sources)


def late_consultas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List late-arriving consultations that a load using a date watermark would miss, with their delay."""
    return timeliness.late_consultations(Snapshot(spark, data_dir).consultas)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's freshness and compare its latest week with the preceding weeks."""
    snapshot = Snapshot(spark, data_dir)
    return timeliness.source_freshness(snapshot.events, snapshot.as_of)
