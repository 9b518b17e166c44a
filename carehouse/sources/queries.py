"""Entry points for jobs that process the delivered CSV files in a `Snapshot` folder."""

from pyspark.sql import DataFrame, SparkSession

from carehouse.plans.increments import load_delivered, validate_deliveries
from carehouse.snapshot import Snapshot
from carehouse.sources.deliveries import (
    conform_members,
    infer_feed_schemas,
    inspect_feeds,
)
from carehouse.sources.schemas import CERTIFICATES, CLAIMS, CONSULTAS


def delivery_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file and quarantine the rejected ones."""
    snapshot = Snapshot(spark, data_dir)
    return validate_deliveries(snapshot.warehouse, snapshot.raw("deliveries"))


def delivered_claims_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load records from accepted claim files into the bronze layer."""
    snapshot = Snapshot(spark, data_dir)
    return load_delivered(
        snapshot.warehouse, snapshot.raw("deliveries"), CLAIMS, snapshot.run_time
    )


def delivered_consultas_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load records from accepted consultation files into the bronze layer, preserving their notes."""
    snapshot = Snapshot(spark, data_dir)
    return load_delivered(
        snapshot.warehouse, snapshot.raw("deliveries"), CONSULTAS, snapshot.run_time
    )


def delivery_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each feed's schema from its files alone."""
    return infer_feed_schemas(Snapshot(spark, data_dir).raw("deliveries"))


def delivered_members_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the column names of accepted member files, preserving undeclared columns."""
    return conform_members(
        inspect_feeds(Snapshot(spark, data_dir).raw("deliveries"), CERTIFICATES)
    )
