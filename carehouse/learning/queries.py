"""Entry points that train and apply each model on a `Snapshot` folder."""

from pyspark.sql import DataFrame, SparkSession

from carehouse.learning import claim_risk, forecast, note_coder, segments
from carehouse.snapshot import Snapshot


def note_code_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on manually labelled notes, then predict a code for every note without an external model."""
    data = Snapshot(spark, data_dir)
    return note_coder.code_notes(data.warehouse, data.notes, data.raw("note_labels"))


def member_claim_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each member's claim risk for the run year, using features known before that year."""
    data = Snapshot(spark, data_dir)
    features = claim_risk.risk_features(
        data.silver_members, data.terms, data.consultas, data.claims, data.as_of.year
    )
    return claim_risk.train_and_score_members(data.warehouse, features)


def member_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster members into five segments by age and healthcare utilisation."""
    data = Snapshot(spark, data_dir)
    return segments.segment_members(
        segments.member_utilization(data.silver_members, data.consultas, data.payments)
    )


def consultation_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each specialty's daily consultations for the 90 days after the run date."""
    data = Snapshot(spark, data_dir)
    return forecast.forecast_consultations(data.consultas, data.as_of)
