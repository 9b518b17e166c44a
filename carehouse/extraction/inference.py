"""Gold fact table of the diagnoses that a model infers from consultation notes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carehouse.extraction.backends import Backend
from carehouse.extraction.replies import CALL_FAILED, OK, UNREADABLE
from carehouse.models.bronze import audit_timestamp
from carehouse.operators.frames import create_report_df
from carehouse.sources.schemas import to_ddl

INFERRED_COLUMNS = {
    "consulta_id": "bigint",
    "member_id": "bigint",
    "consultation_date": "date",
    "specialty": "string",
    "extracted_diagnosis": "string",
    "extracted_cie10": "string",
    "confidence_score": "int",
    "extraction_reasoning": "string",
    "_extracted_at": "timestamp",
}


def select_notes(consultas_df: DataFrame) -> DataFrame:
    """Return the silver consultations with a non-null note, including empty notes."""
    return consultas_df.filter(F.isnotnull("closure_json"))


def fact_diagnoses_inferidos(
    consultas_df: DataFrame,
    catalog_df: DataFrame | None,
    backend: Backend,
    run_time: datetime,
) -> DataFrame:
    """Return one row per consultation with a note, including failed extractions. Codes are not normalized."""
    return as_inferred_diagnoses(
        backend.answer(select_notes(consultas_df), catalog_df), run_time
    )


def as_inferred_diagnoses(results_df: DataFrame, run_time: datetime) -> DataFrame:
    """Map extraction results to the fact schema. `extraction_reasoning` holds the backend name or failure reason."""
    status = F.col("status")
    reasoning = (
        F.when(status == OK, F.concat(F.lit("coded by "), "answered_by"))
        .when(
            status == CALL_FAILED,
            F.concat_ws(": ", F.lit("the call failed"), "error_text"),
        )
        .when(status == UNREADABLE, "the reply was not one JSON object")
        .otherwise("no reply was received")
    )
    audit_columns = {
        "extraction_reasoning": reasoning,
        "_extracted_at": audit_timestamp(run_time),
    }
    return results_df.withColumns(audit_columns).select(*INFERRED_COLUMNS)


def empty_inferred_diagnoses(spark: SparkSession) -> DataFrame:
    """Return an empty fact table, for use before any extraction has run."""
    return create_report_df(spark, [], to_ddl(INFERRED_COLUMNS))
