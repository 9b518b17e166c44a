"""Silver layer: standardized column names and data types. All bronze rows and lineage columns are preserved."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carehouse.functions.ages import calendar_age
from carehouse.functions.dates import days_between, leading_iso_date, spreadsheet_date
from carehouse.models.bronze import LINEAGE_COLUMNS


def silver_members(certificates: DataFrame, as_of: date) -> DataFrame:
    """Standardize members, computing age from the birth year because the source age is often stale."""
    return certificates.select(
        F.col("id").alias("member_id"),
        F.col("nombre").alias("full_name"),
        "email",
        calendar_age("fecha_nacimiento", as_of).alias("age"),
        F.col("ciudad").alias("city"),
        F.col("fecha_nacimiento").alias("birth_date"),
        F.col("numero_certificado").alias("certificate_number"),
        F.col("sexo").alias("gender"),
        *LINEAGE_COLUMNS,
    )


def silver_terms(terms: DataFrame) -> DataFrame:
    """Standardize coverage periods. Despite its name, the source `certificate_number` contains the member ID."""
    return terms.select(
        F.col("id").alias("term_id"),
        F.col("certificate_number").alias("member_id"),
        F.col("fecha_inicio_vigencia").alias("start_date"),
        F.col("fecha_fin_periodo").alias("end_date"),
        days_between("fecha_inicio_vigencia", "fecha_fin_periodo").alias(
            "duration_days"
        ),
        *LINEAGE_COLUMNS,
    )


def silver_consultas(consultas: DataFrame, *extras) -> DataFrame:
    """Standardize consultations, parsing dates but not notes. The source `certificate_number` is the member ID."""
    return consultas.select(
        F.col("id").alias("consulta_id"),
        F.col("certificate_number").alias("member_id"),
        leading_iso_date(F.col("fecha_consulta")).alias("consultation_date"),
        "specialty",
        F.col("placed_by").alias("doctor_id"),
        F.col("closure").alias("closure_json"),
        *LINEAGE_COLUMNS,
        *extras,
    )


def silver_claims(claims: DataFrame, *extras) -> DataFrame:
    """Standardize claims, parsing dates and omitting amounts. `extras` adds columns derived from the bronze row."""
    return claims.select(
        F.col("siniestro").alias("claim_id"),
        "state",
        F.col("cie10").alias("cie10_code"),
        "diagnosis",
        spreadsheet_date(F.col("fecha_ocurrido")).alias("occurrence_date"),
        spreadsheet_date(F.col("fecha_pago")).alias("payment_date"),
        F.col("causa").alias("cause"),
        F.col("tipo_pago").alias("payment_type"),
        F.col("clasf_prov").alias("provider_classification"),
        F.col("numcertificado").alias("certificate_number"),
        *LINEAGE_COLUMNS,
        *extras,
    )


def silver_diagnosticos(pathologies: DataFrame) -> DataFrame:
    """Standardize the diagnosis catalog's column names, leaving codes unchanged."""
    return pathologies.select(
        F.col("id").alias("diagnosis_id"),
        F.col("code").alias("cie10_code"),
        F.col("name").alias("diagnosis_name"),
        *LINEAGE_COLUMNS,
    )
