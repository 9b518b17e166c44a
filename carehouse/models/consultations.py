"""Cleaning of silver consultations: JSON note parsing and visit deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carehouse.functions.json_text import (
    as_number_text,
    as_object,
    as_string,
    as_strings,
    parse_object,
    value_at,
)

VISIT_KEY = ("member_id", "consultation_date", "specialty", "doctor_id")


def parse_closure_fields(consultas: DataFrame) -> DataFrame:
    """Extract fields from the JSON notes written by the new system. Free-text and missing notes yield nulls."""
    note, vital_signs = F.col("note"), F.col("signs")
    parsed = consultas.withColumn("note", parse_object(F.col("closure_json")))
    note_format = (
        F.when(F.isnull("closure_json"), "none")
        .when(note.isNull(), "text")
        .otherwise("json")
    )
    return parsed.withColumn("signs", as_object(value_at(note, "signos"))).select(
        "consulta_id",
        note_format.alias("note_format"),
        as_string(value_at(note, "motivo")).alias("reason"),
        as_string(value_at(note, "diagnostico")).alias("diagnosis"),
        as_string(value_at(note, "plan")).alias("care_plan"),
        as_number_text(value_at(vital_signs, "sistolica"))
        .cast("double")
        .alias("systolic"),
        as_number_text(value_at(vital_signs, "peso_kg"))
        .cast("double")
        .alias("weight_kg"),
        as_strings(value_at(note, "medicamentos")).alias("medications"),
    )


def deduplicate_visits(consultas: DataFrame) -> DataFrame:
    """Deduplicate visits by member, date, specialty and doctor, regardless of consultation ID.

    Prefer rows with a note, then the lowest ID. Rows with a null member ID or date are dropped.
    """
    preferred_row = F.min(
        F.struct(F.isnull("closure_json"), "consulta_id", "closure_json")
    )
    return (
        consultas.groupBy(*VISIT_KEY)
        .agg(
            preferred_row.alias("best"),
            F.count("*").alias("copies"),
            F.count_distinct("consulta_id").alias("distinct_ids"),
        )
        .filter(F.isnotnull("member_id") & F.isnotnull("consultation_date"))
        .select(
            *VISIT_KEY,
            "best.consulta_id",
            "best.closure_json",
            "copies",
            "distinct_ids"
        )
    )
