"""Gold layer: member and diagnosis dimensions."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carehouse.functions.ages import age_group
from carehouse.functions.codes import code_category
from carehouse.functions.numbers import zero_if_null
from carehouse.models.bronze import audit_timestamp
from carehouse.operators.frames import union_all
from carehouse.operators.joins import choose_join_hint, lookup_join
from carehouse.operators.ordered import with_row_number

CATALOG_ORDER = ("cie10_code", "diagnosis_name")


def dim_members(members: DataFrame) -> DataFrame:
    """Build the member dimension with age groups, using the member ID as the dimension key."""
    return members.select(
        F.col("member_id").alias("member_key"),
        "member_id",
        "certificate_number",
        "full_name",
        "email",
        "age",
        age_group(F.col("age")).alias("age_group"),
        "birth_date",
        "city",
        "gender",
        "_ingested_at",
    )


def catalog_entries(catalog: DataFrame) -> DataFrame:
    """Return distinct (code, name) pairs with a non-null code. A code with two names yields two entries."""
    return (
        catalog.filter(F.col("cie10_code").isNotNull())
        .select(*CATALOG_ORDER)
        .distinct()
    )


def dim_diagnosticos(
    catalog: DataFrame,
    claims: DataFrame,
    inferred: DataFrame,
    members: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Build the diagnosis dimension: all catalog entries with statistics from claims and inferred diagnoses.

    Codes must match exactly. Ages are as of the run year; see `analytics.diagnoses` for age on the diagnosis date.
    """
    entries = with_row_number(
        catalog_entries(catalog),
        [F.asc_nulls_last(c) for c in CATALOG_ORDER],
        "diagnosis_key",
    )
    return lookup_join(
        entries, _code_statistics(claims, inferred, members), "cie10_code"
    ).select(
        "diagnosis_key",
        "cie10_code",
        "diagnosis_name",
        code_category("cie10_code").alias("cie10_category"),
        zero_if_null("patients").alias("total_patients"),
        zero_if_null("occurrences").alias("total_occurrences"),
        mean_age().alias("avg_age_at_diagnosis"),
        F.col("min_age").alias("min_age_at_diagnosis"),
        F.col("max_age").alias("max_age_at_diagnosis"),
        "first_occurrence_date",
        "last_occurrence_date",
        audit_timestamp(run_time).alias("_created_at"),
    )


def with_holder_statistics(
    certificate_counts: DataFrame, members: DataFrame
) -> DataFrame:
    """Add certificate holder statistics weighted by the `diagnoses` count, pre-aggregating to avoid join fan-out."""
    holder_stats = members.groupBy("certificate_number").agg(
        F.count("member_id").alias("holders"),
        F.sum("age").alias("age_sum"),
        F.count("age").alias("age_count"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
    )
    weighted_cols = {
        "occurrences": "holders",
        "age_sum": "age_sum",
        "age_count": "age_count",
    }
    joined = lookup_join(certificate_counts, holder_stats, "certificate_number")
    return joined.withColumns(
        {
            target: F.col("diagnoses") * F.col(source)
            for target, source in weighted_cols.items()
        }
    )


def merge_statistics() -> list[Column]:
    """Return aggregate expressions that merge partial diagnosis statistics, preserving their schema."""
    return [
        *[F.sum(name).alias(name) for name in ("occurrences", "age_sum", "age_count")],
        *[F.min(name).alias(name) for name in ("min_age", "first_occurrence_date")],
        *[F.max(name).alias(name) for name in ("max_age", "last_occurrence_date")],
    ]


def mean_age() -> Column:
    """Compute the mean age across diagnoses from merged statistics, rounded to one decimal place."""
    return F.round(F.try_divide("age_sum", "age_count"), 1)


def _code_statistics(
    claims: DataFrame, inferred: DataFrame, members: DataFrame
) -> DataFrame:
    def aggregate_diagnoses(df: DataFrame, key_col: str, date_col: str) -> DataFrame:
        return (
            df.filter(F.col("cie10_code").isNotNull())
            .groupBy("cie10_code", key_col)
            .agg(
                F.count("*").alias("diagnoses"),
                F.min(date_col).alias("first_occurrence_date"),
                F.max(date_col).alias("last_occurrence_date"),
            )
        )

    members = members.hint(choose_join_hint(members.count(), "shuffle_hash"))
    claim_stats = with_holder_statistics(
        aggregate_diagnoses(claims, "certificate_number", "occurrence_date"), members
    )

    note_counts = aggregate_diagnoses(
        inferred.withColumnRenamed("extracted_cie10", "cie10_code"),
        "member_id",
        "consultation_date",
    )
    diagnosis_count = F.col("diagnoses")
    age = F.col("age")
    note_stats = lookup_join(
        note_counts,
        members.select("member_id", "certificate_number", "age"),
        "member_id",
    ).withColumns(
        {
            "occurrences": F.when(F.col("member_id").isNotNull(), diagnosis_count),
            "age_sum": diagnosis_count * age,
            "age_count": F.when(age.isNotNull(), diagnosis_count),
            "min_age": age,
            "max_age": age,
        }
    )

    # Each member has one certificate, and a claim counts all of that certificate's holders as patients.
    # Notes therefore add patients only for certificates with no claim for the code.
    patient_count = F.coalesce(F.max("holders"), F.count("member_id")).alias("patients")
    return (
        union_all([claim_stats, note_stats])
        .groupBy("cie10_code", "certificate_number")
        .agg(patient_count, *merge_statistics())
        .groupBy("cie10_code")
        .agg(F.sum("patients").alias("patients"), *merge_statistics())
    )
