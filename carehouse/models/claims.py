"""Further cleaning of spreadsheet claims: amount parsing, code normalization, fuzzy matching and deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carehouse.functions.codes import disease_group, is_well_formed, normalize_code
from carehouse.functions.dates import spreadsheet_date
from carehouse.functions.numbers import spreadsheet_amount
from carehouse.functions.text import fold
from carehouse.models.silver import silver_claims
from carehouse.operators.conform import with_conversions
from carehouse.operators.dedup import keep_first, nulls_last
from carehouse.operators.joins import lookup_join, with_match_flag
from carehouse.operators.similarity import nearest_label
from carehouse.sources.schemas import CLAIMS
from carehouse.sources.scratch import materialize

# Map each typed column to its source column in the spreadsheet.
DATE_COLUMNS = {
    "occurrence_date": "fecha_ocurrido",
    "payment_date": "fecha_pago",
    "first_expense_date": "fecha_primergasto",
    "month_end_date": "mes_cont",
}
AMOUNT_COLUMNS = {
    "incurred": "ocurrido",
    "paid": "pagos",
    "coinsurance": "coaseguro",
    "vat": "ivarec",
    "deductible": "deducible",
}

CORE_CLAIM_COLUMNS = (
    "claim_id",
    "certificate_number",
    "cie10_code",
    "occurrence_date",
    "payment_date",
    "paid",
)


def claim_payments(claims: DataFrame, *extras: Column | str) -> DataFrame:
    """Build the input for cost reports: silver claims with the accounting month and five amount columns."""
    amounts = [
        spreadsheet_amount(F.col(source)).alias(target)
        for target, source in AMOUNT_COLUMNS.items()
    ]
    return silver_claims(
        claims, F.col("cve_mes").alias("accounting_month"), *amounts, *extras
    )


def claims_typed(claims: DataFrame) -> DataFrame:
    """Parse all dates and amounts in bronze claims, listing parse failures in `failed_columns`."""
    date_conversions = {
        target: (source, spreadsheet_date) for target, source in DATE_COLUMNS.items()
    }
    amount_conversions = {
        target: (source, spreadsheet_amount)
        for target, source in AMOUNT_COLUMNS.items()
    }
    typed = with_conversions(claims, date_conversions | amount_conversions)
    return typed.select(
        F.col("siniestro").alias("claim_id"),
        *DATE_COLUMNS,
        *AMOUNT_COLUMNS,
        "failed_columns"
    )


def get_latest_payments(claims: DataFrame) -> DataFrame:
    """Return the latest payment and the source row count for each claim ID in bronze claims.

    Rows with a null ID are dropped. Ties are broken by the raw columns in ascending order, for deterministic results.
    """
    payment_sort_key = -F.unix_date(spreadsheet_date(F.col("fecha_pago")))
    valid_claims = claims.filter(F.isnotnull("siniestro")).withColumn(
        "_age", payment_sort_key
    )
    latest = keep_first(
        valid_claims,
        ["siniestro"],
        nulls_last("_age", *CLAIMS.columns),
        F.count("*").alias("copies"),
    )
    return claim_payments(latest, "copies").select(*CORE_CLAIM_COLUMNS, "copies")


def with_catalog_matches(raw_codes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Normalize each `raw_code` to `cie10_code` and flag catalog matches before and after normalization."""

    def with_normalized_code(df: DataFrame) -> DataFrame:
        return df.withColumn("cie10_code", normalize_code(F.col("raw_code")))

    catalog_codes = with_normalized_code(
        catalog.select(F.col("cie10_code").alias("raw_code"))
    )
    flagged = with_match_flag(
        with_normalized_code(raw_codes), catalog_codes, "raw_code", "matched_before"
    )
    return with_match_flag(flagged, catalog_codes, "cie10_code", "matched_after")


def code_normalization(claims: DataFrame, catalog: DataFrame) -> DataFrame:
    """Report each distinct raw code in silver claims with its normalized form and catalog match flags."""
    code = F.col("cie10_code")
    code_counts = (
        claims.filter(code.isNotNull())
        .groupBy(code.alias("raw_code"))
        .agg(F.count("*").alias("claims"))
    )
    return with_catalog_matches(code_counts, catalog).select(
        "raw_code",
        "cie10_code",
        is_well_formed(code).alias("well_formed"),
        disease_group(code).alias("code_group"),
        "claims",
        "matched_before",
        "matched_after",
    )


def suggest_codes(
    claims: DataFrame, catalog: DataFrame, max_edits: int = 3
) -> DataFrame:
    """Suggest codes for silver claims with no catalog match by fuzzy matching descriptions to catalog names.

    Matching ignores case and accents. The code and distance are null if no name is within `max_edits`.
    """
    description_counts = (
        claims.filter(F.isnotnull("diagnosis"))
        .groupBy("diagnosis", "cie10_code")
        .count()
    )
    unmatched = lookup_join(
        description_counts, catalog.select("cie10_code"), "cie10_code", "left_anti"
    )
    descriptions = materialize(
        unmatched.groupBy("diagnosis")
        .agg(F.sum("count").alias("claims"))
        .withColumn("text", fold(F.col("diagnosis")))
    )
    catalog_names = catalog.dropna(subset=["cie10_code", "diagnosis_name"]).select(
        fold(F.col("diagnosis_name")).alias("text"), F.col("cie10_code").alias("label")
    )
    best_matches = nearest_label(descriptions.select("text"), catalog_names, max_edits)
    return lookup_join(descriptions, best_matches, "text").select(
        "diagnosis", "claims", F.col("label").alias("cie10_code"), "distance"
    )
