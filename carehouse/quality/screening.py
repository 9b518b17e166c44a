"""Identify invalid rows and values that should not be promoted to the next layer."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carehouse.functions.codes import normalize_code
from carehouse.functions.dates import spreadsheet_date
from carehouse.operators.joins import sparse_lookup_join, with_match_flag
from carehouse.sources.scratch import materialize


def split_by_key_validity(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid (unique, non-null key) and invalid. All rows sharing a duplicate key are invalid."""
    invalid_keys = materialize(
        rows.groupBy(key)
        .count()
        .filter(F.isnull(key) | (F.col("count") > 1))
        .select(key)
    )
    valid_df, invalid_df = (
        sparse_lookup_join(rows, invalid_keys, [key], how, match_nulls=True)
        for how in ("left_anti", "left_semi")
    )
    return valid_df, invalid_df


def conversion_failures(
    rows: DataFrame, column: str, convert: Callable[[Column], Column]
) -> DataFrame:
    """Return one row with the non-null count, how many values `convert` turns to null, and the smallest such value."""
    value = F.col(column)
    checked_df = rows.filter(value.isNotNull()).select(
        F.when(convert(value).isNull(), value.cast("string")).alias("bad")
    )
    return checked_df.agg(
        F.lit(column).alias("column_name"),
        F.count("*").alias("checked"),
        F.count("bad").alias("bad_rows"),
        F.min("bad").alias("first_bad_value"),
    )


def with_rejection_reasons(
    claims: DataFrame, members: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Add a `reasons` column to bronze claims with comma-separated rejection reasons, or '' for valid rows."""
    certificate_numbers = members.select(
        F.col("certificate_number").alias("numcertificado")
    )
    catalog_codes = catalog.select(normalize_code(F.col("cie10_code")).alias("_code"))
    flagged_df = with_match_flag(
        claims, certificate_numbers, "numcertificado", "_has_holder"
    )
    flagged_df = with_match_flag(
        flagged_df.withColumn("_code", normalize_code(F.col("cie10"))),
        catalog_codes,
        "_code",
        "_is_listed",
    )
    rejection_rules = {
        "no_id": F.isnull("siniestro"),
        "no_date": spreadsheet_date(F.col("fecha_ocurrido")).isNull(),
        "unknown_certificate": ~F.col("_has_holder"),
        "unknown_code": F.isnotnull("cie10") & ~F.col("_is_listed"),
    }
    reasons = F.concat_ws(
        ",",
        *[F.when(condition, reason) for reason, condition in rejection_rules.items()]
    )
    return flagged_df.withColumn("reasons", reasons).drop(
        "_code", "_has_holder", "_is_listed"
    )
