"""Coverage, confidence and accuracy reports for diagnosis code extraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carehouse.functions.codes import code_category, is_well_formed, normalize_code
from carehouse.functions.text import words
from carehouse.models.claims import with_catalog_matches
from carehouse.operators.phrases import find_phrases

# The run summary treats confidence above 70 as high, while the quality report's medium band is 50 to 80.
HIGH_CONFIDENCE = 70
MEDIUM_BAND = (50, 80)


def extraction_summary(extractions: DataFrame) -> DataFrame:
    """Return one row with counts of all notes, notes with a code and high-confidence notes."""
    return extractions.agg(
        F.count("*").alias("total_notes"),
        F.count_if(_has_code()).alias("with_code"),
        F.count_if(F.col("confidence_score") > HIGH_CONFIDENCE).alias(
            "high_confidence"
        ),
    )


def extraction_quality(extractions: DataFrame) -> DataFrame:
    """Compute the extraction rate and the confidence distribution of extracted codes per specialty."""
    score = F.when(_has_code(), F.col("confidence_score"))
    low, high = MEDIUM_BAND
    return extractions.groupBy("specialty").agg(
        F.count("*").alias("notes"),
        F.count_if(_has_code()).alias("extracted"),
        (F.count_if(_has_code()) / F.count("*")).alias("extraction_rate"),
        F.avg(score).alias("mean_confidence"),
        F.count_if(score > high).alias("high_band"),
        F.count_if(score.between(low, high)).alias("medium_band"),
        F.count_if(score < low).alias("low_band"),
        F.count_if(_has_code() & score.isNull()).alias("unscored"),
    )


def code_validation(extractions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Classify each extracted code as valid, repairable by normalisation, unknown or malformed."""
    code_stats = (
        extractions.filter(F.isnotnull("extracted_cie10"))
        .groupBy(F.col("extracted_cie10").alias("raw_code"))
        .agg(
            F.count("*").alias("notes"),
            F.count_distinct("member_id").alias("patients"),
            F.avg("confidence_score").alias("mean_confidence"),
        )
    )
    verdict = (
        F.when(F.col("matched_before"), "valid")
        .when(F.col("matched_after"), "repairable")
        .when(is_well_formed(F.col("cie10_code")), "unknown")
        .otherwise("malformed")
    )
    return with_catalog_matches(code_stats, catalog).select(
        F.col("raw_code").alias("extracted_cie10"),
        verdict.alias("verdict"),
        "notes",
        "patients",
        "mean_confidence",
    )


def extraction_accuracy(extractions: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute precision and recall per code category against manual `labels`. The full code must match."""
    is_label = F.col("role") == "label"
    return (
        _compare_with_labels(extractions, labels)
        .unpivot("agree", ["label", "prediction"], "role", "code")
        .filter(F.col("code") != "")
        .groupBy(code_category("code").alias("cie10_category"))
        .agg(
            F.count_if(is_label).alias("labelled"),
            F.count_if(~is_label).alias("predicted"),
            F.count_if(is_label & F.col("agree")).alias("correct"),
        )
        .withColumn("precision_rate", F.try_divide("correct", "predicted"))
        .withColumn("recall_rate", F.try_divide("correct", "labelled"))
    )


def confidence_calibration(extractions: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute accuracy per 10-point confidence bucket, for choosing a confidence threshold."""
    return (
        _compare_with_labels(extractions, labels)
        .filter(F.col("prediction") != "")
        .groupBy(
            (F.floor(F.col("confidence_score") / 10) * 10).alias("confidence_from")
        )
        .agg(
            F.count("*").alias("notes"),
            F.count_if("agree").alias("correct"),
            F.avg("confidence_score").alias("mean_confidence"),
        )
        .withColumn("correct_share", F.col("correct") / F.col("notes"))
    )


def catalog_mentions(consultas: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find the catalog codes whose diagnosis name appears in each note, ignoring case, accents and punctuation.

    No model is required. Negation is not detected, so matches are candidates rather than diagnoses.
    """
    notes = consultas.select("consulta_id", words(F.col("closure_json")).alias("words"))
    names = catalog.filter(F.isnotnull("cie10_code")).select(
        "cie10_code", words(F.col("diagnosis_name")).alias("words")
    )
    return (
        find_phrases(notes, names)
        .groupBy("consulta_id", "cie10_code")
        .agg(F.max("word_count").alias("name_words"))
    )


def _compare_with_labels(extractions: DataFrame, labels: DataFrame) -> DataFrame:
    """Join deduplicated extractions to labels, adding the normalised `label` and `prediction` and an `agree` flag."""
    return (
        extractions.select("consulta_id", "extracted_cie10", "confidence_score")
        .distinct()
        .join(labels, "consulta_id")
        .withColumns(
            {
                "label": normalize_code(F.col("cie10")),
                "prediction": normalize_code(F.col("extracted_cie10")),
            }
        )
        .withColumn("agree", F.col("label") == F.col("prediction"))
    )


def _has_code() -> Column:
    return F.col("extracted_cie10") != ""
