"""Entry points that run each diagnosis extraction job or report on a `Snapshot` folder."""

from pyspark.sql import DataFrame, SparkSession

from carehouse.extraction import prompts, reports
from carehouse.extraction.backends import LiveModel, RecordedAttempts
from carehouse.extraction.calls import quoted_code_model
from carehouse.extraction.examples import with_examples
from carehouse.extraction.inference import select_notes
from carehouse.extraction.replies import ANSWER_COLUMNS, parse_replies
from carehouse.operators.frames import repartition_if_small
from carehouse.plans.extraction import (
    MAX_ATTEMPTS,
    continue_extraction,
    extract_diagnoses,
)
from carehouse.plans.layers import INFERRED_DIAGNOSIS_FACT
from carehouse.snapshot import Snapshot

OFFLINE_MODEL = LiveModel(quoted_code_model, "the offline quoted-code model")


def diagnosis_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code every note from the log of model replies, and write the inferred-diagnosis fact table."""
    snapshot = Snapshot(spark, data_dir)
    snapshot.warehouse.replace("silver_consultas", snapshot.consultas)
    extract_diagnoses(snapshot.warehouse, snapshot.recorded_replies, snapshot.run_time)
    return snapshot.warehouse.read(INFERRED_DIAGNOSIS_FACT)


def diagnosis_extraction_live_model(
    spark: SparkSession, data_dir: str, model: LiveModel = OFFLINE_MODEL
) -> DataFrame:
    """Send every note to `model`, within its call limits, and write the inferred-diagnosis fact table."""
    snapshot = Snapshot(spark, data_dir)
    snapshot.warehouse.replace_all(
        {
            "silver_consultas": snapshot.consultas,
            "silver_diagnosticos": snapshot.catalog,
        }
    )
    extract_diagnoses(snapshot.warehouse, model, snapshot.run_time)
    return snapshot.warehouse.read(INFERRED_DIAGNOSIS_FACT)


def extraction_local_backend(
    spark: SparkSession, data_dir: str, model: LiveModel = OFFLINE_MODEL
) -> DataFrame:
    """Run `model` on every note and return each call's result, without modifying the warehouse's tables."""
    snapshot = Snapshot(spark, data_dir)
    results_df = model.answer(select_notes(snapshot.consultas), snapshot.catalog)
    return results_df.select(
        "consulta_id", "status", "extracted_cie10", "confidence_score"
    )


def extraction_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the reply log over separate runs, each of which retries only the unanswered notes."""
    snapshot = Snapshot(spark, data_dir)
    snapshot.warehouse.replace("silver_consultas", snapshot.consultas)
    backend = RecordedAttempts(repartition_if_small(snapshot.raw("model_replies")))
    for run_no in range(1, MAX_ATTEMPTS + 1):
        results_df = continue_extraction(snapshot.warehouse, backend, run_no)
    return results_df.select("consulta_id", "attempts", *ANSWER_COLUMNS).distinct()


def catalog_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the block of catalog entries included in every prompt."""
    return prompts.catalog_context(Snapshot(spark, data_dir).catalog)


def extraction_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare one self-contained request per note, for a batch inference service."""
    snapshot = Snapshot(spark, data_dir)
    return prompts.build_coding_requests(
        snapshot.notes, prompts.prompt_context(snapshot.catalog)
    )


def few_shot_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare each note's request with up to three few-shot examples from labeled notes of its specialty."""
    snapshot = Snapshot(spark, data_dir)
    few_shot_df = with_examples(
        select_notes(snapshot.notes), snapshot.raw("note_labels"), snapshot.catalog
    )
    return prompts.build_coding_requests(
        few_shot_df, prompts.prompt_context(snapshot.catalog), "examples"
    ).selectExpr(
        *snapshot.notes.columns,
        "examples.id AS example_ids",
        "examples.code AS example_codes",
        "prompt"
    )


def reply_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the diagnosis, code and confidence from each logged reply."""
    replies_df = Snapshot(spark, data_dir).raw("model_replies")
    return parse_replies(
        replies_df.select("reply_id", "consulta_id", "reply_text").distinct()
    )


def extraction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the notes processed, those with a code and those with high confidence."""
    return reports.extraction_summary(Snapshot(spark, data_dir).inferred)


def extraction_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the extraction rate and the confidence bands of each specialty."""
    return reports.extraction_quality(Snapshot(spark, data_dir).inferred)


def extracted_code_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the model's codes as valid, repairable, unknown or malformed."""
    snapshot = Snapshot(spark, data_dir)
    return reports.code_validation(snapshot.inferred, snapshot.catalog)


def extraction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the model's precision and recall against manually labeled codes."""
    snapshot = Snapshot(spark, data_dir)
    return reports.extraction_accuracy(snapshot.inferred, snapshot.raw("note_labels"))


def extraction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure calibration by comparing the model's reported confidence with its accuracy."""
    snapshot = Snapshot(spark, data_dir)
    return reports.confidence_calibration(
        snapshot.inferred, snapshot.raw("note_labels")
    )


def note_catalog_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every catalog diagnosis mentioned in each note."""
    snapshot = Snapshot(spark, data_dir)
    return reports.catalog_mentions(snapshot.notes, snapshot.catalog)
