"""Incrementally extract diagnosis codes from silver notes, skipping those that already have a response."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Row

from carehouse.extraction.answers import ExtractionRun
from carehouse.extraction.backends import Backend
from carehouse.extraction.inference import as_inferred_diagnoses, select_notes
from carehouse.extraction.reports import extraction_summary
from carehouse.plans.layers import INFERRED_DIAGNOSIS_FACT
from carehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MAX_ATTEMPTS = 3


def extract_diagnoses(
    warehouse: Warehouse, backend: Backend, run_time: datetime, **notes
) -> Row:
    """Extract diagnoses from new, changed or failed notes, publish the fact table, and return summary counts."""
    return publish_diagnoses(
        warehouse,
        continue_extraction(warehouse, backend, max_attempts=None),
        run_time,
        **notes
    )


def continue_extraction(
    warehouse: Warehouse,
    backend: Backend,
    run_no: int | None = None,
    max_attempts: int | None = MAX_ATTEMPTS,
) -> DataFrame:
    """Make one more attempt for each note without a parsable response, and return all notes with stored responses.

    Idempotent per `run_no`: repeating a completed run is a no-op, and an interrupted run resumes where it stopped.
    """
    catalog = (
        warehouse.read("silver_diagnosticos")
        if warehouse.exists("silver_diagnosticos")
        else None
    )
    return backend.answer(
        select_notes(warehouse.read("silver_consultas")),
        catalog,
        ExtractionRun(warehouse, run_no, max_attempts),
    )


def publish_diagnoses(
    warehouse: Warehouse, extraction_results: DataFrame, run_time: datetime, **notes
) -> Row:
    """Overwrite the inferred diagnosis fact table with the extraction results and return summary counts."""
    inferred = warehouse.replace(
        INFERRED_DIAGNOSIS_FACT,
        as_inferred_diagnoses(extraction_results, run_time),
        **notes
    )
    summary = extraction_summary(inferred).first()
    log.info("coded %d notes: %d with a code, %d with high confidence", *summary)
    return summary
