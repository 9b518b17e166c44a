"""Build silver and gold layers that pass all data quality checks from a dirty bronze layer."""

import logging
from collections import Counter
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carehouse.extraction.inference import empty_inferred_diagnoses
from carehouse.models.curation import KEPT, split_bronze_tables
from carehouse.operators.frames import create_report_df, union_all
from carehouse.operators.profile import null_cells
from carehouse.plans.layers import (
    SILVER_TO_BRONZE,
    BRONZE_TABLES,
    INTERACTION_FACT,
    star_schema_builders,
)
from carehouse.quality.checks import describe, run_checks
from carehouse.quality.suite import WAREHOUSE_CHECKS
from carehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_REPORT_SCHEMA = (
    "table_name string, outcome string, row_count bigint, null_cells bigint"
)


@dataclass(frozen=True)
class CurationResult:
    """Row and null counts per table and outcome, and any `problems` that blocked publishing."""

    report: DataFrame
    problems: list[str]


def curate(warehouse: Warehouse, run_time: datetime) -> CurationResult:
    """Rebuild silver and the star schema from the bronze rows that `models.curation` accepts.

    Rejected rows go to `quarantine_<silver table>`, and bronze is unchanged. Nothing is published unless row counts
    reconcile and all silver and gold checks pass. Diagnosis statistics count claims only, because stored
    inferred diagnoses may belong to rejected notes; run diagnosis extraction and rebuild gold to include them.
    """
    bronze = warehouse.read_all(BRONZE_TABLES)
    splits = split_bronze_tables(bronze, run_time.date())
    staged_silver = warehouse.stage_all(
        {table: split.kept.drop("source_row") for table, split in splits.items()}
        | {f"quarantine_{table}": split.rejected for table, split in splits.items()}
    )
    tables = warehouse.read_versions(staged_silver)
    staged_gold = warehouse.stage_all(
        star_schema_builders(
            tables, empty_inferred_diagnoses(warehouse.spark), run_time
        )
    )
    tables |= warehouse.read_versions(staged_gold)

    report = [
        row.asDict()
        for row in union_all(
            _count_outcomes(name, rows) for name, rows in tables.items()
        ).collect()
    ]
    check_results = run_checks(
        tables, [check for check in WAREHOUSE_CHECKS if check.table in tables]
    ).collect()
    errors = _find_reconciliation_errors(report, bronze) + [
        describe(result) for result in check_results if not result.passed
    ]
    for error in errors:
        log.error("%s", error)
    if not errors:
        for version in staged_silver + staged_gold:
            warehouse.publish(version)
    return CurationResult(
        create_report_df(warehouse.spark, report, _REPORT_SCHEMA), errors
    )


def _count_outcomes(table: str, rows: DataFrame) -> DataFrame:
    outcome = (
        F.col("outcome") if "outcome" in rows.columns else F.lit(KEPT).alias("outcome")
    )
    grouped = rows.groupBy(
        F.lit(table.removeprefix("quarantine_")).alias("table_name"), outcome
    )
    return grouped.agg(
        F.count("*").alias("row_count"),
        null_cells(rows.drop("outcome", "source_row").columns),
    )


def _find_reconciliation_errors(
    report: list[dict], bronze: dict[str, DataFrame]
) -> list[str]:
    valid_counts = Counter(
        {
            row["table_name"]: row["row_count"]
            for row in report
            if row["outcome"] == KEPT
        }
    )
    errors = [
        f"the kept and quarantined rows of {table} do not add up to {source}"
        for table, source in SILVER_TO_BRONZE.items()
        if sum(row["row_count"] for row in report if row["table_name"] == table)
        != bronze[source].count()
    ]
    if (
        valid_counts[INTERACTION_FACT]
        != valid_counts["silver_terms"]
        + valid_counts["silver_consultas"]
        + valid_counts["silver_claims"]
    ):
        errors.append(
            f"{INTERACTION_FACT} does not have one row per kept term, consultation and claim"
        )
    return errors
