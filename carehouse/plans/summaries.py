"""Summary reports on warehouse contents after a job."""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carehouse.functions.numbers import zero_if_null
from carehouse.operators.joins import lookup_join
from carehouse.operators.profile import profile_tables
from carehouse.plans.layers import ALL_TABLES, INFERRED_DIAGNOSIS_FACT
from carehouse.plans.refresh import RefreshResult
from carehouse.sources.warehouse import Warehouse, layer_of


def refresh_summary(warehouse: Warehouse, result: RefreshResult) -> DataFrame:
    """Return each table's layer, its row, null and failed check counts, and the refresh run that wrote it."""
    failed_check_counts = Counter(check.table_name for check in result.failed_checks)
    return profile_tables(warehouse.read_all(ALL_TABLES)).select(
        "table_name",
        _lookup_by_table_name({table: layer_of(table) for table in ALL_TABLES}).alias(
            "layer"
        ),
        "row_count",
        "null_cells",
        _lookup_by_table_name(
            {table: failed_check_counts[table] for table in ALL_TABLES}
        )
        .cast("bigint")
        .alias("failed_checks"),
        _lookup_by_table_name(
            {table: warehouse.notes(table).get("run_no") for table in ALL_TABLES}
        ).alias("written_by_run"),
    )


def extraction_contribution(warehouse: Warehouse) -> DataFrame:
    """Return diagnosis dimension totals and the occurrences inferred from clinical notes, by code category."""
    inferred_counts = (
        warehouse.read(INFERRED_DIAGNOSIS_FACT)
        .groupBy(F.col("extracted_cie10").alias("cie10_code"))
        .agg(F.count("member_id").alias("inferred"))
    )
    return (
        lookup_join(warehouse.read("dim_diagnosticos"), inferred_counts, "cie10_code")
        .groupBy("cie10_category")
        .agg(
            F.count("*").alias("catalog_rows"),
            F.count_if(F.col("total_occurrences") > 0).alias("used_rows"),
            F.sum("total_patients").alias("patient_sum"),
            F.sum("total_occurrences").alias("occurrence_sum"),
            zero_if_null(F.sum("inferred")).alias("inferred_sum"),
        )
    )


def _lookup_by_table_name(values_by_table: Mapping[str, object]) -> Column:
    return F.create_map(
        *[F.lit(item) for entry in values_by_table.items() for item in entry]
    )[F.col("table_name")]
