"""Build each warehouse layer from the stored upstream layer, and run data quality checks on stored tables."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from carehouse.extraction.inference import empty_inferred_diagnoses
from carehouse.models import silver
from carehouse.models.bronze import with_lineage
from carehouse.models.dimensions import dim_diagnosticos, dim_members
from carehouse.models.interactions import (
    fact_interacciones_clinicas,
    union_source_events,
)
from carehouse.quality.checks import Check, run_checks, get_required_tables
from carehouse.quality.suite import WAREHOUSE_CHECKS, select_checks
from carehouse.sources.schemas import SOURCES
from carehouse.sources.warehouse import Builders, Warehouse

log = logging.getLogger(__name__)

INTERACTION_FACT = "fact_interacciones_clinicas"
INFERRED_DIAGNOSIS_FACT = "fact_diagnoses_inferidos"

BRONZE_TABLES = tuple(source.bronze_table for source in SOURCES.values())
SILVER_TABLES = (
    "silver_members",
    "silver_terms",
    "silver_consultas",
    "silver_claims",
    "silver_diagnosticos",
)
GOLD_TABLES = (
    "dim_members",
    INTERACTION_FACT,
    INFERRED_DIAGNOSIS_FACT,
    "dim_diagnosticos",
)
ALL_TABLES = BRONZE_TABLES + SILVER_TABLES + GOLD_TABLES

BRONZE_TO_SILVER = dict(zip(BRONZE_TABLES, SILVER_TABLES))
SILVER_TO_BRONZE = dict(zip(SILVER_TABLES, BRONZE_TABLES))

# For each silver table, maps raw date string columns to their parsed date columns.
_PARSED_DATES = {
    "silver_consultas": {"fecha_consulta": "consultation_date"},
    "silver_claims": {
        "fecha_ocurrido": "occurrence_date",
        "fecha_pago": "payment_date",
    },
}


def load_bronze(
    warehouse: Warehouse, sources: Mapping[str, DataFrame], run_time: datetime
) -> None:
    """Overwrite the bronze table of each given source. Other layers are unchanged."""
    warehouse.replace_all(bronze_builders(sources, run_time))


def build_silver(warehouse: Warehouse, run_time: datetime) -> None:
    """Rebuild the five silver tables from stored bronze, preserving its lineage."""
    with silver_builders(warehouse.read_all(BRONZE_TABLES), run_time) as builders:
        warehouse.replace_all(builders)


def build_gold(warehouse: Warehouse, run_time: datetime) -> None:
    """Rebuild the star schema from stored silver. Existing inferred diagnoses are read but not modified."""
    warehouse.replace_all(gold_builders(warehouse, run_time))


def check_warehouse(
    warehouse: Warehouse,
    selector: str | None = None,
    checks: Sequence[Check] = WAREHOUSE_CHECKS,
) -> DataFrame:
    """Run data quality checks on the stored tables, optionally filtered by layer or table name pattern."""
    selected_checks = select_checks(checks, selector)
    return run_checks(
        warehouse.read_all(get_required_tables(selected_checks)), selected_checks
    )


def bronze_builders(sources: Mapping[str, DataFrame], run_time: datetime) -> Builders:
    """Return a builder for each source's bronze table."""
    return {
        SOURCES[name].bronze_table: with_lineage(df, SOURCES[name].file_name, run_time)
        for name, df in sources.items()
    }


def silver_model(table: str, run_time: datetime) -> Callable[..., DataFrame]:
    """Return the bronze-to-silver transformation for the given silver table."""
    return {
        "silver_members": partial(silver.silver_members, as_of=run_time.date()),
        "silver_terms": silver.silver_terms,
        "silver_consultas": silver.silver_consultas,
        "silver_claims": silver.silver_claims,
        "silver_diagnosticos": silver.silver_diagnosticos,
    }[table]


@contextmanager
def silver_builders(
    bronze: Mapping[str, DataFrame], run_time: datetime
) -> Iterator[Builders]:
    """Yield a silver builder for each bronze table. Any DataFrame built must be written inside the `with` block.

    Unparseable dates are counted during the write and logged when the block exits.
    """
    observations = []

    def build_table(table: str) -> DataFrame:
        date_columns = _PARSED_DATES.get(table, {})
        df = silver_model(table, run_time)(
            bronze[SILVER_TO_BRONZE[table]], *date_columns
        )
        if not date_columns:
            return df
        observations.append(observation := Observation())
        count_exprs = [
            F.count(column).alias(column)
            for pair in date_columns.items()
            for column in pair
        ]
        return df.observe(observation, *count_exprs).drop(*date_columns)

    yield {
        BRONZE_TO_SILVER[table]: partial(build_table, BRONZE_TO_SILVER[table])
        for table in bronze
    }
    non_null_counts = {
        column: count
        for observation in observations
        for column, count in observation.get.items()
    }
    for date_columns in _PARSED_DATES.values():
        for raw, parsed in date_columns.items():
            if non_null_counts.get(raw) != non_null_counts.get(parsed):
                log.warning(
                    "%d of %d dates in %s are unreadable",
                    non_null_counts[raw] - non_null_counts[parsed],
                    non_null_counts[raw],
                    raw,
                )


def gold_builders(warehouse: Warehouse, run_time: datetime) -> Builders:
    """Return gold builders based on stored silver, plus an empty inferred diagnoses table if none exists."""
    silver_tables = warehouse.read_all(SILVER_TABLES)
    if warehouse.exists(INFERRED_DIAGNOSIS_FACT):
        return star_schema_builders(
            silver_tables, warehouse.read(INFERRED_DIAGNOSIS_FACT), run_time
        )
    inferred_df = empty_inferred_diagnoses(warehouse.spark)
    return {
        **star_schema_builders(silver_tables, inferred_df, run_time),
        INFERRED_DIAGNOSIS_FACT: inferred_df,
    }


def star_schema_builders(
    silver_tables: Mapping[str, DataFrame], inferred_df: DataFrame, run_time: datetime
) -> Builders:
    """Return builders for the interaction fact table and the two dimension tables."""
    members, terms, consultas, claims, catalog = (
        silver_tables[table] for table in SILVER_TABLES
    )
    return {
        "dim_members": lambda: dim_members(members),
        INTERACTION_FACT: lambda: fact_interacciones_clinicas(
            union_source_events(consultas, claims, terms), members
        ),
        "dim_diagnosticos": lambda: dim_diagnosticos(
            catalog, claims, inferred_df, members, run_time
        ),
    }
