"""Read-only input data for the job entry points in the `queries` modules.

The input is either a warehouse, whose stored tables are read directly, or a folder of raw tables named
`<table>.parquet`, from which the layers are derived lazily.
"""

import os
from collections.abc import Callable
from datetime import date, datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from carehouse.extraction.backends import RecordedReplies
from carehouse.extraction.inference import fact_diagnoses_inferidos
from carehouse.models import silver
from carehouse.models.bronze import with_lineage
from carehouse.models.claims import claim_payments
from carehouse.models.dimensions import dim_members
from carehouse.models.interactions import (
    attribute_events_to_members,
    union_source_events,
)
from carehouse.operators.frames import repartition_if_small
from carehouse.plans.layers import INTERACTION_FACT, INFERRED_DIAGNOSIS_FACT
from carehouse.sources.schemas import INPUT_TABLES, SOURCES, to_ddl
from carehouse.sources.warehouse import Warehouse

RUN_TIME_SETTING = "spark.carehouse.runTime"
RUN_TIME_VARIABLE = "CAREHOUSE_RUN_TIME"


class Snapshot:
    """The tables under `data_dir` as of the run time.

    The run time is an ISO timestamp from the session config, falling back to the environment, then the current time.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        configured_time = spark.conf.get(RUN_TIME_SETTING, None) or os.environ.get(
            RUN_TIME_VARIABLE
        )
        self.run_time = (
            datetime.fromisoformat(configured_time)
            if configured_time
            else datetime.now(timezone.utc)
        )
        self._given = Warehouse(spark, data_dir)

    @property
    def as_of(self) -> date:
        return self.run_time.date()

    @cached_property
    def warehouse(self) -> Warehouse:
        """A temporary warehouse for query output, so that production tables are never overwritten."""
        return Warehouse.temporary(self.spark)

    def raw(self, name: str) -> DataFrame:
        """Read an input table with its declared columns."""
        if self._given.exists(f"bronze_{name}"):
            return self._given.read(f"bronze_{name}").select(*INPUT_TABLES[name])
        return self.spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
            f"{self._given.root}/{name}.parquet"
        )

    def sources(self, *names: str) -> dict[str, DataFrame]:
        """Read the named sources, or all five by default."""
        return {name: self.raw(name) for name in names or SOURCES}

    def bronze(self, name: str) -> DataFrame:
        source = SOURCES[name]
        return self._table(
            source.bronze_table,
            lambda: with_lineage(self.raw(name), source.file_name, self.run_time),
        )

    def silver_tables(self) -> dict[str, DataFrame]:
        return {
            "silver_members": self.silver_members,
            "silver_terms": self.terms,
            "silver_consultas": self.consultas,
            "silver_claims": self.claims,
            "silver_diagnosticos": self.catalog,
        }

    @cached_property
    def silver_members(self) -> DataFrame:
        return self._table(
            "silver_members",
            lambda: silver.silver_members(self.bronze("certificates"), self.as_of),
        )

    @cached_property
    def terms(self) -> DataFrame:
        return self._table(
            "silver_terms", lambda: silver.silver_terms(self.bronze("terms"))
        )

    @cached_property
    def consultas(self) -> DataFrame:
        return self._table(
            "silver_consultas",
            lambda: silver.silver_consultas(self.bronze("consultas")),
        )

    @cached_property
    def claims(self) -> DataFrame:
        return self._table(
            "silver_claims", lambda: silver.silver_claims(self.bronze("claims"))
        )

    @cached_property
    def catalog(self) -> DataFrame:
        return self._table(
            "silver_diagnosticos",
            lambda: silver.silver_diagnosticos(self.bronze("pathologies")),
        )

    @cached_property
    def members(self) -> DataFrame:
        """The member dimension."""
        return self._table("dim_members", lambda: dim_members(self.silver_members))

    @cached_property
    def notes(self) -> DataFrame:
        """Consultation notes, repartitioned if small to parallelize text processing."""
        return repartition_if_small(
            self.consultas.select("consulta_id", "specialty", "closure_json")
        )

    @cached_property
    def payments(self) -> DataFrame:
        """Silver claims with their amounts."""
        return claim_payments(self.bronze("claims"))

    @cached_property
    def events(self) -> DataFrame:
        return union_source_events(self.consultas, self.claims, self.terms)

    @cached_property
    def timeline(self) -> DataFrame:
        """The interaction fact table, with at least the columns that the journey reports need."""
        return self._table(
            INTERACTION_FACT,
            lambda: attribute_events_to_members(self.events, self.silver_members),
        )

    @cached_property
    def recorded_replies(self) -> RecordedReplies:
        return RecordedReplies(self.raw("model_replies"))

    @cached_property
    def inferred(self) -> DataFrame:
        """The inferred diagnoses, derived from recorded model replies if no stored table exists."""
        return self._table(
            INFERRED_DIAGNOSIS_FACT,
            lambda: fact_diagnoses_inferidos(
                self.consultas, None, self.recorded_replies, self.run_time
            ),
        )

    def _table(self, name: str, derive: Callable[[], DataFrame]) -> DataFrame:
        return self._given.read(name) if self._given.exists(name) else derive()
