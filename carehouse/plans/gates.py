"""Data quality gates that block invalid data from being published at the layer, table or row level."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import partial
from typing import get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carehouse.functions.dates import leading_iso_date
from carehouse.models.silver import silver_claims, silver_consultas
from carehouse.operators.frames import create_report_df
from carehouse.plans.layers import (
    BRONZE_TABLES,
    bronze_builders,
    gold_builders,
    silver_builders,
)
from carehouse.quality.checks import Check, describe, run_checks, get_required_tables
from carehouse.quality.screening import (
    conversion_failures,
    split_by_key_validity,
    with_rejection_reasons,
)
from carehouse.quality.suite import WAREHOUSE_CHECKS, select_checks
from carehouse.session import run_concurrently
from carehouse.sources.schemas import SOURCES
from carehouse.sources.scratch import materialize
from carehouse.sources.warehouse import Builders, Warehouse

log = logging.getLogger(__name__)

PASSED = "passed"
WARNED = "warned"
STOPPED = "stopped"
SKIPPED = "skipped"

# Status assigned to each layer when one of its checks fails.
ERROR_POLICY = {"bronze": STOPPED, "silver": WARNED, "gold": STOPPED}

# Silver table -> (bronze table, model, column whose values must all convert, conversion function).
_STRICT_TABLES = {
    "silver_consultas": (
        "bronze_consultas",
        silver_consultas,
        "fecha_consulta",
        leading_iso_date,
    ),
    "silver_claims": (
        "bronze_claims",
        silver_claims,
        "numcertificado",
        lambda value: value.try_cast("int"),
    ),
}
_STRICT_REPORT_SCHEMA = "table_name string, column_name string, checked bigint, bad_rows bigint, first_bad_value string, written boolean"


@dataclass(frozen=True)
class LayerOutcome:
    """Status and failure `reasons` for one stage of a gated refresh. Counts are None for skipped stages."""

    layer: str
    status: str
    failed_checks: int | None = None
    failures: int | None = None
    reasons: Sequence[str] = ()

    @property
    def published(self) -> bool:
        return self.status in (PASSED, WARNED)


@dataclass(frozen=True)
class Gate:
    """A pre-publish quality gate, defined by any checks beyond the 36 defaults and a per-layer failure policy."""

    added_checks: Sequence[Check] = ()
    policy: Mapping[str, str] = field(default_factory=ERROR_POLICY.copy)

    def admit(
        self, warehouse: Warehouse, layer: str, builders: Builders
    ) -> LayerOutcome:
        """Stage and validate a layer's tables, then publish them unless the policy blocks it (write-audit-publish)."""
        staged = warehouse.stage_all(builders)
        checks = select_checks([*WAREHOUSE_CHECKS, *self.added_checks], layer)
        tables = warehouse.read_all(
            set(get_required_tables(checks)) - set(builders)
        ) | warehouse.read_versions(staged)
        failed_checks = [
            check for check in run_checks(tables, checks).collect() if not check.passed
        ]
        status = self.policy[layer] if failed_checks else PASSED
        reasons = sorted(map(describe, failed_checks))
        outcome = LayerOutcome(
            layer,
            status,
            len(failed_checks),
            sum(check.failures for check in failed_checks),
            reasons,
        )
        for reason in reasons:
            log.log(
                logging.WARNING if outcome.published else logging.ERROR, "%s", reason
            )
        if outcome.published:
            for version in staged:
                warehouse.publish(version)
        return outcome

    def to_record(self) -> dict:
        """Serialize the gate to a JSON-compatible dict, so a resumed refresh runs the same checks."""
        return {
            "policy": dict(self.policy),
            "checks": [[type(c).__name__, asdict(c)] for c in self.added_checks],
        }

    @classmethod
    def from_record(cls, record: dict) -> "Gate":
        check_types = {
            check_type.__name__: check_type for check_type in get_args(Check)
        }
        return cls(
            [
                check_types[type_name](**fields)
                for type_name, fields in record["checks"]
            ],
            record["policy"],
        )


def gated_refresh(
    warehouse: Warehouse,
    sources: Mapping[str, DataFrame],
    run_time: datetime,
    gate: Gate = Gate(),
) -> list[LayerOutcome]:
    """Refresh from DataFrames, validating each layer first. See `plans.refresh` for the resumable daily job."""
    return list(run_gated_stages(warehouse, lambda: sources, run_time, gate))


def run_gated_stages(
    warehouse: Warehouse,
    read_sources: Callable[[], Mapping[str, DataFrame]],
    run_time: datetime,
    gate: Gate,
    extract: Callable[[], object] | None = None,
    completed: Sequence[LayerOutcome] = (),
) -> Iterator[LayerOutcome]:
    """Run bronze, silver, `extract` if given, and gold, resuming after `completed` stages and yielding each outcome.

    If a layer is stopped, its published tables stay unchanged and all downstream stages are skipped.
    """

    def bronze() -> LayerOutcome:
        return gate.admit(
            warehouse, "bronze", bronze_builders(read_sources(), run_time)
        )

    def silver() -> LayerOutcome:
        with silver_builders(warehouse.read_all(BRONZE_TABLES), run_time) as builders:
            return gate.admit(warehouse, "silver", builders)

    def extraction() -> LayerOutcome:
        extract()
        return LayerOutcome("extraction", PASSED, 0, 0)

    def gold() -> LayerOutcome:
        return gate.admit(warehouse, "gold", gold_builders(warehouse, run_time))

    stages = [bronze, silver, extraction, gold] if extract else [bronze, silver, gold]
    upstream_published = all(outcome.published for outcome in completed)
    for stage in stages[len(completed) :]:
        outcome = (
            stage() if upstream_published else LayerOutcome(stage.__name__, SKIPPED)
        )
        upstream_published = outcome.published
        yield outcome


def quarantine_invalid_keys(
    warehouse: Warehouse, sources: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write rows with null or duplicate keys to `quarantine_<source>_keys` and return each source's valid rows."""

    def validate_keys(name: str) -> DataFrame:
        valid, rejected = split_by_key_validity(sources[name], SOURCES[name].key)
        warehouse.replace(f"quarantine_{name}_keys", rejected)
        return valid

    return run_concurrently(
        warehouse.spark, {name: partial(validate_keys, name) for name in sources}
    )


def build_silver_strictly(warehouse: Warehouse) -> DataFrame:
    """Overwrite silver consultations and claims, each only if it has no conversion failures, and report on both.

    A single unparsable consultation date, or a certificate number that overflows a 32-bit int, blocks that table.
    """

    def validate_and_write(table: str) -> dict:
        bronze_table, model, column, convert = _STRICT_TABLES[table]
        bronze = warehouse.read(bronze_table)
        failure_stats = conversion_failures(bronze, column, convert).first()
        if failure_stats.bad_rows:
            log.warning(
                "%s is blocked: %d values of %s do not convert",
                table,
                failure_stats.bad_rows,
                column,
            )
        else:
            warehouse.replace(table, model(bronze))
        return {
            "table_name": table,
            **failure_stats.asDict(),
            "written": not failure_stats.bad_rows,
        }

    outcomes = run_concurrently(
        warehouse.spark,
        {table: partial(validate_and_write, table) for table in _STRICT_TABLES},
    )
    return create_report_df(warehouse.spark, outcomes.values(), _STRICT_REPORT_SCHEMA)


def quarantine_claims(
    warehouse: Warehouse, claims: DataFrame, members: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Write valid bronze claims to `silver_claims` and full rejected rows to `quarantine_claims`; return the latter."""
    validated = materialize(with_rejection_reasons(claims, members, catalog))
    valid = validated.filter("reasons = ''")
    rejected = validated.filter("reasons != ''")
    warehouse.replace_all(
        {"quarantine_claims": rejected, "silver_claims": silver_claims(valid)}
    )
    quarantine = warehouse.read("quarantine_claims")
    reasons = quarantine.select(F.explode(F.split("reasons", ",")).alias("reason"))
    for reason, row_count in sorted(reasons.groupBy("reason").count().collect()):
        log.warning("%d claims are quarantined for %s", row_count, reason)
    return quarantine
