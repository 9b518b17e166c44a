"""Daily pipeline: CSV sources to bronze, silver, inferred diagnoses and gold, with data quality checks.

`refresh` publishes all tables and then validates them. `daily_refresh` validates each layer first and publishes
according to an error policy. Both checkpoint their progress in the warehouse, so `resume_refresh` can resume
either from stored state alone, without repeating completed steps or successful model calls.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from functools import partial
from uuid import uuid4

from pyspark.sql import Row

from carehouse.extraction.backends import Backend
from carehouse.plans import layers
from carehouse.plans.extraction import extract_diagnoses
from carehouse.plans.gates import Gate, LayerOutcome, run_gated_stages
from carehouse.quality.checks import describe
from carehouse.quality.suite import COMPLETENESS_CHECKS
from carehouse.sources.csv_files import read_sources
from carehouse.sources.files import Journal
from carehouse.sources.warehouse import Builders, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """Check results from a `refresh`. Failed checks do not trigger a rollback."""

    checks: list[Row]

    @property
    def failed_checks(self) -> list[Row]:
        return [check for check in self.checks if not check.passed]

    @property
    def passed(self) -> bool:
        return not self.failed_checks


@dataclass(frozen=True)
class DailyResult:
    """The outcome of each stage of a `daily_refresh`."""

    stages: list[LayerOutcome]

    @property
    def stopped_by(self) -> Sequence[str]:
        """The failed checks that stopped the run, if any."""
        return next((stage.reasons for stage in self.stages if not stage.published), ())

    @property
    def passed(self) -> bool:
        return not self.stopped_by


def ingest(warehouse: Warehouse, source_dir: str, run_time: datetime) -> None:
    """Reload only bronze from the CSV sources. A missing source or a malformed record fails the whole load."""
    layers.load_bronze(warehouse, read_sources(warehouse.spark, source_dir), run_time)


def refresh(
    warehouse: Warehouse,
    source_dir: str,
    run_time: datetime | None = None,
    backend: Backend | None = None,
) -> RefreshResult:
    """Rebuild the warehouse from the CSV sources in `source_dir`. `run_time` defaults to the current time.

    With a `backend`, diagnoses are extracted from clinical notes after silver, so gold includes them in the same run.
    """
    return _publish_then_check(
        warehouse, _create_refresh_plan(source_dir, run_time, backend), backend
    )


def daily_refresh(
    warehouse: Warehouse,
    source_dir: str,
    run_time: datetime | None = None,
    backend: Backend | None = None,
    gate: Gate = Gate(COMPLETENESS_CHECKS),
) -> DailyResult:
    """Like `refresh`, but each layer must pass the quality `gate`, so an empty export never overwrites published tables."""
    plan = _create_refresh_plan(source_dir, run_time, backend) | {
        "gate": gate.to_record(),
        "finished": [],
    }
    return _check_then_publish(warehouse, plan, backend)


def resume_refresh(
    warehouse: Warehouse, backend: Backend | None = None
) -> RefreshResult | DailyResult:
    """Resume the latest refresh with its original sources, run time and gate. If complete, only report its result."""
    plan = _journal(warehouse).latest()
    if plan is None:
        raise LookupError(f"no refresh was ever started on {warehouse.root}")
    execute_plan = _check_then_publish if "gate" in plan else _publish_then_check
    return execute_plan(warehouse, plan | {"run_no": plan["run_no"] + 1}, backend)


def _create_refresh_plan(
    source_dir: str, run_time: datetime | None, backend: Backend | None
) -> dict:
    return {
        "refresh_id": uuid4().hex,
        "source_dir": str(source_dir),
        "run_time": (run_time or datetime.now(timezone.utc)).isoformat(),
        "extracts": backend is not None,
        "run_no": 1,
    }


def _publish_then_check(
    warehouse: Warehouse, plan: dict, backend: Backend | None
) -> RefreshResult:
    """Publish pending tables, then run the checks. Progress is tracked solely by the refresh id in table metadata."""
    _journal(warehouse).append(plan)
    run_time = datetime.fromisoformat(plan["run_time"])
    metadata = {"refresh_id": plan["refresh_id"], "run_no": plan["run_no"]}

    def is_pending(table: str) -> bool:
        return warehouse.notes(table).get("refresh_id") != plan["refresh_id"]

    def publish_pending(builders: Builders) -> None:
        warehouse.replace_all(
            {table: builders[table] for table in filter(is_pending, builders)},
            **metadata,
        )

    if any(map(is_pending, layers.BRONZE_TABLES)):
        publish_pending(
            layers.bronze_builders(
                read_sources(warehouse.spark, plan["source_dir"]), run_time
            )
        )
    with layers.silver_builders(
        warehouse.read_all(layers.BRONZE_TABLES), run_time
    ) as builders:
        publish_pending(builders)
    if plan["extracts"] and is_pending(layers.INFERRED_DIAGNOSIS_FACT):
        _extract(warehouse, backend, run_time, **metadata)
    publish_pending(layers.gold_builders(warehouse, run_time))

    result = RefreshResult(layers.check_warehouse(warehouse).collect())
    for check in result.failed_checks:
        log.warning("%s", describe(check))
    return result


def _check_then_publish(
    warehouse: Warehouse, plan: dict, backend: Backend | None
) -> DailyResult:
    _journal(warehouse).append(plan)
    run_time = datetime.fromisoformat(plan["run_time"])
    load_sources = partial(read_sources, warehouse.spark, plan["source_dir"])
    extract = (
        partial(_extract, warehouse, backend, run_time) if plan["extracts"] else None
    )
    stages = [LayerOutcome(**outcome) for outcome in plan["finished"]]
    for outcome in run_gated_stages(
        warehouse,
        load_sources,
        run_time,
        Gate.from_record(plan["gate"]),
        extract,
        tuple(stages),
    ):
        stages.append(outcome)
        _journal(warehouse).append(plan | {"finished": list(map(asdict, stages))})
    return DailyResult(stages)


def _extract(
    warehouse: Warehouse, backend: Backend | None, run_time: datetime, **notes
) -> None:
    if backend is None:
        raise ValueError(
            "this refresh still has to code the notes, so it needs a backend"
        )
    extract_diagnoses(warehouse, backend, run_time, **notes)


def _journal(warehouse: Warehouse) -> Journal:
    return Journal(warehouse.spark, f"{warehouse.root}/_refreshes")
