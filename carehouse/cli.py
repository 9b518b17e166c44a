"""Command-line interface: `python -m carehouse --help`.

A job exits with 1 if a check or quality gate failed, and with 2 if one of its inputs is missing.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from importlib import import_module
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from carehouse.extraction.backends import Backend, LiveModel, RecordedReplies
from carehouse.extraction.calls import CallLimits
from carehouse.models.bronze import with_lineage
from carehouse.models.interactions import union_source_events
from carehouse.plans import curation, extraction, gates, increments, layers, refresh
from carehouse.quality.suite import BUSINESS_RULES, WAREHOUSE_CHECKS
from carehouse.session import build_session
from carehouse.snapshot import RUN_TIME_SETTING
from carehouse.sources.csv_files import SourceError
from carehouse.sources.drift import schema_drift
from carehouse.sources.files import list_names
from carehouse.sources.scratch import materialize
from carehouse.sources.warehouse import MissingTableError, Warehouse
from carehouse.streaming import backlog, members, summaries
from carehouse.streaming.bronze import load_new_deliveries
from carehouse.streaming.runner import read_arrivals, read_delivered_files
from carehouse.streaming.updates import update_warehouse

_QUERY_PACKAGES = (
    "models",
    "plans",
    "sources",
    "quality",
    "extraction",
    "analytics",
    "learning",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("carehouse").setLevel(logging.INFO)
    try:
        succeeded = options.job(options)
    except (MissingTableError, SourceError) as error:
        print(f"carehouse: {error}", file=sys.stderr)
        return 2
    return 1 if succeeded is False else 0


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions defined in all `queries` modules, keyed by name."""
    modules = [
        import_module(f"carehouse.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
    }


def _refresh(options: argparse.Namespace) -> bool:
    """Rebuild all layers from the CSV sources, then run the checks."""
    return refresh.refresh(
        _warehouse(options), options.source_dir, _run_time(options), _backend(options)
    ).passed


def _resume(options: argparse.Namespace) -> bool:
    """Resume an interrupted refresh."""
    return refresh.resume_refresh(_warehouse(options), _backend(options)).passed


def _daily(options: argparse.Namespace) -> bool:
    """Rebuild all layers and code the notes, publishing bronze and gold only if their checks pass."""
    result = refresh.daily_refresh(
        _warehouse(options), options.source_dir, _run_time(options), _backend(options)
    )
    for stage in result.stages:
        print(f"{stage.layer}: {stage.status}", *stage.reasons, sep="\n  ")
    return result.passed


def _drift(options: argparse.Namespace) -> bool:
    """Report schema drift between the CSV sources and their expected schemas."""
    drift_df = schema_drift(build_session(), options.source_dir).filter(
        "verdict != 'ok'"
    )
    drift_df.show(drift_df.count(), truncate=False)
    return drift_df.filter("verdict != 'undeclared'").isEmpty()


def _bronze(options: argparse.Namespace) -> None:
    """Load the CSV sources into bronze only."""
    refresh.ingest(_warehouse(options), options.source_dir, _run_time(options))


def _deliveries(options: argparse.Namespace) -> None:
    """Append the new files under SOURCE_DIR/<feed>/ to bronze, quarantining invalid ones."""
    files_df = read_delivered_files(build_session(), options.source_dir)
    load_new_deliveries(_warehouse(options), files_df, _run_time(options))


def _silver(options: argparse.Namespace) -> None:
    """Rebuild silver from stored bronze."""
    layers.build_silver(_warehouse(options), _run_time(options))


def _gold(options: argparse.Namespace) -> None:
    """Rebuild gold from stored silver."""
    layers.build_gold(_warehouse(options), _run_time(options))


def _strict_silver(options: argparse.Namespace) -> bool:
    """Rebuild silver consultations and claims, writing each table only if all its casts succeed."""
    return (
        gates.build_silver_strictly(_warehouse(options)).filter("NOT written").isEmpty()
    )


def _quarantine_claims(options: argparse.Namespace) -> None:
    """Rebuild silver claims from the valid bronze rows, and quarantine the rest."""
    warehouse = _warehouse(options)
    tables = warehouse.read_all(
        ["bronze_claims", "silver_members", "silver_diagnosticos"]
    )
    gates.quarantine_claims(warehouse, *tables.values())


def _curate(options: argparse.Namespace) -> bool:
    """Rebuild silver and gold, quarantining incomplete, orphan and duplicate rows."""
    result = curation.curate(_warehouse(options), _run_time(options))
    result.report.orderBy("table_name", "outcome").show(
        result.report.count(), truncate=False
    )
    return not result.problems


def _extract(options: argparse.Namespace) -> None:
    """Extract diagnoses from the stored silver notes that have no answer yet."""
    warehouse = _warehouse(options)
    results_df = extraction.continue_extraction(
        warehouse, _backend(options), options.run_no, options.max_attempts
    )
    extraction.publish_diagnoses(warehouse, results_df, _run_time(options))


def _upsert_claims(options: argparse.Namespace) -> None:
    """Upsert delivered claims into the current claims table, initializing it from bronze on the first run."""
    warehouse = _warehouse(options)
    if not warehouse.exists(increments.CURRENT_CLAIMS):
        increments.initialize_current_claims(warehouse, warehouse.read("bronze_claims"))
    increments.upsert_claims(
        warehouse, build_session().read.parquet(options.deliveries), _run_time(options)
    )


def _append_interactions(options: argparse.Namespace) -> None:
    """Append the delivered interactions that are not yet in the fact table."""
    warehouse = _warehouse(options)
    deliveries_df = build_session().read.parquet(options.deliveries)
    increments.append_interactions(
        warehouse, deliveries_df, warehouse.read("silver_members"), _run_time(options)
    )


def _update(options: argparse.Namespace) -> None:
    """Incrementally update silver and gold from INBOX/certificate_changes/ and INBOX/deliveries/."""
    folders = list_names(build_session(), options.inbox)
    streams = [
        _read_inbox(options, name) if name in folders else None
        for name in ("certificate_changes", "deliveries")
    ]
    update_warehouse(_warehouse(options), *streams, _run_time(options))


def _stream_members(options: argparse.Namespace) -> None:
    """Merge new records in INBOX/certificate_changes/ into the member register, initialized from bronze."""
    warehouse = _warehouse(options)
    if not warehouse.exists(members.REGISTER):
        members.initialize_register(warehouse, warehouse.read("bronze_certificates"))
    members.apply_member_changes(warehouse, _read_inbox(options, "certificate_changes"))


def _stream_daily_counts(options: argparse.Namespace) -> None:
    """Update the daily counts from new records in INBOX/consultas/, INBOX/claims/ and INBOX/terms/."""
    events_df = union_source_events(
        *[
            _read_inbox_as_silver(options, source)
            for source in ("consultas", "claims", "terms")
        ]
    )
    summaries.update_daily_interactions(_warehouse(options), events_df)


def _stream_diagnoses(options: argparse.Namespace) -> None:
    """Update the statistics per diagnosis code from new records in INBOX/claims/."""
    warehouse = _warehouse(options)
    static_dfs = warehouse.read_all(["silver_members", "silver_diagnosticos"])
    summaries.update_diagnosis_statistics(
        warehouse, _read_inbox_as_silver(options, "claims"), *static_dfs.values()
    )


def _stream_backlog(options: argparse.Namespace) -> None:
    """Update the backlog of unanswered notes from new records in INBOX/consultas/ and INBOX/model_replies/."""
    notes_df = _read_inbox_as_silver(options, "consultas")
    replies_df = _read_inbox(options, "model_replies")
    backlog.update_backlog(_warehouse(options), notes_df, replies_df)


def _compact(options: argparse.Namespace) -> None:
    """Compact a table by rewriting it with its appends and upserts applied."""
    _warehouse(options).compact(options.table)


def _check(options: argparse.Namespace) -> bool:
    """Run data quality checks on the stored tables."""
    checks = BUSINESS_RULES if options.business_rules else WAREHOUSE_CHECKS
    report_df = materialize(
        layers.check_warehouse(_warehouse(options), options.select, checks)
    )
    report_df.orderBy("table_name", "column_name", "check_name").show(
        len(checks), truncate=False
    )
    return report_df.filter("NOT passed").isEmpty()


def _sql(options: argparse.Namespace) -> None:
    """Run Spark SQL over the stored tables."""
    _warehouse(options).create_views()
    _write_or_show(build_session().sql(options.statement), options)


def _query(options: argparse.Namespace) -> None:
    """Run a named query on a warehouse or a folder of raw Parquet tables."""
    spark = build_session(
        settings=(
            {RUN_TIME_SETTING: options.run_time.isoformat()}
            if options.run_time
            else None
        )
    )
    _write_or_show(named_queries()[options.name](spark, options.data_dir), options)


def _list(options: argparse.Namespace) -> None:
    """List the named queries."""
    for name, function in sorted(named_queries().items()):
        print(f"{name:32} {function.__doc__}")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="carehouse", description="Build, check and query the clinical warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        return subparser

    sources = _parent_parser("source_dir", metavar="SOURCE_DIR")
    deliveries = _parent_parser(
        "deliveries",
        metavar="DELIVERIES",
        help="a Parquet table with one delivered file per row",
    )
    inbox = _parent_parser(
        "inbox",
        metavar="INBOX",
        help="a folder with a subfolder of arriving Parquet files per table",
    )
    warehouse = _parent_parser(
        "warehouse", metavar="WAREHOUSE", help="the warehouse's root folder"
    )
    run_time = _parent_parser(
        "--run-time",
        type=datetime.fromisoformat,
        help="the ISO time for lineage and ages",
    )
    output = _parent_parser(
        "--output", help="a new folder for the whole result, as Parquet"
    )

    add_command(
        "daily", _daily, sources, warehouse, run_time, _backend_options(required=False)
    )
    add_command(
        "refresh",
        _refresh,
        sources,
        warehouse,
        run_time,
        _backend_options(required=False),
    )
    add_command("resume", _resume, warehouse, _backend_options(required=False))
    add_command("drift", _drift, sources)
    add_command("bronze", _bronze, sources, warehouse, run_time)
    add_command("deliveries", _deliveries, sources, warehouse, run_time)
    add_command("silver", _silver, warehouse, run_time)
    add_command("strict-silver", _strict_silver, warehouse)
    add_command("quarantine-claims", _quarantine_claims, warehouse)
    add_command("gold", _gold, warehouse, run_time)
    add_command("curate", _curate, warehouse, run_time)
    add_command("upsert-claims", _upsert_claims, deliveries, warehouse, run_time)
    add_command(
        "append-interactions", _append_interactions, deliveries, warehouse, run_time
    )
    add_command("update", _update, inbox, warehouse, run_time)
    add_command("stream-members", _stream_members, inbox, warehouse)
    add_command("stream-daily-counts", _stream_daily_counts, inbox, warehouse, run_time)
    add_command("stream-diagnoses", _stream_diagnoses, inbox, warehouse, run_time)
    add_command("stream-backlog", _stream_backlog, inbox, warehouse, run_time)
    add_command("compact", _compact, warehouse).add_argument("table", metavar="TABLE")

    extract = add_command(
        "extract", _extract, warehouse, run_time, _backend_options(required=True)
    )
    extract.add_argument(
        "--run-no",
        type=int,
        help="repeat a stopped run's number to skip its failed calls too",
    )
    extract.add_argument(
        "--max-attempts", type=int, help="give up on a note after so many runs"
    )

    check = add_command("check", _check, warehouse)
    check.add_argument(
        "--select", help="a layer, or a pattern of table names such as 'fact_*'"
    )
    check.add_argument(
        "--business-rules",
        action="store_true",
        help="run silver's business rules instead",
    )

    add_command("sql", _sql, warehouse, output).add_argument(
        "statement", metavar="STATEMENT"
    )

    query = add_command("query", _query, run_time, output)
    query.add_argument("name", metavar="NAME", choices=named_queries())
    query.add_argument("data_dir", metavar="DATA_DIR")

    add_command("list", _list)
    return parser


def _parent_parser(name: str, **kwargs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(name, **kwargs)
    return parser


def _backend_options(required: bool) -> argparse.ArgumentParser:
    parser = _parent_parser(
        "--concurrent-calls", type=int, help="for the whole cluster"
    )
    parser.add_argument("--calls-per-minute", type=float, help="for the whole cluster")
    backend_group = parser.add_mutually_exclusive_group(required=required)
    backend_group.add_argument(
        "--model", metavar="MODULE:FUNCTION", help="a function that connects to a model"
    )
    backend_group.add_argument(
        "--replies", metavar="PATH", help="a Parquet log of model calls to use instead"
    )
    return parser


def _warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse)


def _run_time(options: argparse.Namespace) -> datetime:
    return options.run_time or datetime.now(timezone.utc)


def _read_inbox(options: argparse.Namespace, table: str) -> DataFrame:
    if table not in list_names(build_session(), options.inbox):
        raise SourceError(f"{options.inbox} has no folder {table}")
    return read_arrivals(build_session(), f"{options.inbox}/{table}", table)


def _read_inbox_as_silver(options: argparse.Namespace, source: str) -> DataFrame:
    run_time = _run_time(options)
    bronze_df = with_lineage(_read_inbox(options, source), source, run_time)
    return layers.silver_model(layers.BRONZE_TO_SILVER[f"bronze_{source}"], run_time)(
        bronze_df
    )


def _backend(options: argparse.Namespace) -> Backend | None:
    if options.model:
        limits = CallLimits(options.concurrent_calls, options.calls_per_minute)
        return LiveModel(resolve_name(options.model), options.model, limits)
    return (
        RecordedReplies(build_session().read.parquet(options.replies))
        if options.replies
        else None
    )


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show()
