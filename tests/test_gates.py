"""Test the data quality gates and quarantine jobs."""

from dataclasses import astuple

import pyarrow.parquet as pq
import pytest

from carehouse.plans import gates, layers
from carehouse.plans.queries import quality_gate
from carehouse.snapshot import Snapshot
from carehouse.sources.schemas import SOURCES
from carehouse.sources.warehouse import layer_of
from tests.clinic import CLINIC_TABLES, RUN_TIME, make_clinic_sources
from tests.statements import statement
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, write_snapshot


def statuses(outcomes):
    return [outcome.status for outcome in outcomes]


def test_failed_gate_preserves_published_tables(spark, warehouse):
    assert (
        statuses(gates.gated_refresh(warehouse, make_clinic_sources(spark), RUN_TIME))
        == ["passed"] * 3
    )
    fact_version = warehouse.version(layers.INTERACTION_FACT)
    terms_version = warehouse.version("bronze_terms")

    duplicate_key_outcomes = gates.gated_refresh(
        warehouse, make_clinic_sources(spark, terms=CLINIC_TABLES["terms"]), RUN_TIME
    )
    assert statuses(duplicate_key_outcomes) == ["stopped", "skipped", "skipped"]
    assert warehouse.version("bronze_terms") == terms_version

    sources_with_orphan = make_clinic_sources(
        spark, terms=[{"id": 1, "certificate_number": 404}]
    )
    assert statuses(gates.gated_refresh(warehouse, sources_with_orphan, RUN_TIME)) == [
        "passed",
        "passed",
        "stopped",
    ]
    assert warehouse.version(layers.INTERACTION_FACT) == fact_version


def test_silver_failures_only_warn_and_invalid_keys_are_quarantined(
    spark, warehouse, caplog
):
    sources = make_clinic_sources(
        spark, certificates=[{"id": 3}], claims=[{}, CLINIC_TABLES["claims"][0]]
    )
    outcomes = gates.gated_refresh(
        warehouse, gates.quarantine_invalid_keys(warehouse, sources), RUN_TIME
    )
    assert list(map(astuple, outcomes)) == [
        ("bronze", "passed", 0, 0, []),
        (
            "silver",
            "warned",
            1,
            1,
            ["silver_members.certificate_number fails not_null 1 times"],
        ),
        ("gold", "passed", 0, 0, []),
    ]
    assert "silver_members.certificate_number fails not_null" in caplog.text
    assert collect_sorted_rows(
        warehouse.read("quarantine_claims_keys").select("siniestro")
    ) == [("abc-00001",)] * 2 + [(None,)]


@pytest.mark.parametrize("data", ["messy", "empty"])
def test_quality_gate_matches_reference_sql_checks(spark, request, tmp_path, data):
    raw_dir = request.getfixturevalue(data)
    screened_dir = write_snapshot(tmp_path, {})
    for name, source in SOURCES.items():
        valid_table = run_sql(
            f"FROM {name} QUALIFY count({source.key}) OVER (PARTITION BY {source.key}) = 1",
            raw_dir,
        )
        pq.write_table(valid_table, tmp_path / f"{name}.parquet")

    expected = []
    for run_name, data_dir in {"raw": raw_dir, "screened": screened_dir}.items():
        report, can_publish = (
            run_sql(statement("checks_without_extraction"), data_dir).to_pylist(),
            True,
        )
        for layer in ("bronze", "silver", "gold"):
            failures = [
                row["failures"]
                for row in report
                if layer_of(row["table_name"]) == layer and row["failures"]
            ]
            status = (
                "passed"
                if not failures
                else "warned" if layer == "silver" else "stopped"
            )
            outcome = (
                (status, len(failures), sum(failures))
                if can_publish
                else ("skipped", None, None)
            )
            can_publish = can_publish and status != "stopped"
            expected.append((run_name, layer, *outcome, can_publish))
    assert_same_rows(quality_gate(spark, raw_dir), expected)


def test_cast_failure_blocks_only_the_affected_table(spark, warehouse):
    layers.load_bronze(warehouse, make_clinic_sources(spark), RUN_TIME)
    gates.build_silver_strictly(warehouse)
    extra_rows = {
        "claims": [{"numcertificado": 2**31}, {"numcertificado": -(2**31)}],
        "consultas": [{"id": 11}],
    }
    layers.load_bronze(warehouse, make_clinic_sources(spark, **extra_rows), RUN_TIME)
    assert collect_sorted_rows(gates.build_silver_strictly(warehouse)) == [
        ("silver_claims", "numcertificado", 4, 1, "2147483648", False),
        ("silver_consultas", "fecha_consulta", 2, 0, None, True),
    ]
    assert (
        warehouse.read("silver_claims").count(),
        warehouse.read("silver_consultas").count(),
    ) == (2, 3)


def test_every_claim_is_either_accepted_or_quarantined_unmodified(
    spark, warehouse, messy, caplog
):
    snapshot = Snapshot(spark, messy)
    claims_df = snapshot.bronze("claims")
    quarantine_df = gates.quarantine_claims(
        warehouse, claims_df, snapshot.silver_members, snapshot.catalog
    )
    assert quarantine_df.drop("reasons").exceptAll(claims_df).isEmpty()
    assert (
        0
        < warehouse.read("silver_claims").count()
        == claims_df.count() - quarantine_df.count()
    )
    assert all(
        reason in caplog.text
        for reason in ("no_id", "no_date", "unknown_certificate", "unknown_code")
    )
