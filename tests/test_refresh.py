"""Tests for the full refresh, individual layer builds and resuming an interrupted run."""

from datetime import date, timedelta

import pytest

from carehouse.extraction.answers import ANSWERS_TABLE
from carehouse.extraction.queries import OFFLINE_MODEL
from carehouse.plans import layers
from carehouse.plans.refresh import daily_refresh, ingest, refresh, resume_refresh
from carehouse.plans.summaries import extraction_contribution, refresh_summary
from carehouse.sources.csv_files import SourceError
from carehouse.sources.schemas import CLAIMS, CONSULTAS
from carehouse.sources.warehouse import MissingTableError
from tests.clinic import RUN_TIME, csv_text, write_clinic_csv
from tests.faults import CountingModel, CrashingWarehouse
from tests.support import assert_same_rows, collect_sorted_rows


def read_all_tables(warehouse):
    return {
        table: collect_sorted_rows(warehouse.read(table))
        for table in warehouse.tables()
    }


def get_table_versions(warehouse):
    return {table: warehouse.version(table) for table in warehouse.tables()}


def test_refresh_builds_all_tables_and_is_idempotent(warehouse, tmp_path):
    sources = write_clinic_csv(tmp_path / "sources")
    result = refresh(warehouse, sources, RUN_TIME)
    assert result.passed and len(result.checks) == 36
    assert sorted(warehouse.tables()) == sorted(layers.ALL_TABLES)
    assert warehouse.read(layers.INFERRED_DIAGNOSIS_FACT).isEmpty()
    fact_df = warehouse.read(layers.INTERACTION_FACT)
    assert collect_sorted_rows(fact_df.select(*fact_df.columns[:6], "day_of_week")) == [
        (1, "SINIESTRO", "abc-00001", 2, 102, date(2024, 3, 1), 5),
        (2, "CONSULTA", "10", 2, 102, date(2024, 3, 3), 0),
        (3, "CONSULTA", "9", 1, 101, date(2024, 3, 3), 0),
        (4, "INICIO_MEMBRESIA", "9", 1, 101, date(2024, 3, 3), 0),
        (5, "SINIESTRO", "abc-00002", 1, 101, None, None),
    ]

    first_run_tables = read_all_tables(warehouse)
    refresh(warehouse, sources, RUN_TIME)
    assert read_all_tables(warehouse) == first_run_tables


def test_resumed_refresh_reuses_run_time_and_skips_completed_tables(
    warehouse, tmp_path
):
    orphan_visit = {"id": 11, "certificate_number": 404}
    sources = write_clinic_csv(tmp_path / "sources", consultas=[orphan_visit])
    with pytest.raises(LookupError):
        resume_refresh(warehouse)
    with pytest.raises(RuntimeError, match="on cue"):
        refresh(
            CrashingWarehouse(warehouse, "dim_members"),
            sources,
            RUN_TIME,
            OFFLINE_MODEL,
        )
    versions_at_crash = get_table_versions(warehouse)
    assert set(versions_at_crash) == {
        *layers.BRONZE_TABLES,
        *layers.SILVER_TABLES,
        layers.INFERRED_DIAGNOSIS_FACT,
        ANSWERS_TABLE,
    }

    result = resume_refresh(warehouse)
    assert [(check.check_name, check.failures) for check in result.failed_checks] == [
        ("relationships", 1)
    ]
    summary = refresh_summary(warehouse, result).select(
        "table_name", "written_by_run", "failed_checks"
    )
    assert_same_rows(
        summary,
        [
            (
                name,
                1 if name in versions_at_crash else 2,
                name == layers.INTERACTION_FACT,
            )
            for name in layers.ALL_TABLES
        ],
    )
    diagnoses_df = warehouse.read("dim_diagnosticos").select(
        "cie10_code", "avg_age_at_diagnosis", "_created_at"
    )
    assert_same_rows(diagnoses_df, [("I10", 75.0, RUN_TIME), ("J06.9", 80.5, RUN_TIME)])
    assert_same_rows(
        extraction_contribution(warehouse), [("I", 1, 1, 1, 1, 0), ("J", 1, 1, 2, 2, 1)]
    )

    final_versions = get_table_versions(warehouse)
    assert versions_at_crash.items() <= final_versions.items()
    resume_refresh(warehouse)
    assert get_table_versions(warehouse) == final_versions


def test_each_layer_requires_upstream_and_writes_only_its_own_tables(
    warehouse, tmp_path, caplog
):
    with pytest.raises(MissingTableError, match="bronze_certificates"):
        layers.build_silver(warehouse, RUN_TIME)
    ingest(warehouse, write_clinic_csv(tmp_path / "sources"), RUN_TIME)
    bronze_versions = get_table_versions(warehouse)
    assert set(bronze_versions) == set(layers.BRONZE_TABLES)
    with pytest.raises(MissingTableError, match="silver_members"):
        layers.build_gold(warehouse, RUN_TIME)

    layers.build_silver(warehouse, RUN_TIME + timedelta(days=365))
    assert "1 of 2 dates in fecha_ocurrido are unreadable" in caplog.text
    assert_same_rows(
        warehouse.read("silver_members").select("age", "_ingested_at"),
        [(76, RUN_TIME), (87, RUN_TIME)],
    )
    assert bronze_versions.items() <= get_table_versions(warehouse).items()
    assert not warehouse.exists("dim_members")


def test_malformed_source_leaves_all_bronze_tables_unchanged(warehouse, tmp_path):
    ingest(warehouse, write_clinic_csv(tmp_path / "good"), RUN_TIME)
    versions_before = get_table_versions(warehouse)
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        ingest(
            warehouse,
            write_clinic_csv(tmp_path / "bad", terms=[{"id": "ten"}]),
            RUN_TIME,
        )
    assert get_table_versions(warehouse) == versions_before


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_export_with_unterminated_quote_fails_load(warehouse, tmp_path, line_end):
    sources = write_clinic_csv(tmp_path / "sources")
    ingest(warehouse, sources, RUN_TIME)
    versions_before = get_table_versions(warehouse)
    # The malformed export is synthetic test data.
    lines = [
        ";".join(CONSULTAS.columns),
        '1;1;;;;"cut off',
        *[f"{row_id};1;;;;nota" for row_id in range(2, 1000)],
    ]
    (tmp_path / "sources" / CONSULTAS.file_name).write_bytes(
        line_end.join(lines).encode()
    )
    for job in (ingest, refresh, daily_refresh):
        with pytest.raises(SourceError, match=CONSULTAS.file_name):
            job(warehouse, sources, RUN_TIME)
    assert get_table_versions(warehouse) == versions_before


def test_daily_refresh_resumes_with_same_quality_gate_and_rejects_empty_export(
    warehouse, tmp_path, caplog
):
    model = CountingModel(tmp_path)
    sources = write_clinic_csv(
        tmp_path / "sources", claims=[{"siniestro": "abc-00003", "cie10": "X99"}]
    )
    with pytest.raises(RuntimeError, match="on cue"):
        daily_refresh(
            CrashingWarehouse(warehouse, "silver_members"),
            sources,
            RUN_TIME,
            model.backend(),
        )
    with pytest.raises(RuntimeError, match="on cue"):
        resume_refresh(CrashingWarehouse(warehouse, "dim_members"), model.backend())
    versions_at_crash = get_table_versions(warehouse)

    result = resume_refresh(warehouse, model.backend())
    assert [stage.status for stage in result.stages] == [
        "passed",
        "warned",
        "passed",
        "passed",
    ] and result.passed
    assert "silver_claims.cie10_code fails relationships 1 times" in caplog.text
    assert len(model.new_calls()) == 1
    final_versions = get_table_versions(warehouse)
    assert (
        versions_at_crash.items() <= final_versions.items()
        and layers.INTERACTION_FACT in final_versions
    )

    (tmp_path / "sources" / CLAIMS.file_name).write_text(csv_text("claims", []))
    result = daily_refresh(warehouse, sources, RUN_TIME, model.backend())
    assert [stage.status for stage in result.stages] == [
        "stopped",
        "skipped",
        "skipped",
        "skipped",
    ]
    assert (
        result.stopped_by
        == resume_refresh(warehouse).stopped_by
        == ["bronze_claims fails not_empty 1 times"]
    )
    assert get_table_versions(warehouse) == final_versions
