"""End-to-end CLI tests, from CSV ingestion to querying warehouse tables."""

from carehouse.cli import main
from tests.clinic import RUN_TIME, delivery, reply, write_clinic_csv
from tests.support import collect_sorted_rows, write_input


def test_build_check_and_query_commands(spark, tmp_path, capsys):
    source_dir = write_clinic_csv(tmp_path / "sources", certificates=[{"id": 3}])
    root = str(tmp_path / "warehouse")
    assert main(["silver", root]) == 2
    assert "bronze_certificates is not in the warehouse" in capsys.readouterr().err
    assert main(["bronze", source_dir, root, "--run-time", "2025-06-01T06:00"]) == 0
    assert main(["silver", root]) == 0
    assert (
        main(
            [
                "extract",
                root,
                "--model",
                "carehouse.extraction.calls:quoted_code_model",
                "--run-no",
                "1",
            ]
        )
        == 0
    )
    assert main(["gold", root]) == 0
    assert main(["check", root, "--select", "fact_*"]) == 0
    assert main(["check", root, "--select", "silver"]) == 1
    assert "certificate_number" in capsys.readouterr().out

    output_path = str(tmp_path / "answer")
    assert (
        main(
            [
                "sql",
                root,
                "SELECT cie10_code, total_patients FROM dim_diagnosticos",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [
        ("I10", 1),
        ("J06.9", 2),
    ]


def test_named_queries_can_be_listed_and_run(spark, sample, capsys):
    assert main(["list"]) == 0
    assert "patient_journey" in capsys.readouterr().out
    assert main(["query", "member_status", sample]) == 0
    assert "active_until" in capsys.readouterr().out


def test_incremental_jobs_update_target_warehouse(warehouse, tmp_path):
    source_dir = write_clinic_csv(tmp_path / "sources")
    inbox = tmp_path / "inbox"
    claim = {"siniestro": "new-00001", "cie10": "I10", "numcertificado": 101}
    incoming_records = {
        "deliveries": [delivery(1, "claims", claim)],
        "certificate_changes": [
            {"change_id": 1, "change_type": "I", "changed_at": RUN_TIME, "id": 3}
        ],
        "consultas": [{"id": 20, "closure": "nota"}],
        "model_replies": [reply(1, 20, None)],
        "claims": [claim],
        "terms": [],
    }
    assert (
        main(["drift", source_dir]) == main(["daily", source_dir, warehouse.root]) == 0
    )
    assert main(["stream-members", str(inbox), warehouse.root]) == 2
    for table, records in incoming_records.items():
        write_input(inbox / table / "0.parquet", table, records)

    for command, inputs, table, expected_count in [
        ("upsert-claims", [inbox / "deliveries"], "silver_current_claims", 3),
        (
            "append-interactions",
            [inbox / "deliveries"],
            "fact_interacciones_clinicas",
            6,
        ),
        ("update", [inbox], "dim_members", 3),
        ("stream-members", [inbox], "member_register", 3),
        ("stream-daily-counts", [inbox], "daily_interactions", 2),
        ("stream-diagnoses", [inbox], "diagnosis_totals", 1),
        ("stream-backlog", [inbox], "unanswered_consultations", 1),
        ("strict-silver", [], "silver_claims", 2),
        ("quarantine-claims", [], "quarantine_claims", 1),
        ("curate", [], "fact_interacciones_clinicas", 4),
    ]:
        assert main([command, *map(str, inputs), warehouse.root]) == 0
        assert warehouse.read(table).count() == expected_count, command
    assert main(["compact", warehouse.root, "member_register"]) == 0
    assert warehouse.version("member_register").changes == []
