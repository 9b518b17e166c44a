"""Test the streaming jobs with restarts, mid-batch crashes, duplicates and late-arriving rows."""

import os
from datetime import date, timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from carehouse.models import silver
from carehouse.models.bronze import with_lineage
from carehouse.models.interactions import union_source_events
from carehouse.plans.increments import REJECTED_FILES
from carehouse.plans.layers import (
    INTERACTION_FACT,
    GOLD_TABLES,
    SILVER_TABLES,
    build_gold,
    build_silver,
    check_warehouse,
    load_bronze,
)
from carehouse.sources.schemas import SOURCES
from carehouse.sources.warehouse import Warehouse
from carehouse.streaming import backlog, bronze, members, summaries, updates
from carehouse.streaming.runner import read_arrivals, read_delivered_files
from tests.clinic import (
    CLINIC_TABLES,
    RUN_TIME,
    make_clinic_sources,
    csv_text,
    delivery,
    reply,
)
from tests.faults import CrashingWarehouse
from tests.support import make_input_df, collect_sorted_rows, write_input


class Inbox:
    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.numbers = count()

    def add(self, table, *records):
        write_input(
            self.folder / table / f"{next(self.numbers)}.parquet", table, records
        )

    def stream(self, table):
        (self.folder / table).mkdir(parents=True, exist_ok=True)
        stream_df = read_arrivals(
            self.spark, str(self.folder / table), table, files_per_batch=1
        )
        return (
            with_lineage(stream_df, table, RUN_TIME) if table in SOURCES else stream_df
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "inbox")


def crash_and_restart(run_stream, warehouse, table):
    """Crash after the batch is written to the table but before Spark commits it, then restart to replay the batch."""
    with pytest.raises(StreamingQueryException, match="on cue"):
        run_stream(CrashingWarehouse(warehouse, table, after_publishing=True))
    run_stream(warehouse)


def test_delivered_files_are_loaded_into_bronze_exactly_once(warehouse, inbox):
    def run_stream(target):
        bronze.load_new_deliveries(target, inbox.stream("deliveries"), RUN_TIME)

    first_delivery = delivery(1, "terms", {"id": 1}, {"id": 1}, name="a.csv")
    inbox.add(
        "deliveries", first_delivery, delivery(2, "claims", {"numcertificado": "x"})
    )
    crash_and_restart(run_stream, warehouse, "bronze_terms")
    inbox.add(
        "deliveries",
        first_delivery | {"file_id": 3},
        delivery(4, "terms", {"id": 2}, name="a.csv"),
    )
    crash_and_restart(run_stream, warehouse, bronze.LOADED_FILES)
    run_stream(warehouse)

    assert collect_sorted_rows(bronze.rows_per_source_file(warehouse)) == [
        ("bronze_terms", "a.csv", 3, 9)
    ]
    assert collect_sorted_rows(
        warehouse.read(REJECTED_FILES).select("file_id", "status")
    ) == [(2, "bad_value"), (3, "repeat")]


def test_file_can_be_reloaded_after_refresh_drops_its_rows(spark, warehouse, inbox):
    def deliver_and_count(file_id):
        inbox.add("deliveries", delivery(file_id, "terms", {"id": 1}, name="a.csv"))
        bronze.load_new_deliveries(warehouse, inbox.stream("deliveries"), RUN_TIME)
        return warehouse.read("bronze_terms").filter("_source_file = 'a.csv'").count()

    assert (deliver_and_count(1), deliver_and_count(2)) == (1, 1)
    load_bronze(warehouse, make_clinic_sources(spark), RUN_TIME)
    assert (deliver_and_count(3), deliver_and_count(4)) == (1, 1)
    assert collect_sorted_rows(
        warehouse.read(REJECTED_FILES).select("file_id", "status")
    ) == [(2, "repeat"), (4, "repeat")]


def test_incremental_updates_match_full_rebuild_and_preserve_unaffected_keys(
    spark, warehouse, inbox, tmp_path
):
    def build_warehouse(target, sources):
        load_bronze(target, sources, RUN_TIME)
        build_silver(target, RUN_TIME)
        build_gold(target, RUN_TIME)

    def run_stream(target):
        updates.update_warehouse(
            target,
            inbox.stream("certificate_changes"),
            inbox.stream("deliveries"),
            RUN_TIME,
        )

    def make_change(change_id, change_type, hour, member):
        return {
            "change_id": change_id,
            "change_type": change_type,
            "changed_at": RUN_TIME + timedelta(hours=hour),
            **member,
        }

    def collect_keys():
        return collect_sorted_rows(
            warehouse.read(INTERACTION_FACT)
            .filter("interaction_key <= 6")
            .select("interaction_key", "interaction_id")
        )

    (ana, _), orphan_claim = CLINIC_TABLES["certificates"], {
        "siniestro": "abc-00003",
        "cie10": "I10",
        "numcertificado": 103,
    }
    build_warehouse(warehouse, make_clinic_sources(spark, claims=[orphan_claim]))
    keys_before = collect_keys()

    renamed_member = ana | {"nombre": "Ana Luz"}
    late_member = {"id": 3, "numero_certificado": 103}
    inbox.add(
        "certificate_changes",
        make_change(1, "U", 5, renamed_member),
        make_change(2, "D", 5, {"id": 2}),
    )
    crash_and_restart(run_stream, warehouse, INTERACTION_FACT)
    inbox.add("certificate_changes", make_change(3, "U", 1, ana))
    visit = {"id": 11, "certificate_number": 3, "closure": "corregida"}
    files = [
        delivery(1, "certificates", late_member),
        delivery(2, "consultas", {"id": 11}, visit, {"closure": "?"}),
    ]
    inbox.add(
        "deliveries",
        *files,
        delivery(3, "terms", *CLINIC_TABLES["terms"]),
        delivery(4, "terms"),
    )
    crash_and_restart(run_stream, warehouse, "silver_consultas")

    rebuilt = Warehouse(spark, tmp_path / "rebuilt")
    source_overrides = {
        "certificates": make_input_df(
            spark, "certificates", [renamed_member, late_member]
        )
    }
    build_warehouse(
        rebuilt,
        make_clinic_sources(spark, claims=[orphan_claim], consultas=[visit])
        | source_overrides,
    )
    for table in (*SILVER_TABLES, *GOLD_TABLES):
        actual, expected = (
            collect_sorted_rows(w.read(table).drop("interaction_key", "_source_file"))
            for w in (warehouse, rebuilt)
        )
        assert actual == expected
    assert collect_keys() == [
        key for key in keys_before if key[1] in ("9", "abc-00002")
    ]
    assert (
        check_warehouse(warehouse, "fact_*")
        .filter("NOT passed AND column_name = 'interaction_key'")
        .isEmpty()
    )
    assert collect_sorted_rows(
        warehouse.read(REJECTED_FILES).select("file_id", "status")
    ) == [(4, "empty")]
    assert (
        warehouse.read("bronze_consultas_updates")
        .filter("_source_file = 'consultas_2.csv'")
        .count()
        == 3
    )


def test_csv_files_are_ingested_regardless_of_modification_time(
    spark, warehouse, tmp_path
):
    folder = tmp_path / "inbox"
    (folder / "consultas").mkdir(parents=True)
    for file_no, mtime in ((1, 2e9), (2, 1e9)):
        file = folder / "consultas" / f"dia {file_no}.csv"
        file.write_bytes(
            csv_text("consultas", [{"id": file_no, "closure": "a;\r\nñ"}]).encode()
        )
        os.utime(file, (mtime, mtime))
        bronze.load_new_deliveries(
            warehouse, read_delivered_files(spark, str(folder)), RUN_TIME
        )
    bronze_df = warehouse.read("bronze_consultas").select(
        "id", "closure", "_source_file"
    )
    assert collect_sorted_rows(bronze_df) == [
        (1, "a;\r\nñ", "dia 1.csv"),
        (2, "a;\r\nñ", "dia 2.csv"),
    ]


def test_late_change_does_not_overwrite_newer_change_or_restore_deleted_member(
    spark, warehouse, inbox
):
    def make_change(change_id, change_type, hour, member_id, name=None):
        changed_at = RUN_TIME + timedelta(hours=hour)
        return {
            "change_id": change_id,
            "change_type": change_type,
            "changed_at": changed_at,
            "id": member_id,
            "nombre": name,
        }

    def run_stream(target):
        members.apply_member_changes(target, inbox.stream("certificate_changes"))

    members.initialize_register(warehouse, make_clinic_sources(spark)["certificates"])
    inbox.add(
        "certificate_changes",
        make_change(1, "D", 5, 1),
        make_change(2, "U", 5, 3, "new"),
    )
    crash_and_restart(run_stream, warehouse, members.REGISTER)
    inbox.add("certificate_changes", make_change(3, "U", 4, 1, "late"))
    inbox.add(
        "certificate_changes",
        make_change(4, "I", 1, 3, "late"),
        make_change(2, "U", 5, 3, "new"),
    )
    run_stream(warehouse)
    current_df = members.current_members(warehouse).select(
        "id", "nombre", "last_change_id"
    )
    assert collect_sorted_rows(current_df) == [(2, "Blas", None), (3, "new", 2)]


def test_daily_counts_detect_duplicate_events_after_batch_replay(warehouse, inbox):
    def run_stream(target):
        events = union_source_events(
            silver.silver_consultas(inbox.stream("consultas")),
            silver.silver_claims(inbox.stream("claims")),
            silver.silver_terms(inbox.stream("terms")),
        )
        summaries.update_daily_interactions(target, events)

    visit = {"id": 1, "fecha_consulta": "2021-01-01"}
    inbox.add("consultas", visit, visit, {"id": 2, "fecha_consulta": "2025-01-01"})
    inbox.add("claims", {})
    crash_and_restart(run_stream, warehouse, summaries.DAILY_INTERACTIONS)
    inbox.add("consultas", visit, visit | {"id": 3})
    inbox.add("claims", {})
    run_stream(warehouse)
    assert collect_sorted_rows(warehouse.read(summaries.DAILY_INTERACTIONS)) == [
        ("CONSULTA", date(2021, 1, 1), 4, 2),
        ("CONSULTA", date(2025, 1, 1), 1, 1),
        ("SINIESTRO", None, 2, 2),
    ]


def test_diagnosis_statistics_count_distinct_patients_across_batches(
    spark, warehouse, inbox
):
    static_dfs = {
        name: with_lineage(df, name, RUN_TIME)
        for name, df in make_clinic_sources(spark).items()
    }
    members_df = silver.silver_members(static_dfs["certificates"], RUN_TIME.date())
    catalog_df = silver.silver_diagnosticos(static_dfs["pathologies"])

    def run_stream(target):
        summaries.update_diagnosis_statistics(
            target, silver.silver_claims(inbox.stream("claims")), members_df, catalog_df
        )

    claim = {"cie10": "I10", "numcertificado": 101, "fecha_ocurrido": "2/2/2024"}
    inbox.add("claims", claim, claim, claim | {"cie10": "X99"})
    crash_and_restart(run_stream, warehouse, summaries.DIAGNOSIS_TOTALS)
    inbox.add(
        "claims",
        claim,
        claim | {"numcertificado": 102},
        {"cie10": "I10", "fecha_ocurrido": "1/1/2020"},
    )
    run_stream(warehouse)
    statistics = summaries.diagnosis_statistics(warehouse)
    assert collect_sorted_rows(statistics) == [
        ("I10", 2, 4, 77.8, date(2020, 1, 1), date(2024, 2, 2))
    ]


def test_answered_note_stays_out_of_backlog_regardless_of_arrival_order(
    warehouse, inbox
):
    def run_stream(target):
        consultas = silver.silver_consultas(inbox.stream("consultas"))
        backlog.update_backlog(target, consultas, inbox.stream("model_replies"))

    def collect_backlog():
        return collect_sorted_rows(
            backlog.read_backlog(warehouse).drop("last_replied_at")
        )

    inbox.add("consultas", {"id": 1, "closure": ""}, {"id": 5})
    inbox.add("model_replies", reply(1, 2, "{}"), reply(3, 3, "?"), reply(6, 5, None))
    crash_and_restart(run_stream, warehouse, backlog.UNANSWERED)
    assert collect_backlog() == [(1, 0, "pending")]

    inbox.add("consultas", {"id": 2, "closure": "a"}, {"id": 3, "closure": "a"})
    inbox.add(
        "model_replies",
        reply(4, 1, "{}"),
        reply(5, 2, None),
        reply(3, 3, "?"),
        reply(2, 3, None),
    )
    run_stream(warehouse)
    assert collect_backlog() == [(3, 2, "unreadable")]
