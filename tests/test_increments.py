"""Test incremental loads with replayed and out-of-order file deliveries."""

from decimal import Decimal

import pytest

from carehouse.plans import increments, layers
from tests.clinic import RUN_TIME, make_clinic_sources, delivery
from tests.faults import CrashingWarehouse
from tests.support import make_input_df, collect_sorted_rows


def test_rejected_files_are_stored_unmodified_with_rejection_reason(spark, warehouse):
    files = [
        delivery(1, "terms", {"id": 1}),
        delivery(2, "terms", {"id": "one"}),
        delivery(3, "terms"),
    ]
    increments.validate_deliveries(warehouse, make_input_df(spark, "deliveries", files))
    rejected_df = warehouse.read(increments.REJECTED_FILES).select(
        "file_id", "status", "csv_text"
    )
    assert collect_sorted_rows(rejected_df) == [
        (2, "bad_value", files[1]["csv_text"]),
        (3, "empty", files[2]["csv_text"]),
    ]


def test_upsert_handles_crashes_replays_and_out_of_order_deliveries(spark, warehouse):
    def upsert(target_warehouse, *files):
        increments.upsert_claims(
            target_warehouse, make_input_df(spark, "deliveries", files), RUN_TIME
        )

    def read_current_claims():
        return collect_sorted_rows(
            warehouse.read(increments.CURRENT_CLAIMS).select(
                "claim_id", "cie10_code", "paid", "outcome"
            )
        )

    layers.load_bronze(warehouse, make_clinic_sources(spark), RUN_TIME)
    increments.initialize_current_claims(warehouse, warehouse.read("bronze_claims"))
    older_file = delivery(
        1,
        "claims",
        {"siniestro": "abc-00001", "pagos": "1"},
        {"siniestro": "new-00001", "pagos": "2"},
    )
    newer_file = delivery(
        2,
        "claims",
        {"siniestro": "abc-00001", "pagos": "3"},
        {"siniestro": "new-00001", "pagos": "4"},
    )

    rows_before = read_current_claims()
    with pytest.raises(RuntimeError, match="on cue"):
        upsert(CrashingWarehouse(warehouse, increments.CURRENT_CLAIMS), newer_file)
    assert read_current_claims() == rows_before

    for files in ([newer_file], [older_file], [older_file, newer_file]):
        upsert(warehouse, *files)
        assert read_current_claims() == [
            ("abc-00001", None, Decimal(3), "updated"),
            ("abc-00002", "I10", None, "kept"),
            ("new-00001", None, Decimal(4), "inserted"),
        ]


def test_append_continues_surrogate_key_sequence_and_is_idempotent(spark, warehouse):
    layers.load_bronze(warehouse, make_clinic_sources(spark), RUN_TIME)
    layers.build_silver(warehouse, RUN_TIME)
    layers.build_gold(warehouse, RUN_TIME)
    rows_before = collect_sorted_rows(warehouse.read(layers.INTERACTION_FACT))
    new_visit = {
        "id": 11,
        "certificate_number": 2,
        "fecha_consulta": "2001-01-01",
        "closure": "a",
    }
    visits = [{"id": 9}, new_visit, {"id": 11}]
    deliveries_df = make_input_df(
        spark,
        "deliveries",
        [delivery(1, "consultas", *visits), delivery(2, "terms", {"id": 10}, {})],
    )

    def append():
        appended_df = increments.append_interactions(
            warehouse, deliveries_df, warehouse.read("silver_members"), RUN_TIME
        )
        return collect_sorted_rows(
            appended_df.select(
                "interaction_key",
                "interaction_id",
                "certificate_number",
                "closure_json",
                "year",
            )
        )

    assert append() == [(6, "11", 102, "a", 2001), (7, "10", None, None, None)]
    assert append() == []
    rows_after = collect_sorted_rows(warehouse.read(layers.INTERACTION_FACT))
    assert (rows_after[:5], len(rows_after)) == (rows_before, 7)
