"""Tests for curation against a row-by-row Python reference implementation of its rules."""

from collections import Counter

import pytest

from carehouse.plans import layers
from carehouse.plans.curation import curate
from carehouse.snapshot import Snapshot
from carehouse.sources.schemas import CLAIMS
from tests.clinic import CLINIC_TABLES, RUN_TIME, make_clinic_sources
from tests.statements import statement
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def smallest(row):
    return [(value is None, value) for value in row.values()]


def classify_rows(
    rows, required_columns, business_key, has_parent=lambda row: True, sort_key=smallest
):
    """Return (row, outcome) pairs, labeling each row as incomplete, orphan, duplicate or kept."""
    incomplete = [
        row for row in rows if any(row[name] is None for name in required_columns)
    ]
    complete = [
        row for row in rows if all(row[name] is not None for name in required_columns)
    ]
    outcomes = [(row, "incomplete") for row in incomplete] + [
        (row, "orphan") for row in complete if not has_parent(row)
    ]
    remaining = list(filter(has_parent, complete))
    for key_columns, order_by in (
        (business_key, sort_key),
        (list(rows[0])[:1] if rows else [], smallest),
    ):
        first_by_key = {}
        for row in sorted(remaining, key=order_by):
            if (
                first_by_key.setdefault(tuple(row[name] for name in key_columns), row)
                is not row
            ):
                outcomes.append((row, "duplicate"))
        remaining = list(first_by_key.values())
    return outcomes + [(row, "kept") for row in remaining]


def expected_outcomes(data_dir):
    def query_rows(name):
        return run_sql(statement(name), data_dir).to_pylist()

    members = classify_rows(
        query_rows("silver_members"),
        ["member_id", "certificate_number"],
        ["certificate_number"],
    )
    member_by_certificate = {
        row["certificate_number"]: row["member_id"]
        for row, outcome in members
        if outcome == "kept"
    }
    canonical_ids = {
        row["member_id"]: member_by_certificate.get(
            row["certificate_number"], row["member_id"]
        )
        for row, _ in members
    }

    def classify_child_table(name, date_column, extra_key_columns, sort_key=smallest):
        remapped = [
            row | {"member_id": canonical_ids.get(row["member_id"], row["member_id"])}
            for row in query_rows(name)
        ]
        key_columns = ["member_id", date_column]
        valid_ids = set(member_by_certificate.values())
        return classify_rows(
            remapped,
            key_columns,
            key_columns + extra_key_columns,
            lambda row: row["member_id"] in valid_ids,
            sort_key,
        )

    def has_note_first(row):
        return (
            row["closure_json"] is None,
            row["consulta_id"],
            row["closure_json"] or "",
        )

    def latest_payment_first(row):
        payment_date = row["payment_date"]
        return (
            payment_date is None,
            -payment_date.toordinal() if payment_date else 0,
            smallest(row["source_row"]),
        )

    select_with_source = f"SELECT claim_id, struct_pack({', '.join(CLAIMS.columns)}) AS source_row, state,"
    claims = run_sql(
        statement("silver_claims").replace(
            "SELECT claim_id, state,", select_with_source
        ),
        data_dir,
    ).to_pylist()
    required_columns = ["claim_id", "certificate_number", "occurrence_date"]
    visit_columns = ["specialty", "doctor_id"]
    return {
        "silver_members": members,
        "silver_terms": classify_child_table("silver_terms", "start_date", []),
        "silver_consultas": classify_child_table(
            "silver_consultas", "consultation_date", visit_columns, has_note_first
        ),
        "silver_claims": classify_rows(
            claims,
            required_columns,
            ["claim_id"],
            lambda c: c["certificate_number"] in member_by_certificate,
            latest_payment_first,
        ),
        "silver_diagnosticos": classify_rows(
            query_rows("silver_diagnosticos"),
            ["cie10_code", "diagnosis_name"],
            ["cie10_code"],
        ),
    }


@pytest.mark.parametrize("data", ["messy", "empty", "sample"])
def test_curated_and_quarantined_rows_match_reference_and_checks_pass(
    spark, warehouse, request, data
):
    data_dir = request.getfixturevalue(data)
    snapshot = Snapshot(spark, data_dir)
    layers.load_bronze(warehouse, snapshot.sources(), snapshot.run_time)
    bronze_versions = [warehouse.version(table) for table in layers.BRONZE_TABLES]
    result = curate(warehouse, snapshot.run_time)
    assert result.problems == []
    assert [
        warehouse.version(table) for table in layers.BRONZE_TABLES
    ] == bronze_versions

    row_counts, null_counts = Counter(), Counter()
    for table, outcomes in expected_outcomes(data_dir).items():
        curated_df = warehouse.read(table)
        combined_df = curated_df.selectExpr("*", "'kept' AS outcome").union(
            warehouse.read(f"quarantine_{table}").drop("source_row")
        )
        expected = [
            (*[row[name] for name in curated_df.columns], outcome)
            for row, outcome in outcomes
        ]
        assert_same_rows(combined_df, expected)
        for *values, outcome in expected:
            row_counts[table, outcome] += 1
            null_counts[table, outcome] += values.count(None)
    assert_same_rows(
        result.report.filter("table_name LIKE 'silver%'"),
        [(*k, row_counts[k], null_counts[k]) for k in row_counts],
    )


def test_failed_check_blocks_publishing(spark, warehouse):
    term_without_id = CLINIC_TABLES["terms"][0] | {"id": None, "certificate_number": 2}
    layers.load_bronze(
        warehouse, make_clinic_sources(spark, terms=[term_without_id]), RUN_TIME
    )
    result = curate(warehouse, RUN_TIME)
    assert result.problems == ["silver_terms.term_id fails not_null 1 times"]
    assert (layers.INTERACTION_FACT, "kept", 5) in [
        row[:3] for row in collect_sorted_rows(result.report)
    ]
    assert sorted(warehouse.tables()) == sorted(layers.BRONZE_TABLES)
