"""Test that the schema drift report is consistent with CSV load failures. All file contents are synthetic."""

from datetime import date
from uuid import uuid4

import pytest

from carehouse.quality.timeliness import source_freshness
from carehouse.session import temporary_settings
from carehouse.sources.csv_files import read_source
from carehouse.sources.drift import schema_drift
from carehouse.sources.schemas import CLAIMS, TERMS
from tests.clinic import CLINIC_TABLES, csv_text, write_clinic_csv
from tests.support import make_df, collect_sorted_rows

HEADER = ",".join(TERMS.columns)


def get_drift_verdicts(spark, source_dir):
    report_df = schema_drift(spark, str(source_dir))
    return dict(
        collect_sorted_rows(
            report_df.filter("verdict != 'ok'").select("column_name", "verdict")
        )
    )


def profile_term_columns(spark, source_dir):
    report_df = schema_drift(spark, str(source_dir)).filter("source_name = 'terms'")
    return [(row.inferred_type, row.bad_values) for row in report_df.collect()]


def can_load(spark, source_dir, source):
    try:
        read_source(spark, str(source_dir), source).collect()
    except Exception:
        return False
    return True


def test_reports_no_drift_for_unchanged_exports_or_header_case_changes(spark, tmp_path):
    write_clinic_csv(tmp_path)
    text = csv_text("claims", CLINIC_TABLES["claims"])
    (tmp_path / CLAIMS.file_name).write_text(
        text.replace("numcertificado", "NumCertificado")
    )
    assert get_drift_verdicts(spark, tmp_path) == {} and can_load(
        spark, tmp_path, CLAIMS
    )


@pytest.mark.parametrize(
    ("files", "expected"),
    [
        ([f"{HEADER},Oficina\n+1,,2024-02-29,,7"], {"oficina": "undeclared"}),
        (
            [HEADER.replace("a_fin_", "a Fin ")],
            {"fecha_fin_periodo": "missing", "fecha fin periodo": "undeclared"},
        ),
        ([f"{HEADER},ID\n1,,,,1"], {"id": "doubled"}),
        ([f"{HEADER},x,X"], {"x": "doubled"}),
        ([f"{HEADER}\n2.5,,,"], {"id": "incompatible"}),
        ([f"{HEADER}\n1,,2023-02-29,"], {"fecha_inicio_vigencia": "incompatible"}),
        (
            [f"{HEADER},a,b\n,,,,,", f"{HEADER},b,a\n,,,,,"],
            {"a": "incompatible", "b": "incompatible"},
        ),
        ([""], dict.fromkeys(TERMS.columns, "missing")),
    ],
)
def test_reports_breaking_drift_if_and_only_if_load_fails(
    spark, tmp_path, files, expected
):
    (tmp_path / TERMS.file_name).mkdir()
    for index, text in enumerate(files):
        (tmp_path / TERMS.file_name / f"{index}.csv").write_text(text)
    report_df = schema_drift(spark, str(tmp_path)).filter(
        "source_name = 'terms' AND verdict != 'ok'"
    )
    assert (
        dict(collect_sorted_rows(report_df.select("column_name", "verdict")))
        == expected
    )
    assert can_load(spark, tmp_path, TERMS) == (
        set(expected.values()) == {"undeclared"}
    )


def test_single_file_source_is_parsed_in_parallel(spark, tmp_path):
    lines = [
        HEADER,
        *[f"{index},{index},2024-02-29," for index in range(5000)],
        "2.5,3000000000,2024-03-01,",
    ]
    (tmp_path / TERMS.file_name).write_text("\n".join(lines))
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
            assert profile_term_columns(spark, tmp_path) == [
                ("double", 1),
                ("bigint", 0),
                ("date", 0),
                ("string", 0),
            ]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        status_store.lastStageAttempt(stage_id)
        for job in jobs
        for stage_id in job.stageIds
    ]
    assert min(stage.numTasks() for stage in stages if stage.inputRecords() > 5000) > 5


@pytest.mark.parametrize("note", ["plain", '"two\nlines"', '"cut off'])
def test_profiles_types_and_bad_values_across_splittable_and_unsplittable_files(
    spark, tmp_path, note
):
    terms_dir = tmp_path / TERMS.file_name
    terms_dir.mkdir()
    (terms_dir / "a.csv").write_text(f"{HEADER},note\n1.5,7,2024-02-29,,\n")
    (terms_dir / "b.csv").write_text(f"{HEADER.upper()},note\r\n2,8,,,\r\n")
    (terms_dir / "c.csv").write_text(
        f"{HEADER},note\n2.5,3000000000,,2025-01-01,{note}\n"
    )
    assert profile_term_columns(spark, tmp_path) == [
        ("double", 2),
        ("bigint", 0),
        ("date", 0),
        ("date", 0),
        ("string", 0),
    ]


def test_freshness_report_includes_empty_sources(spark):
    days = [date(2025, 3, 30), date(2025, 3, 20), date(2025, 4, 2), None]
    events_df = make_df(
        spark,
        "interaction_type string, interaction_date date",
        [("CONSULTA", day) for day in days],
    )
    assert collect_sorted_rows(source_freshness(events_df, date(2025, 4, 1))) == [
        ("CONSULTA", date(2025, 3, 30), 2, 1, 0.125, 1, 1),
        ("INICIO_MEMBRESIA", None, None, 0, 0.0, 0, 0),
        ("SINIESTRO", None, None, 0, 0.0, 0, 0),
    ]
