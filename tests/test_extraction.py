"""Test prompts, model calls and resumable extraction. All notes and replies are synthetic."""

import json
import time
import tracemalloc
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pytest

from carehouse.extraction import prompts, queries
from carehouse.extraction.answers import ANSWERS_TABLE
from carehouse.extraction.backends import LiveModel, RecordedAttempts
from carehouse.extraction.calls import (
    CallLimits,
    Request,
    TransientModelError,
    call_model,
)
from carehouse.extraction.replies import parse_replies
from carehouse.plans import layers
from carehouse.plans.extraction import (
    continue_extraction,
    extract_diagnoses,
    publish_diagnoses,
)
from tests.clinic import RUN_TIME, make_clinic_sources, reply
from tests.faults import CountingModel, CrashingWarehouse
from tests.statements import statement
from tests.support import (
    assert_same_rows,
    make_df,
    sort_rows,
    make_input_df,
    read_input,
    collect_sorted_rows,
    run_sql,
    write_snapshot,
)

REPLIES = {
    '{"cie10_code": "A01"}': ("ok", None, "A01", 70),
    'Mira:\n```json\n{"diagnosis_text": " Tos ", "confidence": 84.5}\n``` ya': (
        "ok",
        " Tos ",
        None,
        85,
    ),
    '```\n{"confidence": "85"}': ("ok", None, None, 85),
    '``` no ``` ```json{"confidence": -0.5}````': ("ok", None, None, -1),
    '{"confidence": null, "cie10_code": 7}': ("ok", None, None, None),
    '{"confidence": 2147483648}': ("ok", None, None, None),
    '{"confidence": " 85"}': ("ok", None, None, None),
    '{"confidence": 1, "confidence": 1e2, "cie10_code": "A01", "cie10_code": null}': (
        "ok",
        None,
        None,
        100,
    ),
    **dict.fromkeys(
        ["", "{} gracias", "[{}]", '```JSON{"a": 1}```', "{'a': 1}"],
        ("unreadable", None, None, 0),
    ),
    None: ("call_failed", None, None, 0),
}


def test_reply_parsing_handles_code_fences_and_malformed_input(spark):
    replies_df = make_df(spark, "position int, reply_text string", enumerate(REPLIES))
    assert_same_rows(
        parse_replies(replies_df),
        [(position, *answer) for position, answer in enumerate(REPLIES.values())],
    )


@pytest.mark.parametrize("data", ["messy", "sample"])
def test_prompts_contain_specialty_full_note_and_catalog(spark, request, data):
    data_dir = request.getfixturevalue(data)
    context = run_sql(statement("catalog_context"), data_dir)["context"][0].as_py()
    requests = collect_sorted_rows(queries.extraction_prompts(spark, data_dir))
    notes = [
        (row["id"], row["specialty"], row["closure"])
        for row in read_input(data_dir, "consultas")
    ]
    assert [row[:3] for row in requests] == sort_rows(
        note for note in notes if note[2] is not None
    )
    for _, specialty, note, prompt, temperature, max_tokens in requests:
        offset = 0
        for part in (
            "physician",
            specialty or "",
            note,
            context,
            "JSON",
            "diagnosis_text",
            "cie10_code",
            "confidence",
        ):
            offset = prompt.index(part, offset) + len(part)
        assert (temperature, max_tokens) == (0.3, 300)


def get_model_replies(model, notes, **limits):
    requests = [
        {"request_key": b"", **Request(None, note, note, 0.3, 300)._asdict()}
        for note in notes
    ]
    (batch,) = call_model(
        [pa.RecordBatch.from_pylist(requests)], lambda: model, CallLimits(**limits)
    )
    return list(zip(batch["reply_text"].to_pylist(), batch["error_text"].to_pylist()))


def test_call_model_bounds_python_memory_for_large_batches():
    request = {
        "request_key": b"",
        **Request(None, "tos", "x" * 3000, 0.3, 300)._asdict(),
    }
    batch = pa.RecordBatch.from_pylist([request] * 10_000)
    tracemalloc.start()
    reply_count = sum(
        chunk.num_rows
        for chunk in call_model([batch], lambda: lambda request: "{}", CallLimits())
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert reply_count == batch.num_rows and peak_bytes < batch.nbytes / 5


def test_live_model_receives_full_prompt(spark):
    notes_df = make_df(
        spark,
        "specialty string, closure_json string",
        [("geriatría", "tos"), (None, "")],
    )
    catalog_df = make_df(
        spark, "cie10_code string, diagnosis_name string", [("R05", "Tos")]
    )
    echo_model = LiveModel(
        lambda: lambda request: json.dumps({"diagnosis_text": request.prompt})
    )
    expected_df = prompts.build_coding_requests(
        notes_df, prompts.prompt_context(catalog_df)
    ).select("closure_json", "prompt")
    assert collect_sorted_rows(
        echo_model.answer(notes_df, catalog_df).select(
            "closure_json", "extracted_diagnosis"
        )
    ) == collect_sorted_rows(expected_df)


def test_retries_only_transient_failures_up_to_max_attempts():
    calls = []

    def fake_model(request):
        calls.append(note := request.closure_json)
        if note == "busy" or (note == "slow" and calls.count(note) == 1):
            raise TransientModelError("rate limit")
        return {"slow": "fine", "half": "\ud83d", "nothing": None}[note]

    assert get_model_replies(
        fake_model, ["slow", "busy", "broken", "half", "nothing"], backoff_seconds=0.001
    ) == [
        ("fine", None),
        (None, "TransientModelError: rate limit"),
        (None, "KeyError: 'broken'"),
        ("?", None),
        (None, "TypeError: the model returned NoneType, not text"),
    ]
    assert [calls.count(note) for note in ("slow", "busy", "broken")] == [2, 3, 1]


def test_each_task_respects_its_share_of_the_rate_limit():
    start = time.monotonic()
    get_model_replies(
        lambda request: "", ["note"] * 5, concurrent_calls=4, calls_per_minute=4800
    )
    assert time.monotonic() - start >= 0.2


@pytest.mark.parametrize(
    ("limits", "tasks"),
    [(CallLimits(1), 1), (CallLimits(3), 3), (CallLimits(1, calls_per_task=5), 2)],
)
def test_live_model_is_called_once_per_distinct_note_across_repeated_actions(
    spark, tmp_path, limits, tasks
):
    call_log = str(tmp_path / "calls")

    def connect():
        def log_call(line):
            with open(call_log, "a") as file:
                file.write(line + "\n")

        def fake_model(request):
            log_call(request.closure_json)
            return f'{{"confidence": {100 // int(request.closure_json)}}}'

        log_call("connect")
        return fake_model

    notes_df = make_df(
        spark,
        "specialty string, closure_json string",
        [(None, str(n % 10)) for n in range(30)],
    )
    catalog_df = make_df(
        spark, "cie10_code string, diagnosis_name string", [("A01", "Tos")]
    )
    answers_df = LiveModel(connect, limits=limits).answer(notes_df, catalog_df)
    expected = [("ok", 100 // n) if n else ("call_failed", 0) for n in range(10)] * 3
    for _ in range(2):
        assert_same_rows(answers_df.select("status", "confidence_score"), expected)
    assert sorted(Path(call_log).read_text().split()) == [
        *map(str, range(10)),
        *["connect"] * tasks,
    ]


def store_notes(warehouse, *notes):
    sources = make_clinic_sources(warehouse.spark)
    records = [{"id": note_id, "closure": note} for note_id, note in notes]
    layers.load_bronze(
        warehouse,
        sources | {"consultas": make_input_df(warehouse.spark, "consultas", records)},
        RUN_TIME,
    )
    layers.build_silver(warehouse, RUN_TIME)


def read_published_codes(warehouse):
    return collect_sorted_rows(
        warehouse.read(layers.INFERRED_DIAGNOSIS_FACT).select(
            "consulta_id", "extracted_cie10"
        )
    )


def test_extraction_resumes_after_crash_and_skips_completed_notes(spark, warehouse):
    store_notes(warehouse, *[(note_id, "nota") for note_id in (1, 2, 3, 9)])
    replies_by_note = {
        1: ['{"cie10_code": "A01"}', None],
        2: [None, '{"cie10_code": "B02"}'],
        3: [None, None, "?", "{}"],
    }
    reply_log = [
        reply(note_id * 10 + n, note_id, text)
        for note_id, texts in replies_by_note.items()
        for n, text in enumerate(texts)
    ]
    backend = RecordedAttempts(make_input_df(spark, "model_replies", reply_log))

    def collect_progress(df):
        return collect_sorted_rows(df.select("consulta_id", "attempts", "status"))

    continue_extraction(warehouse, backend, run_no=1)
    with pytest.raises(RuntimeError, match="on cue"):
        continue_extraction(
            CrashingWarehouse(warehouse, ANSWERS_TABLE), backend, run_no=2
        )
    answers_df = continue_extraction(warehouse, backend, run_no=1)
    assert collect_progress(answers_df) == [
        (1, 1, "ok"),
        (2, 1, "call_failed"),
        (3, 1, "call_failed"),
        (9, 0, "pending"),
    ]

    for run_no in (2, 3, 4):
        answers_df = continue_extraction(warehouse, backend, run_no)
    assert collect_progress(answers_df) == [
        (1, 1, "ok"),
        (2, 2, "ok"),
        (3, 3, "unreadable"),
        (9, 0, "pending"),
    ]
    assert tuple(publish_diagnoses(warehouse, answers_df, RUN_TIME)) == (4, 2, 0)


def test_resume_retries_only_failed_notes_and_model_failures_preserve_existing_codes(
    warehouse, tmp_path
):
    model = CountingModel(tmp_path)
    notes = [(1, "A10"), (2, "B20"), (2, "C30"), (3, "D40")]
    store_notes(warehouse, *notes)
    extract_diagnoses(warehouse, model.backend(failing={"D40"}), RUN_TIME)
    assert (model.new_calls(), read_published_codes(warehouse)) == (
        ["A10", "B20", "C30", "D40"],
        [*notes[:3], (3, None)],
    )

    publish_diagnoses(
        warehouse, continue_extraction(warehouse, model.backend(), run_no=1), RUN_TIME
    )
    assert (model.new_calls(), read_published_codes(warehouse)) == (["D40"], notes)
    extract_diagnoses(warehouse, model.backend(), RUN_TIME)
    assert (model.new_calls(), read_published_codes(warehouse)) == ([], notes)

    extract_diagnoses(
        warehouse,
        model.backend(failing={"A10", "B20", "C30"}, name="successor"),
        RUN_TIME,
    )
    assert (len(model.new_calls()), read_published_codes(warehouse)) == (4, notes)
    reasons = collect_sorted_rows(
        warehouse.read(layers.INFERRED_DIAGNOSIS_FACT).select("extraction_reasoning")
    )
    assert reasons == [("coded by echo",)] * 3 + [("coded by successor",)]


def test_restart_after_crash_between_batches_skips_persisted_successes(
    warehouse, tmp_path
):
    model = CountingModel(tmp_path)
    notes = [(note_id, f"A{note_id}") for note_id in range(10, 40)]
    store_notes(warehouse, *notes)
    backend = model.backend(concurrent_calls=2, calls_per_task=5)
    with pytest.raises(RuntimeError, match="on cue"):
        extract_diagnoses(
            CrashingWarehouse(warehouse, ANSWERS_TABLE, after_publishing=True),
            backend,
            RUN_TIME,
        )
    first_batch_calls = model.new_calls()
    assert 0 < len(first_batch_calls) < len(notes)

    extract_diagnoses(warehouse, backend, RUN_TIME)
    assert sorted(first_batch_calls + model.new_calls()) == [note for _, note in notes]
    assert read_published_codes(warehouse) == notes


def expected_examples(data_dir):
    catalog_codes = {row["code"] for row in read_input(data_dir, "pathologies")} - {
        None
    }
    labels = {
        row["consulta_id"]: row["cie10"]
        for row in read_input(data_dir, "note_labels")
        if row["cie10"] in catalog_codes
    }
    notes = [
        (row["id"], row["specialty"], row["closure"])
        for row in read_input(data_dir, "consultas")
    ]
    candidates = defaultdict(list)
    for note_id, specialty, note in notes:
        if note_id in labels and (note or "").strip(" "):
            candidates[specialty, labels[note_id]].append(
                (note_id, note, labels[note_id])
            )
    ranked_keys = sorted(
        candidates,
        key=lambda key: (-len({note_id for note_id, _, _ in candidates[key]}), key[1]),
    )
    for note_id, specialty, note in notes:
        if note is not None:
            examples = [
                min(candidates[key]) for key in ranked_keys if key[0] == specialty
            ]
            yield note_id, specialty, note, [
                example
                for example in examples
                if example[0] != note_id and example[1] != note
            ][:3]


@pytest.fixture
def echoing_notes(tmp_path):
    """Write a snapshot where most codes share one note text, so prompts for that text must skip most examples."""
    tables = {
        "consultas": [
            {"id": n, "closure": "igual" if n < 20 else f"nota {n}"} for n in range(26)
        ],
        "note_labels": [{"consulta_id": n, "cie10": f"A{n:02d}"} for n in range(25)],
        "pathologies": [{"id": n, "code": f"A{n:02d}"} for n in range(24)],
    }
    return write_snapshot(
        tmp_path,
        tables | {"consultas": [*tables["consultas"], {"id": 20, "closure": "igual"}]},
    )


@pytest.mark.parametrize("data", ["messy", "empty", "sample", "echoing_notes"])
def test_few_shot_prompts_use_top_specialty_examples_excluding_target_note(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    actual = collect_sorted_rows(queries.few_shot_prompts(spark, data_dir))
    expected = sort_rows(expected_examples(data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for (*_, ids, codes, prompt), (_, _, note, examples) in zip(actual, expected):
        assert list(zip(ids, codes)) == [
            (note_id, code) for note_id, _, code in examples
        ]
        offset = 0
        for part in (
            note,
            *[part for example in examples for part in example[1:]],
            "JSON",
            "confidence",
        ):
            offset = prompt.index(part, offset) + len(part)
