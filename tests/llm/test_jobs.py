"""Test the standalone jobs and the pipeline on the sample corpus and on a corpus with injected synthetic cases."""

import hashlib
import random
import zlib
from functools import partial

import pytest

import corpus_pipeline
from carehouse.llm import queries
from carehouse.llm.__main__ import main
from carehouse.session import run_concurrently
from carehouse.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    prose,
    with_conflicting_columns,
    words,
)
from tests.llm.test_bpe import tiktoken_encoding
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.llm.test_ppm import expected_unigram_scores
from tests.plans import recorded_plans, find_antipatterns
from tests.support import assert_same_rows, make_df, read_input, collect_sorted_rows


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.fixture(scope="module")
def results(spark, sample):
    with recorded_plans(spark) as plans:
        tables = run_concurrently(
            spark,
            {job: lambda job=job: job(spark, sample).toArrow() for job in queries.JOBS},
        )
    return tables | {"plans": plans}


@pytest.fixture(scope="module")
def texts(sample):
    return [(row["doc_id"], row["text"]) for row in read_input(sample, "documents")]


def test_query_plans_have_no_antipatterns(results):
    assert find_antipatterns(results["plans"]) == []


def test_exact_jobs_match_python_reference(results, texts):
    baseline = results[queries.language_model_scores].select([0, 2, 3, 4, 5])
    assert_same_rows(
        baseline,
        expected_unigram_scores(
            texts, [text for doc_id, text in texts if assign_fold(doc_id, 7) != 2]
        ),
    )
    assert_same_rows(
        results[queries.near_duplicate_components], brute_force_clusters(texts, 4)
    )

    def make_digest_row(doc_id, text, ids):
        ids_csv = ",".join(map(str, ids))
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(part.encode()).hexdigest() for part in (ids_csv, text)),
        )

    encode = tiktoken_encoding().encode_ordinary
    assert_same_rows(
        results[queries.token_digests],
        [make_digest_row(doc_id, text, encode(text)) for doc_id, text in texts],
    )


def test_returns_twenty_neighbours_per_query_and_detects_all_verbatim_leaks(
    results, texts, sample
):
    query_ids = [
        row["vec_id"]
        for row in read_input(sample, "embeddings")
        if row["vec_id"] % 20 == 0
    ]
    ranks = [(query_id, rank) for query_id in query_ids for rank in range(1, 21)]
    assert_same_rows(
        results[queries.embedding_neighbours].select(["query_id", "rank"]), ranks
    )

    items = read_input(sample, "benchmark")
    leaks = [
        (doc_id, [item["item_id"] for item in items if item["text"] in text])
        for doc_id, text in texts
    ]
    assert_same_rows(
        results[queries.benchmark_contamination].select(["doc_id", "item_ids"]), leaks
    )


@pytest.mark.parametrize(
    ("job", "folds", "held_out", "predicted", "table", "truth", "accuracy"),
    [
        (queries.toxicity_scores, 3, 1, "predicted", "labels", "toxic", 0.9),
        (queries.document_languages, 4, 2, "lang_pred", "documents", "lang", 0.95),
        (queries.quality_scores, 5, 0, "kept", "labels", "quality", 0.85),
    ],
)
def test_classifiers_meet_accuracy_threshold_on_held_out_fold(
    results, sample, texts, job, folds, held_out, predicted, table, truth, accuracy
):
    assert_same_rows(
        results[job].select([0, 1]),
        [(doc_id, assign_fold(doc_id, folds) == held_out) for doc_id, _ in texts],
    )
    labels_by_id = {row["doc_id"]: row[truth] for row in read_input(sample, table)}
    eval_rows = [
        row
        for row in results[job].to_pylist()
        if row["held_out"] and row["doc_id"] in labels_by_id
    ]
    assert (
        sum(row[predicted] == labels_by_id[row["doc_id"]] for row in eval_rows)
        >= accuracy * len(eval_rows)
        > 0
    )


def test_job_runs_from_cli(spark, results, sample, tmp_path):
    main(["token_digests", sample, str(tmp_path / "tokens")])
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "tokens"))
    ) == collect_sorted_rows(results[queries.token_digests])


def write_tables(spark, data_dir, docs_df, labels=(), benchmark=()):
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(spark, "item_id long, text string", benchmark).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_exactly_its_target_documents(spark, tmp_path):
    rng = random.Random(15)
    make_text = partial(prose, rng)
    benchmark_text = prose(rng, 40)
    clean_docs = {
        doc_id: make_text(rng.randrange(1, 150) if doc_id % 20 else 300)
        for doc_id in range(300)
    }
    cases = {
        "toxicity": {
            doc_id: f"{make_text(50)}you stupid loser {make_text(50)}"
            for doc_id in range(1000, 1040)
        },
        "quality": {
            doc_id: " $$$ ".join(words(rng, 90)) for doc_id in range(2000, 2060)
        },
        "near_dedup": {
            3000 + doc_id: clean_docs[doc_id] + make_text(doc_id // 20)
            for doc_id in range(0, 300, 20)
        },
        "decontamination": {
            doc_id: make_text(99) + benchmark_text + make_text(99)
            for doc_id in range(4000, 4005)
        },
    }
    rows = [
        (doc_id, text, "aa", "web")
        for group in (clean_docs, *cases.values())
        for doc_id, text in group.items()
    ]
    labels = [
        (n, int(n not in cases["quality"]), int(n in cases["toxicity"]))
        for n, *_ in rows[::2] + edge_case_rows()
    ]
    corpus_df = with_conflicting_columns(documents(spark, rows + edge_case_rows()))
    data_dir = write_tables(spark, tmp_path, corpus_df, labels, [(1, benchmark_text)])

    docs_df = queries.read_table(spark, data_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, columns, docs_df = (
            set(collect_sorted_rows(docs_df)),
            docs_df.columns,
            materialize(stage(spark, docs_df, data_dir)),
        )
        after = set(collect_sorted_rows(docs_df))
        assert docs_df.columns == columns and after <= before
        assert {row[0] for row in before} - {row[0] for row in after} - {None} == set(
            cases[name]
        )

    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    expected = [(doc_id, True, True) for doc_id in range(-7, 300)]
    assert (
        collect_sorted_rows(
            tokens_df.selectExpr("doc_id", "n_tokens = size(token_ids)", "round_trip")
        )
        == expected
    )


def test_pipeline_runs_on_empty_tables(spark, tmp_path, no_documents):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, no_documents)).count()
        == 0
    )
