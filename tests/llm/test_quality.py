"""Test co-training on synthetic pages with known quality labels."""

import random

import numpy as np
import pyarrow as pa
import pytest

from carehouse.llm.quality import (
    CoTrainingConfig,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from carehouse.llm.quality_views import views
from tests.llm.corpus import documents, edge_case_rows, prose, words
from tests.support import make_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def pages(spark):
    """Build a corpus where every fourth page is content-farm spam. Uppercase spam appears only in unlabelled pages."""
    rng, rows = random.Random(12), []
    for doc_id in range(2400):
        num_words = rng.randrange(40, 200)
        if doc_id % 4:
            rows.append((doc_id, prose(rng, num_words), "aa", "news"))
        elif doc_id > 400 and doc_id % 8:
            rows.append((doc_id, " ".join(words(rng, num_words)).upper(), "aa", "farm"))
        else:
            rows.append((doc_id, " | ".join(words(rng, num_words)), "aa", "farm"))
    return documents(spark, rows)


@pytest.fixture(scope="module")
def labels(spark):
    return make_df(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)]
    )


@pytest.fixture(scope="module")
def model(pages, labels):
    return train_quality_model(
        pages.filter("doc_id < 2000"),
        labels,
        CoTrainingConfig(rounds=2, rows_per_round=500),
    )


def test_content_view_ignores_source_and_metadata_view_ignores_wording():
    content, metadata = views(
        pa.array(["ab cd ef", "ab cd ef", "GH $% 12"]), pa.array([[1], [2], [1]])
    )
    assert np.array_equal(content[0], content[1]) and not np.array_equal(
        content[0], content[2]
    )
    assert np.array_equal(metadata[0], metadata[2]) and not np.array_equal(
        metadata[0], metadata[1]
    )


def test_classifies_held_out_pages_correctly(pages, model):
    filtered_df = drop_low_quality(pages.filter("doc_id >= 2000"), model)
    assert collect_sorted_rows(filtered_df.select("doc_id")) == [
        (doc_id,) for doc_id in range(2000, 2400) if doc_id % 4
    ]


def test_content_view_learns_unlabelled_spam_type_from_metadata_pseudo_labels(
    pages, labels, model
):
    def mean_content_score(fitted_model):
        uppercase_spam_df = pages.filter("doc_id >= 2000 AND doc_id % 8 = 4")
        return (
            score_quality(uppercase_spam_df, fitted_model)
            .selectExpr("avg(content_score)")
            .first()[0]
        )

    supervised_model = train_quality_model(pages, labels, CoTrainingConfig(rounds=0))
    assert supervised_model.pseudo_labels == (0, 0) and min(model.pseudo_labels) > 500
    assert mean_content_score(model) < 0.02 and mean_content_score(
        supervised_model
    ) > 5 * mean_content_score(model)


def test_scores_are_calibrated_when_labels_are_noisy(spark, pages):
    rng = random.Random(13)
    noisy_labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(n, int(rng.random() < (0.8 if n % 4 else 0.3))) for n in range(2000)],
    )
    scores_df = score_quality(
        pages.filter("doc_id >= 2000"),
        train_quality_model(pages, noisy_labels_df, CoTrainingConfig(rounds=1)),
    )
    means = dict(
        collect_sorted_rows(scores_df.groupBy(scores_df.doc_id % 4 > 0).avg("score"))
    )
    assert means == {
        True: pytest.approx(0.8, abs=0.07),
        False: pytest.approx(0.3, abs=0.1),
    }


def test_scores_every_edge_case_row(spark, odd_documents, model):
    edge_case_model = train_quality_model(
        odd_documents,
        make_df(spark, LABELS_SCHEMA, [(-4, 1), (-5, 1), (-1, None), (None, 0)]),
    )
    for fitted_model in (model, edge_case_model):
        scores = collect_sorted_rows(
            score_quality(odd_documents, fitted_model).select(
                "content_score", "metadata_score", "score"
            )
        )
        assert (
            len(scores) == len(edge_case_rows())
            and 0 <= np.min(scores)
            and np.max(scores) <= 1
        )
    assert collect_sorted_rows(
        drop_low_quality(odd_documents, edge_case_model)
    ) == collect_sorted_rows(odd_documents)


def test_keeps_all_pages_when_trained_without_labels(spark, pages, no_documents):
    model = train_quality_model(
        no_documents, make_df(spark, LABELS_SCHEMA, []), CoTrainingConfig(rounds=1)
    )
    assert collect_sorted_rows(
        score_quality(pages, model).select("score", "kept").distinct()
    ) == [(0.5, True)]
    assert score_quality(no_documents, model).count() == 0
