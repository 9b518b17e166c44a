"""Test the GRU's gradients against finite differences, and its accuracy on held-out texts in synthetic languages."""

import random
from dataclasses import astuple, fields

import numpy as np
import pytest

from carehouse.llm.gru import PADDING, ByteGru
from carehouse.llm.language_id import (
    identify_languages,
    label_positions,
    train_language_model,
)
from tests.llm.corpus import SYLLABLES, documents, prose
from tests.support import collect_sorted_rows


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru.untrained(labels=3, hidden=4, random=rng, dtype=np.float64)
    windows = rng.integers(3, size=(7, 5)).astype(np.uint8)
    labels = np.array([0, 1, 2, 1, 0])
    windows[4:, 1] = PADDING

    def compute_loss():
        return -np.log(
            network.probabilities(windows)[:, labels, np.arange(5)][windows != PADDING]
        ).mean()

    gradient = network.gradient(windows, labels)
    for name in (field.name for field in fields(network)):
        weights = getattr(network, name)
        for idx in np.ndindex(
            weights[:, :, :3].shape if name == "inputs" else weights.shape
        ):
            base_loss = compute_loss()
            weights[idx] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                getattr(gradient, name)[idx], abs=1e-6
            )


def test_gru_ignores_padding_and_uses_bidirectional_context():
    network = ByteGru.untrained(
        labels=2, hidden=4, random=np.random.default_rng(0), dtype=np.float64
    )

    def score_second_byte(text):
        return network.probabilities(np.frombuffer(text, np.uint8)[:, None])[1, 0, 0]

    assert score_second_byte(b"abc") == pytest.approx(
        score_second_byte(b"abc\xff\xff"), abs=1e-12
    )
    assert (
        len(
            {
                score_second_byte(b"abc"),
                score_second_byte(b"xbc"),
                score_second_byte(b"abx"),
            }
        )
        == 3
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)
    languages = ["aa"] * 300 + ["bb"] * 30 + ["cc"] * 6
    rows = [
        (doc_id, prose(rng, 100, lang), lang) for doc_id, lang in enumerate(languages)
    ]
    return train_language_model(documents(spark, rows), sample_size=60, steps=40)


def test_identifies_held_out_texts_including_rare_languages_and_uppercase(spark, model):
    rng = random.Random(10)
    rows = [
        (size, prose(rng, size, lang), lang)
        for size in range(3, 60)
        for lang in SYLLABLES
    ]
    docs_df = documents(
        spark, [*rows, *[(doc_id, text.upper(), lang) for doc_id, text, lang in rows]]
    )
    assert (
        identify_languages(docs_df, model)
        .filter("lang_pred != lang OR score NOT BETWEEN 0.5 AND 1")
        .count()
        == 0
    )


def test_labels_every_byte_and_predicts_majority_language(spark, model):
    rng = random.Random(11)
    prefix = prose(rng, 2000, "aa")
    body = prose(rng, 6000, "cc")
    (row,) = label_positions(
        identify_languages(documents(spark, [(1, prefix + body)]), model), model
    ).collect()
    expected = np.repeat([0, 2], [len(prefix.encode()), len(body.encode())])
    assert np.mean(np.array(row.byte_languages) == expected) > 0.99
    assert (row.lang_pred, row.score) == (
        "cc",
        pytest.approx(np.mean(expected == 2), abs=0.03),
    )


def test_returns_prediction_for_every_edge_case_row(odd_documents, model):
    predictions = collect_sorted_rows(
        identify_languages(odd_documents, model).select(
            "doc_id", "text", "lang_pred", "score"
        )
    )
    assert len(predictions) == odd_documents.count() and predictions[0][::2] == (
        -7,
        "aa",
    )
    for _, text, language, score in predictions:
        assert (
            (language in SYLLABLES and 0 < score <= 1)
            if (text or "").strip()
            else (language, score) == ("und", 0)
        )


def test_training_is_deterministic_and_handles_zero_or_one_language(
    spark, odd_documents, no_documents
):
    first, second = (
        train_language_model(odd_documents.repartition(n), steps=2) for n in (1, 5)
    )
    assert first.languages == ("aa", "cc")
    assert all(map(np.array_equal, astuple(first.network), astuple(second.network)))

    docs_df = documents(spark, [(1, "ta", "aa"), (2, "12 !", "bb")])
    for train_df, expected in [(docs_df, ("aa", 1.0)), (no_documents, ("und", 0.0))]:
        predictions_df = identify_languages(docs_df, train_language_model(train_df))
        assert collect_sorted_rows(
            predictions_df.select("doc_id", "lang_pred", "score")
        ) == [(1, *expected), (2, "und", 0.0)]
    assert identify_languages(no_documents, first).count() == 0
