"""Tests for weak supervision, using synthetic votes with known rates and synthetic texts with injected insults."""

import random
from string import ascii_lowercase

import numpy as np
import pytest

from carehouse.llm.label_model import NO_PARENT, fit_label_model
from carehouse.llm.lexicons import induce_lexicons
from carehouse.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.corpus import documents, edge_case_rows, words
from tests.support import make_df, collect_sorted_rows

INSULTS = ["idiot", "Moron!", "SCUM", "pathetic,", "loser"]
LABELS_SCHEMA = "doc_id long, toxic int"


def test_label_model_learns_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(50_000) < 0.2
    recalls = np.array([0.8, 0.6, 0.7, 0.5, 0.3])
    false_positive_rates = np.array([0.01, 0.02, 0.01, 0.05, 0.15])
    votes = rng.random((len(y_true), 5)) < np.where(
        y_true[:, None], recalls, false_positive_rates
    )
    # Add two labeling functions that are highly correlated with the least accurate one.
    votes = np.hstack([votes, votes[:, 4:] & (rng.random((len(y_true), 2)) < 0.95)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.recall[:5] == pytest.approx(recalls, abs=0.05)
    assert model.precision == pytest.approx(
        [y_true[fired].mean() for fired in votes.T], abs=0.05
    )
    assert {(4, 5), (4, 6)} <= {
        tuple(sorted(edge)) for edge in enumerate(model.parents) if edge[1] != NO_PARENT
    }
    p_correlated, p_independent = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1, 1], [1, 1, 0, 0, 0, 0, 0]], bool)
    )
    assert p_correlated < 0.1 and p_independent > 0.9


@pytest.fixture(scope="module")
def corpus():
    """Build a corpus where every tenth text is toxic: it has listed insults, an unlisted stem or a repeated common stem."""
    rng, rows = random.Random(5), []
    for doc_id in range(1200):
        lang = ("aa", "bb", "cc")[doc_id % 3]
        tokens = words(rng, rng.randrange(10, 150), lang)
        stem = {"bb": "grmpf", "cc": "burro"}.get(lang)
        num_insertions = (
            2 + len(tokens) // 40
            if doc_id % 10 == 0
            else lang == "cc" and doc_id % 4 == 1
        )
        for suffix in words(rng, num_insertions, lang):
            tokens.insert(
                rng.randrange(len(tokens)),
                stem + suffix if stem else rng.choice(INSULTS),
            )
        rows.append((doc_id, " ".join(tokens), lang))
    return rows


@pytest.fixture(scope="module")
def model(spark, corpus):
    duplicates = [(-i, corpus[10][1]) for i in range(1, 300)]
    labels = [(n, int(n % 10 == 0)) for n in range(600)] + [
        (doc_id, 1) for doc_id, _ in duplicates
    ]
    return train_toxicity_model(
        documents(spark, corpus + duplicates), make_df(spark, LABELS_SCHEMA, labels)
    )


def test_classifies_unlabeled_texts_in_every_language(spark, corpus, model):
    scored_df = score_toxicity(documents(spark, corpus[600:]), model)
    assert collect_sorted_rows(scored_df.filter("predicted = 1").select("doc_id")) == [
        (n,) for n in range(600, 1200, 10)
    ]
    assert any(
        cue.insistent and cue.term.startswith(b"burr") for cue in model.cues.cues
    )


@pytest.mark.parametrize("edits", [0, 5], ids=["exact copies", "near copies"])
def test_long_toxic_duplicates_do_not_degrade_other_languages(spark, corpus, edits):
    rng, duplicates = random.Random(6), []
    for _ in range(2):
        tokens = ["".join(rng.choices(ascii_lowercase, k=4)) for _ in range(4000)]
        for _ in range(300):
            dropped = set(rng.sample(tokens, edits))
            duplicates.append(
                (
                    -1 - len(duplicates),
                    " ".join(word for word in tokens + INSULTS if word not in dropped),
                )
            )
    labels = [(n, int(n % 10 == 0)) for n in range(600)] + [
        (doc_id, 1) for doc_id, _ in duplicates
    ]
    model = train_toxicity_model(
        documents(spark, corpus + duplicates), make_df(spark, LABELS_SCHEMA, labels)
    )
    flagged_df = score_toxicity(
        documents(spark, corpus[600:] + duplicates), model
    ).filter("predicted = 1")
    assert sorted(
        doc_id for (doc_id,) in collect_sorted_rows(flagged_df.select("doc_id"))
    ) == [*range(-600, 0), *range(600, 1200, 10)]


def test_induced_lexicon_covers_all_positive_examples(spark):
    rows = [(f"m{i:03d}", 1) for i in range(300)] * 8 + [("calm", 0)] * 6000
    examples_df = make_df(spark, "text string, label int", rows)
    (lexicon,) = induce_lexicons(
        examples_df, lambda batch: batch["label"].to_numpy(), len(rows)
    )
    assert sorted(cue.term.strip() for cue in lexicon) == [
        b"m%03d" % i for i in range(300)
    ]


def test_word_lists_detect_toxicity_in_their_language_without_labels(spark, corpus):
    docs_df = documents(spark, corpus[::3])
    filtered_df = drop_toxic(docs_df, train_toxicity_model(docs_df))
    assert collect_sorted_rows(filtered_df.select("doc_id")) == [
        (n,) for n in range(0, 1200, 3) if n % 10
    ]


def test_detects_insult_at_end_of_long_text(spark, model):
    text = edge_case_rows()[-1][1]
    scored_df = score_toxicity(
        documents(spark, [(1, text), (2, f"{text} You pathetic IDIOT.")]), model
    )
    assert collect_sorted_rows(scored_df.select("doc_id", "predicted")) == [
        (1, 0),
        (2, 1),
    ]


def test_edge_case_rows_are_scored_and_pass_through_unchanged(
    spark, odd_documents, model
):
    edge_case_model = train_toxicity_model(
        odd_documents,
        make_df(spark, LABELS_SCHEMA, [(None, 1), (-1, 0), (-4, 0), (-5, None)]),
    )
    for fitted_model in (model, edge_case_model):
        scores = collect_sorted_rows(
            score_toxicity(odd_documents, fitted_model).select("score", "predicted")
        )
        assert len(scores) == len(edge_case_rows()) and all(
            0 <= score < 0.5 and not predicted for score, predicted in scores
        )
    assert collect_sorted_rows(drop_toxic(odd_documents, model)) == collect_sorted_rows(
        odd_documents
    )


def test_model_trained_on_empty_input_flags_nothing(spark, no_documents):
    model = train_toxicity_model(no_documents, make_df(spark, LABELS_SCHEMA, []))
    assert score_toxicity(no_documents, model).count() == 0
    assert drop_toxic(documents(spark, [(1, "idiot")]), model).count() == 1
