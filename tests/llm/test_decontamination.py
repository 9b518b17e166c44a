"""Test block-max WAND against exhaustive scoring, and leak detection on injected synthetic benchmark items."""

import random

import numpy as np
import pytest

from carehouse.llm.block_max_wand import BlockMaxIndex
from carehouse.llm.decontamination import (
    LeakRules,
    completion_items,
    drop_leaks,
    find_leaks,
    flag_leaks,
)
from tests.llm.corpus import documents, edge_case_rows, prose, words
from tests.support import assert_same_rows, make_df, collect_sorted_rows

ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("block_size", [1, 4, 1000])
@pytest.mark.parametrize("threshold", [0.01, 1.0, 2.5])
def test_search_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(2)
    frequencies = 1 / np.arange(2, 82)
    # Weights are multiples of 1/64, so sums are exact and many equal the threshold.
    weights = (
        (rng.random((300, 80)) < 2 * frequencies) * rng.integers(1, 64, (300, 80)) / 64
    )
    query_term_mask = rng.random((200, 80)) < 3 * frequencies
    entries, terms = np.nonzero(weights)
    index = BlockMaxIndex(terms * 7919, entries, weights[entries, terms], block_size)

    queries, terms = (np.tile(indices, 2) for indices in np.nonzero(query_term_mask))
    term_ids = index.term_numbers(terms * 7919)
    hits = sorted(
        zip(*index.search(queries[term_ids >= 0], term_ids[term_ids >= 0], threshold))
    )
    scores = query_term_mask @ weights.T
    assert hits and hits == [
        (*idx, scores[tuple(idx)]) for idx in np.argwhere(scores >= threshold)
    ]


def test_completion_items_splits_text_into_question_and_answer(spark):
    benchmark_df = make_df(
        spark,
        "item_id long, text string",
        [(1, "a b\nc d e f g h"), (2, "a"), (3, ""), (4, None)],
    )
    expected = [(1, "a b c d e f", "g h"), (2, "a", ""), (3, "", ""), (4, None, None)]
    assert collect_sorted_rows(completion_items(benchmark_df)) == expected


@pytest.mark.parametrize("index_words", [10**6, 1500])
def test_detects_injected_items_at_any_offset_without_false_positives(
    spark, index_words
):
    rng = random.Random(7)
    items = [
        (n, " ".join(words(rng, 12 + 5 * n)), " ".join(words(rng, 1 + n % 8)))
        for n in range(30)
    ]
    rows = [(n, prose(rng, 300)) for n in range(100)]
    expected = []
    for offset in range(70):
        item_id, question, answer = items[offset % 30]
        with_answer = offset % 2 == 0
        leak = (
            f"{question}\nAnswer: {answer}"
            if with_answer
            else question.upper().replace(" ", "!! ")
        )
        rows.append(
            (
                1000 + offset,
                f"{prose(rng, offset, 'bb')}{leak} {prose(rng, offset % 3, 'bb')}",
            )
        )
        expected.append((1000 + offset, item_id, 1.0, 1.0, float(with_answer)))
    question = items[10][1].split()
    rows += [
        (2000, " ".join(rng.sample(question, len(question)))),
        (2001, " ".join(question[:20])),
    ]

    leaks_df = find_leaks(
        documents(spark, rows),
        make_df(spark, ITEMS_SCHEMA, items),
        LeakRules(index_words=index_words),
    )
    assert_same_rows(leaks_df, expected)


def test_detects_lightly_edited_item(spark):
    rng = random.Random(8)
    questions = [words(rng, 40) for _ in range(20)]
    edited = [*questions[3][:10], "changed", *questions[3][11:25], *questions[3][26:]]
    items_df = make_df(
        spark,
        ITEMS_SCHEMA,
        [(n, " ".join(question), None) for n, question in enumerate(questions)],
    )
    flags_df = flag_leaks(
        documents(spark, [(1, " ".join(edited)), (2, prose(rng, 99))]), items_df
    )
    assert_same_rows(
        flags_df.drop("bm25_share"),
        [(1, True, [3], 0.95, 0.0), (2, False, [], 0.0, 0.0)],
    )


@pytest.mark.parametrize("index_words", [10**6, 300])
def test_detects_segment_length_verbatim_excerpt_at_any_offset(spark, index_words):
    rng = random.Random(9)
    short_item = words(rng, 59)
    long_item = words(rng, 500)
    texts = [
        (1, " ".join(short_item)),
        (2, " ".join(long_item)),
        (3, " ".join(long_item)),
    ]
    items_df = completion_items(make_df(spark, "item_id long, text string", texts))
    excerpts = [(short_item[-35:], [1]), (long_item[100:300], [2, 3])]
    excerpts += [(long_item[start : start + 32], [2, 3]) for start in range(469)]
    excerpts += [(long_item[start : start + 31], []) for start in range(470)]
    rows = [
        (n, prose(rng, n % 70, "bb") + " ".join(excerpt))
        for n, (excerpt, _) in enumerate(excerpts)
    ]
    flags_df = flag_leaks(
        documents(spark, rows), items_df, LeakRules(index_words=index_words)
    )
    expected = [
        (n, bool(item_ids), item_ids) for n, (_, item_ids) in enumerate(excerpts)
    ]
    assert_same_rows(flags_df.select("doc_id", "contaminated", "item_ids"), expected)


def test_answer_without_question_is_flagged_only_when_long(spark):
    rng = random.Random(10)
    items = [(size, prose(rng, 80), prose(rng, size, "cc")) for size in (1, 15, 16, 25)]
    rows = [(size, prose(rng, 50, "bb") + answer) for size, _, answer in items]
    leaks_df = find_leaks(documents(spark, rows), make_df(spark, ITEMS_SCHEMA, items))
    assert_same_rows(leaks_df, [(16, 16, 1.0, 0.0, 1.0), (25, 25, 1.0, 0.0, 1.0)])


def test_handles_edge_case_documents_and_items(spark, odd_documents, no_documents):
    suffix = " ".join(edge_case_rows()[-1][1].split()[-30:])
    rows = [
        (1, suffix, ""),
        (1, suffix, ""),
        (None, None, "No id at all."),
        (3, "", None),
        (4, "?!", "..."),
    ]
    items_df = make_df(spark, ITEMS_SCHEMA, rows)
    assert collect_sorted_rows(find_leaks(odd_documents, items_df)) == [
        (-7, 1, 1.0, 1.0, 0.0),
        (None, None, 1.0, 0.0, 1.0),
    ]
    clean_rows = [
        row
        for row in collect_sorted_rows(odd_documents)
        if row[0] != -7 and row[1] != "no id at all"
    ]
    assert (
        collect_sorted_rows(
            drop_leaks(odd_documents, items_df, LeakRules(index_words=20))
        )
        == clean_rows
    )
    assert (
        find_leaks(odd_documents, items_df.filter("false")).count()
        == flag_leaks(no_documents, items_df).count()
        == 0
    )
