"""Test PPM and the unigram baseline against dictionary-based reference implementations."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from carehouse.llm.ppm import ppm_scores
from carehouse.llm.unigram import unigram_scores
from tests.llm.corpus import documents, edge_case_rows, prose
from tests.support import assert_same_rows, collect_sorted_rows


class ReferencePpm:
    def __init__(self, texts, order):
        self.order = order
        self.successors = defaultdict(Counter)
        for ngram, count in Counter(
            ngram for text in texts for ngram in self.grams(text)
        ).items():
            for start in range(order + 1):
                self.successors[ngram[start:-1]][ngram[-1]] += count

    def grams(self, text):
        padded = b"\xff" * self.order + (text or "").encode() + b"\xfe"
        return [
            padded[start : start + self.order + 1]
            for start in range(len(padded) - self.order)
        ]

    def probability(self, ngram):
        excluded, escape_prob = set(), 1.0
        for start in range(self.order + 1):
            counts = {
                byte: n
                for byte, n in self.successors[ngram[start:-1]].items()
                if byte not in excluded
            }
            if ngram[-1] in counts:
                return escape_prob * (counts[ngram[-1]] - 0.5) / sum(counts.values())
            escape_prob *= len(counts) / 2 / sum(counts.values()) if counts else 1
            excluded |= set(counts)
        return escape_prob / (255 - len(excluded))

    def score(self, text):
        return sum(
            count * math.log10(self.probability(ngram))
            for ngram, count in Counter(self.grams(text)).items()
        )


def expected_unigram_scores(rows, train_texts):
    def tokenise(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in train_texts for token in tokenise(text))
    total = sum(counts.values())
    for doc_id, text in {row[:2] for row in rows}:
        token_counts = [counts[token] for token in tokenise(text)]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), total, score


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    return [
        (n, prose(rng, rng.randrange(80), "aa" if n < 50 else "cc")) for n in range(60)
    ]


def test_reference_ppm_probabilities_sum_to_one(rows):
    model = ReferencePpm([text for _, text in rows], 3)
    for context in (b"\xff\xff\xff", b" ta", b"zta", b"zzz"):
        assert sum(
            model.probability(context + bytes([byte])) for byte in range(255)
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "broadcast_keys"), [(1, 10**6), (3, 0), (5, 300)])
def test_ppm_matches_reference_with_broadcast_or_joined_contexts(
    spark, rows, order, broadcast_keys
):
    model = ReferencePpm([text for _, text in rows[:40]], order)
    scores_df = ppm_scores(
        documents(spark, rows), F.col("doc_id") < 40, order, broadcast_keys
    )
    expected = [
        (doc_id, len(text.encode()), model.score(text)) for doc_id, text in rows
    ]
    assert_same_rows(
        scores_df.select("doc_id", "n_bytes", "log10_probability"), expected
    )

    bits_per_byte = dict(
        collect_sorted_rows(
            scores_df.filter("doc_id >= 40 AND n_bytes > 99").select(
                "doc_id", "bits_per_byte"
            )
        )
    )
    assert max(bits_per_byte[n] for n in bits_per_byte if n < 50) < min(
        bits_per_byte[n] for n in bits_per_byte if n >= 50
    )


@pytest.mark.parametrize("broadcast_keys", [0, 20])
def test_unigram_scores_match_reference(spark, rows, broadcast_keys):
    scores_df = unigram_scores(
        documents(spark, rows), F.col("doc_id") < 40, broadcast_keys
    )
    assert_same_rows(
        scores_df.drop("text_hash"),
        expected_unigram_scores(rows, [text for _, text in rows[:40]]),
    )


def test_scores_each_distinct_edge_case_row_once(odd_documents):
    rows = edge_case_rows()
    train_filter = F.col("doc_id") > -6
    train_texts = [row[1] for row in rows if row[0] is not None and row[0] > -6]
    model = ReferencePpm(train_texts, 2)
    expected = [
        (doc_id, len((text or "").encode()), model.score(text))
        for doc_id, text in {row[:2] for row in rows}
    ]
    assert_same_rows(
        ppm_scores(odd_documents, train_filter, 2, 200).drop(
            "text_hash", "bits_per_byte"
        ),
        expected,
    )
    assert_same_rows(
        unigram_scores(odd_documents, train_filter, 50).drop("text_hash"),
        expected_unigram_scores(rows, train_texts),
    )


def test_untrained_model_is_uniform_and_empty_input_returns_no_rows(
    spark, no_documents
):
    untrained_args = documents(spark, [(1, "añ")]), F.lit(False)
    assert_same_rows(
        ppm_scores(*untrained_args).select("bits_per_byte"), [(math.log2(255),)]
    )
    assert_same_rows(
        unigram_scores(*untrained_args).drop("text_hash"), [(1, 2, 0, 0, 0.0)]
    )
    assert (
        ppm_scores(no_documents, F.lit(True)).count()
        == unigram_scores(no_documents, F.lit(True)).count()
        == 0
    )
