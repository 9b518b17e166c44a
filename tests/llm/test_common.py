"""Test the array, word-splitting and sampling helpers against pure Python references."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carehouse.llm.common.arrays import KeyHashTable
from carehouse.llm.common.components import (
    local_connected_components,
    smallest_reachable,
)
from carehouse.llm.common.logistic import fit_logistic, sigmoid
from carehouse.llm.common.sampling import bounded_sample, sample_labels
from carehouse.llm.common.words import split_normalised_words, split_on_whitespace
from tests.support import make_df, collect_sorted_rows

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
keys = st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(-3, 3))


def group_words_by_text(words):
    strings = words.strings().to_pylist()
    offsets = words.offsets()
    return [strings[start:stop] for start, stop in zip(offsets, offsets[1:])]


@hypothesis_settings
@given(keys.map(set).map(list), keys)
def test_hash_table_finds_exactly_the_stored_keys(stored, lookups):
    indices = KeyHashTable(np.array(stored, np.int64)).find(
        np.array(lookups + stored, np.int64)
    )
    assert indices.tolist() == [
        stored.index(key) if key in stored else -1 for key in lookups + stored
    ]


def test_hash_table_resolves_collisions():
    all_keys = np.random.default_rng(0).permutation(400_000) ** 3
    assert np.array_equal(
        KeyHashTable(all_keys[:300_000]).find(all_keys),
        np.r_[0:300_000, [-1] * 100_000],
    )


@hypothesis_settings
@given(st.lists(st.text("aAbÉ \t\n\x0b\x1c\x00\xa0", max_size=40), min_size=1))
def test_whitespace_split_matches_python_with_one_unique_hash_per_word(texts):
    words = split_on_whitespace(pa.array(["skipped", *texts])[1:])
    assert group_words_by_text(words) == [
        text.encode().lower().split() for text in texts
    ]
    pairs = set(zip(words.strings().to_pylist(), words.hashes().tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_long_word_hash_depends_on_every_byte_and_its_position():
    variants = ["a" * 8 + "b" * 8 + "c" * 8, "a" * 8 + "c" * 8 + "b" * 8]
    variants += ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    assert len(set(split_on_whitespace(pa.array(variants)).hashes())) == len(variants)


def test_normalisation_folds_case_and_strips_punctuation():
    text = "¿Qué DIJO?—«Straße», x_y…3.5%\xa0ok。"
    assert group_words_by_text(split_normalised_words(pa.array([text]))) == [
        [w.encode() for w in re.findall(r"[^\W_]+", text.casefold())]
    ]


def test_logistic_regression_recovers_coefficients_from_soft_targets():
    features = np.random.default_rng(0).normal(size=(5000, 3))
    model = fit_logistic(features, sigmoid(features @ [2, -1, 0] + 0.5), ridge=1e-6)
    assert [*model.weights, model.bias] == pytest.approx([2, -1, 0, 0.5], abs=1e-2)


def test_bounded_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    first, second = (
        collect_sorted_rows(
            bounded_sample(spark.range(5000, numPartitions=n), 100, "id")
        )
        for n in (1, 7)
    )
    assert first == second and len(first) == 100 and first[-1][0] > 2500


def test_sample_labels_drops_conflicting_and_invalid_labels(spark):
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, None),
        (3, 0),
        (3, 1),
        (4, 7),
        (None, 1),
        (5, None),
    ]
    assert collect_sorted_rows(
        sample_labels(make_df(spark, "doc_id long, toxic int", rows), "toxic", 10)
    ) == [(1, 1), (2, 0)]


def test_local_and_distributed_connected_components_match(spark):
    chain = random.Random(2).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(leaf, 500) for leaf in range(200, 260)],
        (7, 7),
        (9, 8),
        (8, 9),
    ]
    expected = {
        **dict.fromkeys(chain, 100),
        **dict.fromkeys([*range(200, 260), 500], 200),
        7: 7,
        8: 8,
        9: 8,
    }
    assert dict(zip(*local_connected_components(*np.array(edges).T))) == expected
    assert (
        dict(
            collect_sorted_rows(
                smallest_reachable(
                    make_df(spark, "node long, neighbor long", edges), 50
                )
            )
        )
        == expected
    )
