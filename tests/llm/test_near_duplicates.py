"""Test min-max hashing against its theoretical guarantees, and near-duplicate groups against all-pairs comparison."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from carehouse.llm.minmax_hash import Banding, shingle_sets, signatures
from carehouse.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_groups,
    rarest_shingle_buckets,
)
from tests.llm.corpus import documents, edge_case_rows, words
from tests.support import assert_same_rows, make_df, collect_sorted_rows


def shingles(text, size):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, min(len(tokens), 1)))
    }


def brute_force_clusters(rows, shingle_size, min_percent=80):
    sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in sets}
    for a, b in combinations(sets, 2):
        if b not in clusters[a] and 0 < min_percent * len(
            sets[a] | sets[b]
        ) <= 100 * len(sets[a] & sets[b]):
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return [
        (
            doc_id,
            len(sets[doc_id]),
            min(clusters[doc_id]),
            doc_id == min(clusters[doc_id]),
        )
        for doc_id in sets
    ]


def apply_random_edits(rng, tokens, num_edits):
    tokens = list(tokens)
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = f"edit{rng.randrange(3)}"
    return tokens


def make_overlapping_sets(num_pairs, shared, own):
    """Generate pairs of overlapping random sets and return their flattened values and each set's start offset."""
    values = np.random.default_rng(0).integers(
        2**64, size=(num_pairs, shared + 2 * own), dtype=np.uint64
    )
    set_pairs = np.hstack([values[:, : shared + own], values[:, own:]])
    return set_pairs.ravel(), np.arange(2 * num_pairs) * (shared + own)


@pytest.mark.parametrize("size", [1, 4, 5])
def test_shingle_set_sizes_match_reference(size):
    texts = ["", "a", "a b c", "A b c d", "a b c d a b c d a", " \n", "É é x y z w"]
    _, offsets = shingle_sets(pa.array(texts), size)
    assert np.diff(offsets).tolist() == [len(shingles(text, size)) for text in texts]


def test_jaccard_estimate_is_unbiased_and_has_lower_variance_than_minhash_with_twice_the_permutations():
    signature_matrix = signatures(
        *make_overlapping_sets(40_000, shared=2, own=1), permutations=32
    )
    matches = signature_matrix[::2] == signature_matrix[1::2]
    minmax_estimates = matches[:, np.r_[:16, 32:48]].mean(axis=1)
    minhash_estimates = matches[:, :32].mean(axis=1)
    assert minmax_estimates.mean() == pytest.approx(0.5, abs=0.002)
    assert minmax_estimates.var() < 0.75 * minhash_estimates.var()


@pytest.mark.parametrize("miss_rate", [1e-2, 1e-5])
def test_lsh_banding_meets_target_miss_rate_at_similarity_threshold(miss_rate):
    buckets = Banding.for_similarity(0.8, miss_rate).buckets(
        *make_overlapping_sets(20_000, shared=16, own=2)
    )
    expected_misses = 20_000 * miss_rate
    assert (
        np.count_nonzero((buckets[::2] != buckets[1::2]).all(axis=1))
        <= expected_misses + 3 * expected_misses**0.5
    )


@pytest.mark.parametrize(
    "similarity", [Similarity(4, block_shingles=2000), Similarity(5, min_percent=60)]
)
def test_groups_match_brute_force(spark, similarity):
    rng = random.Random(6)
    base, revision, shared_prefix = words(rng, 120), words(rng, 100), words(rng, 60)
    # A third of the rows are variants of one text; for many, the best match is just below the similarity threshold.
    texts = [apply_random_edits(rng, base, rng.randrange(1, 9)) for _ in range(150)]
    texts += [revision := apply_random_edits(rng, revision, 2) for _ in range(40)]
    texts += [shared_prefix + words(rng, rng.randrange(4, 40)) for _ in range(100)]
    texts += [words(rng, rng.randrange(6)) for _ in range(100)] + [
        [word.upper() for word in texts[0]]
    ] * 50
    texts += [list("abcdefgh"), list("abcdefg"), list("abcde")]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))

    expected = brute_force_clusters(
        rows, similarity.shingle_words, similarity.min_percent
    )
    assert_same_rows(
        near_duplicate_groups(documents(spark, rows), similarity), expected
    )


def test_finds_duplicate_pair_when_neither_matches_first_bucket_member(spark):
    prefix = [f"w{i}" for i in range(100)]
    suffixes = {doc_id: [f"own{doc_id}-{i}" for i in range(15)] for doc_id in range(40)}
    rows = [(doc_id, " ".join(prefix + suffix)) for doc_id, suffix in suffixes.items()]
    rows += [
        (100 + n, " ".join(prefix + [f"late{n}-{i}" for i in range(12)]))
        for n in range(2)
    ]
    expected = brute_force_clusters(rows, 4)
    assert [row for row in expected if not row[3]] == [(101, 109, 100, False)]
    assert_same_rows(
        near_duplicate_groups(
            documents(spark, rows), Similarity(4, block_shingles=500)
        ),
        expected,
    )


def test_rarest_shingle_buckets_prune_candidates_without_losing_similar_pairs(spark):
    rng = random.Random(16)
    base, texts = [f"w{i}" for i in range(150)], []
    for num_edits in rng.choices(range(1, 12), k=300):
        positions = rng.sample(range(150), num_edits)
        texts.append(
            " ".join(
                f"x{rng.randrange(50)}" if i in positions else word
                for i, word in enumerate(base)
            )
        )
    sets = [shingles(text, 4) for text in texts]
    nodes_df = make_df(
        spark,
        "node long, n_shingles long, text string",
        zip(range(300), map(len, sets), texts),
    )
    buckets = defaultdict(list)
    for bucket, node in collect_sorted_rows(
        rarest_shingle_buckets(nodes_df, Similarity(4))
    ):
        buckets[bucket].append(node)

    candidate_pairs = {
        pair for nodes in buckets.values() for pair in combinations(nodes, 2)
    }
    similar_pairs = {
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if 5 * len(x & y) >= 4 * len(x | y)
    }
    assert (
        similar_pairs
        and similar_pairs <= candidate_pairs
        and len(candidate_pairs) < 4 * len(similar_pairs)
    )


def test_deduplicates_edge_case_rows_to_one_per_id(spark, odd_documents):
    near_duplicate_df = documents(
        spark, [(5, edge_case_rows()[-1][1] + " and one more")]
    )
    deduped_df = drop_near_duplicates(
        odd_documents.unionByName(near_duplicate_df, allowMissingColumns=True)
    )
    rows = collect_sorted_rows(deduped_df)
    assert deduped_df.columns == odd_documents.columns and set(rows) <= set(
        collect_sorted_rows(odd_documents)
    )
    assert [row[0] for row in rows] == list(range(-7, 0))


def test_empty_input_returns_no_groups(no_documents):
    assert near_duplicate_groups(no_documents).count() == 0
