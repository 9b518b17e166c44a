"""Test nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from carehouse.llm.neighbours import (
    build_index,
    tune_search_params,
    exact_neighbours,
    nearest_neighbours,
)
from carehouse.llm.projection_forest import Forest
from tests.support import assert_same_rows, make_df, collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors, query_ids, k):
    for query_id in query_ids:
        scores = {
            i: math.fsum(vector * vectors[query_id])
            for i, vector in enumerate(vectors)
            if i != query_id
        }
        for rank, neighbour_id in enumerate(
            sorted(scores, key=lambda i: (-scores[i], i))[:k], start=1
        ):
            yield query_id, rank, neighbour_id, scores[neighbour_id]


def test_each_tree_indexes_every_vector_once_even_when_identical():
    for vectors in (np.random.default_rng(0).normal(size=(333, 5)), np.ones((333, 5))):
        forest = Forest.from_bytes(
            Forest.grow(
                np.arange(333), vectors, trees=3, leaf_size=10, seed=0
            ).to_bytes()
        )
        leaves = list(forest.leaves(vectors[0]))
        assert (
            max(map(len, leaves)) <= 10
            and np.bincount(np.concatenate(leaves)).tolist() == [3] * 333
        )


@pytest.mark.parametrize(
    "shape", ["clustered", "uniform with unequal lengths", "a third are copies"]
)
def test_recall_is_at_least_90_percent_and_scores_are_exact(spark, shape):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16))
    if shape == "clustered":
        vectors = 0.1 * vectors + rng.normal(size=(40, 16))[rng.integers(40, size=3000)]
    elif shape == "a third are copies":
        vectors[::3] = vectors[0]
    else:
        vectors *= rng.lognormal(0, 0.5, size=(3000, 1))
    df = make_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    index = build_index(df, trees=8, leaf_size=16, shard_rows=500)
    queries_df = df.filter("vec_id % 20 = 0")
    expected = list(brute_force_knn(vectors, range(0, 3000, 20), 10))
    shard_sizes = [
        len(Forest.from_bytes(forest).ids)
        for (forest,) in collect_sorted_rows(index.forests.select("forest"))
    ]
    assert sum(shard_sizes) == 3000 and max(shard_sizes) < 600
    assert_same_rows(exact_neighbours(index, queries_df, 10), expected)

    search_params = tune_search_params(index, queries_df, 10, sample_size=50)
    actual = collect_sorted_rows(
        nearest_neighbours(index, queries_df, 10, search_params)
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)
    assert [row[3] for row in actual] == pytest.approx(
        [vectors[row[0]] @ vectors[row[2]] for row in actual], rel=1e-12
    )
    assert shape != "clustered" or (
        search_params.regions <= 4 and search_params.leaves <= 20
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, -1.0]),
        (2, [9.0, 9.0]),
        (None, [5.0, 5.0]),
    ]
    rows += [
        (4, [1e-100, 1e100]),
        (7, [1.0, 1.0, 1.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    df = make_df(spark, EMBEDDINGS_SCHEMA, rows).withColumns(
        {name: F.lit("x") for name in ("score", "shard", "length")}
    )
    neighbours_df = nearest_neighbours(
        build_index(df), df.filter("vec_id NOT IN (2, 3, 4)")
    )
    assert collect_sorted_rows(neighbours_df) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, 1e-100),
    ]


def test_empty_index_or_queries_return_no_rows(spark):
    df = make_df(spark, EMBEDDINGS_SCHEMA, [(1, [1.0]), (2, [2.0])])
    empty_df = make_df(spark, EMBEDDINGS_SCHEMA, [])
    assert nearest_neighbours(build_index(empty_df), df).count() == 0
    assert nearest_neighbours(build_index(df), empty_df).count() == 0
