"""Test the generic operators against brute-force results, using data spread over multiple partitions."""

import math
import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import combinations_with_replacement

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from carehouse.operators import ordered
from carehouse.operators.components import connected_components
from carehouse.operators.cooccurrence import cooccurrence_counts
from carehouse.operators.dedup import keep_first, keep_last, nulls_last
from carehouse.operators.intervals import best_covering_period
from carehouse.operators.joins import lookup_join, find_existing_keys, with_match_flag
from carehouse.operators.phrases import find_phrases
from carehouse.operators.quantiles import approximate_quantiles, exact_quantiles
from carehouse.operators.similarity import nearest_label
from carehouse.session import temporary_settings
from tests import brute_force
from tests.support import assert_same_rows, make_df, collect_sorted_rows


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def chance():
    return random.Random(3)


def test_row_numbers_are_gapless_and_ordered_across_partitions(spark, chance):
    values = [
        chance.choice(
            [None, "same", "same", "9", "10", "😀", "～", str(chance.random())]
        )
        for _ in range(900)
    ]
    df = make_df(spark, "value string", [(value,) for value in values]).repartition(7)
    numbered_df = ordered.with_row_number(
        df, [F.asc_nulls_last("value")], "number", start=11
    )
    assert collect_sorted_rows(numbered_df) == list(
        enumerate(sorted(values, key=lambda value: (value is None, value)), 11)
    )


@pytest.mark.parametrize("groups", [["member"], []])
def test_running_aggregates_match_window_functions(spark, chance, groups):
    members = [None, 0, 0, 0, 0, 0, 0, 1, 2, 3]
    records = [
        (chance.choice(members), chance.choice([None, 5, 5, chance.randrange(40)]))
        for _ in range(800)
    ]
    df = (
        make_df(spark, "member int, day int", records)
        .select(*groups, "day")
        .repartition(7)
    )
    value = F.col("day") * 7 % 11
    order_by = [F.desc_nulls_last("day")]
    actual = ordered.with_running_aggregates(
        df,
        groups,
        order_by,
        step=ordered.running_total(F.lit(1)),
        low=ordered.running_min(value),
        high=ordered.running_max(value),
        before=ordered.previous_row("day"),
    )
    window = Window.partitionBy(*groups).orderBy(*order_by)
    expected = df.select(
        "*",
        F.row_number().over(window),
        F.min(value).over(window),
        F.max(value).over(window),
        F.lag(F.struct("day")).over(window).cast("string"),
    )
    assert collect_sorted_rows(
        actual.withColumn("before", F.col("before").cast("string"))
    ) == collect_sorted_rows(expected)


def test_lookup_matches_null_keys_only_when_enabled(spark):
    df = make_df(spark, "key int", [(1,), (2,), (None,)])
    lookup_df = make_df(
        spark, "key int, name string", [(1, "a"), (1, "b"), (None, "c")]
    )
    assert_same_rows(
        lookup_join(df, lookup_df, "key"), [(1, "a"), (1, "b"), (2, None), (None, None)]
    )
    assert_same_rows(
        lookup_join(df, lookup_df, "key", "inner", match_nulls=True),
        [(1, "a"), (1, "b"), (None, "c")],
    )
    assert_same_rows(
        with_match_flag(df, lookup_df, "key", "known"),
        [(1, True), (2, False), (None, False)],
    )
    assert_same_rows(find_existing_keys(lookup_df, df, ["key"]), [(1,)])


def test_deduplication_keeps_one_row_per_key(spark):
    df = make_df(
        spark,
        "key int, rank int, name string",
        [(1, None, "a"), (1, 2, None), (1, 3, "c"), (None, 1, "d")],
    )
    assert_same_rows(
        keep_first(df, ["key"], ["rank"]), [(1, None, "a"), (None, 1, "d")]
    )
    assert_same_rows(
        keep_first(df, ["key"], nulls_last("rank")), [(1, 2, None), (None, 1, "d")]
    )
    assert_same_rows(
        keep_last(df, ["key"], ["rank"], F.count("*").alias("n")),
        [(1, 3, "c", 3), (None, 1, "d", 1)],
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain_edges = [(node, node + 1) for node in range(200)]
    star_edges = [(1000, node) for node in range(1001, 1300)]
    other_edges = [
        (-5, 2**62),
        (2**62, -5),
        (7000, 7000),
        (8000, 8001),
        (8001, 8002),
        (8002, 8000),
    ]
    nodes_by_component: dict[int, set[int]] = {}
    edges_df = make_df(
        spark, "node long, neighbor long", chain_edges + star_edges + other_edges
    )
    for node, component in connected_components(edges_df).collect():
        nodes_by_component.setdefault(component, set()).add(node)
    expected = [
        {-5, 2**62},
        set(range(201)),
        set(range(1000, 1300)),
        {8000, 8001, 8002},
    ]
    assert sorted(nodes_by_component.values(), key=min) == expected


@pytest.mark.parametrize("max_edits", [1, 3])
def test_nearest_label_matches_brute_force(spark, chance, max_edits):
    def random_string(length):
        return "".join(chance.choices("abcñ😀 ", k=length))

    def apply_random_edits(text):
        for _ in range(chance.randrange(6)):
            position = chance.randrange(len(text) + 1)
            text = (
                text[:position]
                + random_string(chance.randrange(2))
                + text[position + chance.randrange(2) :]
            )
        return text

    entries = [
        (
            random_string(chance.randrange(22)) + chance.choice(["", " del lado"]),
            f"L{n % 60:02d}",
        )
        for n in range(90)
    ]
    texts = {apply_random_edits(chance.choice(entries)[0]) for _ in range(500)}
    actual = nearest_label(
        make_df(spark, "text string", [(text,) for text in texts]),
        make_df(spark, "text string, label string", entries),
        max_edits,
    )
    expected = {
        text: brute_force.find_nearest_match(text, entries, max_edits) for text in texts
    }
    assert_same_rows(
        actual, [(text, best[1], best[0]) for text, best in expected.items() if best]
    )


def test_best_covering_period_handles_nested_and_unbounded_periods(spark, chance):
    def random_date():
        return date(2024, 1, 1) + timedelta(chance.randrange(300))

    periods = [
        (
            chance.randrange(4),
            start := random_date(),
            start + timedelta(chance.randrange(-2, 40)),
            n,
        )
        for n in range(90)
    ]
    periods += [(0, date.min, date.max, 90), (None, date.min, date.max, 91)]
    periods += [(1, None, date.max, 92), (2, random_date(), None, 93)]
    lookups = {(chance.randrange(5), random_date()) for _ in range(900)} | {
        (0, date.min),
        (0, date.max),
        (0, None),
        (None, random_date()),
    }
    actual = best_covering_period(
        make_df(spark, "key int, day date", lookups),
        make_df(spark, "key int, start_date date, end_date date, id int", periods),
        "key",
        "day",
        F.struct("start_date", "id"),
    )
    non_null_periods = [period for period in periods if None not in period]
    covering_periods = {
        (key, day): [
            (start, n)
            for period_key, start, end, n in non_null_periods
            if period_key == key and start <= day < end
        ]
        for key, day in lookups
        if day
    }
    expected = [
        (*lookup, max(candidates)[1])
        for lookup, candidates in covering_periods.items()
        if candidates
    ]
    assert_same_rows(actual.select("key", "day", "best.id"), expected)


def test_exact_quantiles_use_nearest_rank_method(spark, chance):
    groups = {
        key: sorted(chance.randrange(200) for _ in range(size))
        for key, size in ((None, 4), (1, 1), (2, 701))
    }
    df = make_df(
        spark,
        "key int, value int",
        [(key, value) for key in groups for value in [None, *groups[key]]],
    )
    quantiles = {"low": Fraction(1, 4), "high": Fraction(3, 4)}
    expected = [
        (
            key,
            len(values),
            *[
                values[math.ceil(quantile * len(values)) - 1]
                for quantile in quantiles.values()
            ],
        )
        for key, values in groups.items()
    ]
    assert_same_rows(exact_quantiles(df, ["key"], "value", quantiles), expected)


def test_approximate_quantiles_preserve_decimal_precision(spark):
    amounts = [
        Decimal("-1234567890123456.78"),
        Decimal("0.07"),
        Decimal("9999999999999999.99"),
    ]
    df = make_df(
        spark, "key int, value decimal(18,2)", [(None, amount) for amount in amounts]
    )
    estimates = approximate_quantiles(
        df, ["key"], "value", {"low": 0.1, "middle": 0.5, "high": 0.99}
    )
    assert_same_rows(estimates, [(None, 3, *amounts)])


def test_cooccurrence_counts_all_item_pairs_in_each_basket(spark, chance):
    baskets = [
        chance.sample(range(30), chance.choice([0, 1, 2, 2, 5, 30])) for _ in range(300)
    ]
    df = make_df(
        spark, "items array<int>", [(basket,) for basket in baskets]
    ).repartition(3)
    expected = Counter(
        pair
        for basket in baskets
        for pair in combinations_with_replacement(sorted(basket), 2)
    )
    assert_same_rows(
        cooccurrence_counts(df, 30),
        [(*pair, count) for pair, count in expected.items()],
    )


def test_find_phrases_returns_nested_overlapping_and_trailing_matches(spark, chance):
    texts = [
        (text_no, chance.choices("abc", k=chance.choice([0, 1, 9, 400])))
        for text_no in range(20)
    ]
    phrases = [
        (phrase_no, chance.choices("abcd", k=chance.randrange(6)))
        for phrase_no in range(40)
    ]
    actual = find_phrases(
        make_df(spark, "text_no int, words array<string>", texts),
        make_df(spark, "phrase_no int, words array<string>", phrases),
    )
    expected = [
        (text_no, phrase_no, len(phrase))
        for text_no, text in texts
        for phrase_no, phrase in phrases
        for start in range(len(text))
        if phrase and text[start : start + len(phrase)] == phrase
    ]
    assert_same_rows(actual, expected)
