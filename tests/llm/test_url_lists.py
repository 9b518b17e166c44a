"""Tests for effective-dated URL lists against a per-capture replay of the entries. All hosts and lists are synthetic."""

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from carehouse.llm.url_lists import (
    ACTIONS,
    VERDICT_COLUMNS,
    apply_url_rules,
    build_validity_intervals,
)
from tests.support import assert_same_rows, make_df, collect_sorted_rows

ENTRIES_SCHEMA = "list_name string, pattern string, action string, effective_at timestamp, expires_at timestamp"
CAPTURES_SCHEMA = "page_id long, url string, fetched_at timestamp"


def day(number):
    return (
        None
        if number is None
        else datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(days=number)
    )


def build_intervals(spark, entries):
    return build_validity_intervals(
        make_df(
            spark,
            ENTRIES_SCHEMA,
            [(*entry[:3], *map(day, entry[3:])) for entry in entries],
        )
    )


def classify_captures(spark, entries, captures):
    captures_df = make_df(
        spark,
        CAPTURES_SCHEMA,
        [
            (page_id, url, day(fetch_day))
            for page_id, (url, fetch_day) in enumerate(captures)
        ],
    )
    return apply_url_rules(captures_df, build_intervals(spark, entries))


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("spam", "HTTP://A.example.:80/x//?q", "Block", 1, None),
        ("spam", "a.example/x", "remove", 5, None),
        ("spam", "a.example/x", "block", 9, 20),
        ("spam", "a.example/x", "block", 9, 12),
        ("spam", "a.example/x", "allow", 9, None),
        (None, "a.example", "allow", 3, None),
        ("spam", "b.example", "block", 4, 4),
        *[
            ("spam", None, "block", 1),
            ("spam", "/x", "block", 1),
            ("spam", "c", "ban", 1),
            ("spam", "c", "block"),
        ],
    ]
    assert collect_sorted_rows(build_intervals(spark, entries)) == [
        ("spam", "a.example/x", "block", day(1), day(5)),
        ("spam", "a.example/x", "block", day(9), day(20)),
        (None, "a.example", "allow", day(3), None),
    ]


def test_verdicts_match_reference_replay_with_skewed_hosts(spark):
    rng = random.Random(4)
    hosts = ["hot.example"] * 4 + ["m.hot.example", "example", "shot.example"]
    paths = ["", "/a", "/a/b", "/ab"]

    def random_url():
        return rng.choice(hosts) + rng.choice(paths)

    entries = [
        (
            rng.choice("xy"),
            random_url(),
            rng.choice(ACTIONS),
            start,
            rng.choice([None, start + 3]),
        )
        for start in rng.choices(range(40), k=150)
    ]
    captures = [(random_url(), rng.randrange(-2, 45)) for _ in range(400)]

    def replay_entries(url, fetch_day):
        (host, _, path), latest_entries, active_rules = url.partition("/"), {}, []
        for name, pattern, action, start, end in sorted(
            entries, key=lambda e: (e[3], ACTIONS.index(e[2]), not e[4])
        ):
            if start <= fetch_day:
                latest_entries[name, pattern] = action, end
        for (name, pattern), (action, end) in latest_entries.items():
            domain, _, prefix = pattern.partition("/")
            matches = f".{host}".endswith(f".{domain}") and (
                not prefix or f"{path}/".startswith(f"{prefix}/")
            )
            if matches and action != "remove" and (end is None or fetch_day < end):
                active_rules.append(
                    (
                        domain.count("."),
                        pattern.count("/"),
                        action == "block",
                        name,
                        pattern,
                    )
                )
        return *max(active_rules, default=(0, 0, False, None, None))[2:], len(
            active_rules
        )

    result = classify_captures(
        spark,
        entries,
        [(f"https://{url}?q=/z", fetch_day) for url, fetch_day in captures],
    )
    expected = [
        (page_id, *replay_entries(*capture)) for page_id, capture in enumerate(captures)
    ]
    assert_same_rows(
        result.select("page_id", "blocked", "list_name", "pattern", "active_rules"),
        expected,
    )


def test_preserves_all_edge_case_captures(spark):
    deep_url = "https://" + "a." * 3000 + "bad.example" + "/x" * 3000
    urls = [
        "ftp://user:pw@WWW.Bad.Example.:21",
        deep_url,
        deep_url,
        "https://bad.example.org/bad.example",
        "",
        "://",
        None,
    ]
    captures_df = make_df(
        spark,
        CAPTURES_SCHEMA,
        [(1, url, day(2)) for url in urls] + [(None, "bad.example", None)],
    )
    captures_df = captures_df.withColumns(
        {
            name: F.lit("theirs")
            for name in ("blocked", "pattern", "row", "rule", "host", "at")
        }
    )
    result = apply_url_rules(
        captures_df, build_intervals(spark, [(None, "bad.example", "block", 1)])
    )
    assert result.columns == [
        "page_id",
        "url",
        "fetched_at",
        "row",
        "rule",
        "host",
        "at",
        *VERDICT_COLUMNS,
    ]
    expected = [(url, "theirs", url in urls[:3]) for url in [*urls, "bad.example"]]
    assert_same_rows(result.select("url", "row", "blocked"), expected)


def test_handles_empty_lists_and_empty_captures(spark):
    assert collect_sorted_rows(
        classify_captures(spark, [], [("a.example", 1)]).select(
            "blocked", "active_rules"
        )
    ) == [(False, 0)]
    assert classify_captures(spark, [("x", "a.example", "block", 1)], []).count() == 0
