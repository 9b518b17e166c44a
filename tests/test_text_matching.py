"""Test catalog matching for notes and claim descriptions against brute-force results."""

from collections import Counter

import pytest

from carehouse.extraction.queries import note_catalog_mentions
from carehouse.models.queries import claim_text_to_catalog
from tests.brute_force import normalize_text, find_nearest_match, words
from tests.support import assert_same_rows, read_input

pytestmark = pytest.mark.parametrize("data", ["messy", "empty", "sample"])


def test_finds_all_catalog_names_mentioned_in_notes(spark, request, data):
    data_dir = request.getfixturevalue(data)
    tokenized_names = [
        (row["code"], words(row["name"])) for row in read_input(data_dir, "pathologies")
    ]
    phrases = [
        (code, len(tokens), f" {' '.join(tokens)} ")
        for code, tokens in tokenized_names
        if code is not None and tokens
    ]
    max_match_lengths = Counter()
    for row in read_input(data_dir, "consultas"):
        note = f" {' '.join(words(row['closure']))} "
        for code, length, phrase in phrases:
            if phrase in note:
                max_match_lengths[row["id"], code] = max(
                    max_match_lengths[row["id"], code], length
                )
    assert_same_rows(
        note_catalog_mentions(spark, data_dir),
        [(*key, length) for key, length in max_match_lengths.items()],
    )


def test_claims_with_unknown_codes_match_nearest_catalog_name(spark, request, data):
    data_dir = request.getfixturevalue(data)
    catalog = [
        row for row in read_input(data_dir, "pathologies") if row["code"] is not None
    ]
    catalog_codes = {row["code"] for row in catalog}
    entries = [
        (normalize_text(row["name"]), row["code"])
        for row in catalog
        if row["name"] is not None
    ]
    unmatched_counts = Counter(
        row["diagnosis"]
        for row in read_input(data_dir, "claims")
        if row["cie10"] not in catalog_codes
    )
    expected = [
        (
            text,
            claim_count,
            *reversed(
                find_nearest_match(normalize_text(text), entries, 3) or (None, None)
            ),
        )
        for text, claim_count in unmatched_counts.items()
        if text is not None
    ]
    assert_same_rows(claim_text_to_catalog(spark, data_dir), expected)
