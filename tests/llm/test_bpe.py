"""Test pre-tokenisation against the reference regex and BPE encoding against tiktoken."""

import base64
import os
import random
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carehouse.llm.bpe import Vocabulary, decode_tokens, encode_texts, tokens_covering
from carehouse.llm.pretokenizer import split_pieces
from carehouse.llm.queries import MULTILINGUAL_RANKS, multilingual_vocabulary
from tests.llm.corpus import documents, edge_case_rows
from tests.support import make_df, collect_sorted_rows

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_CHARS = "'stdmvel  \n\r\x1c\x85\xa0\u3000²é語😀"


def tiktoken_encoding():
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / MULTILINGUAL_RANKS)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def library():
    return tiktoken_encoding()


@pytest.fixture(scope="module")
def vocabulary():
    return multilingual_vocabulary()


def test_split_pieces_matches_regex_on_all_short_strings():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("'slre7! \n", repeat=length)
    ]
    pieces, offsets = split_pieces(pa.array(texts))
    actual = pa.ListArray.from_arrays(offsets, pieces.cast(pa.string())).to_pylist()
    assert actual == list(map(regex.compile(PATTERN).findall, texts))


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(st.sampled_from(EDGE_CASE_CHARS) | st.characters(codec="utf-8")),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, library, texts):
    ids = vocabulary.encode(pa.array(texts)).field("token_ids")
    assert ids.to_pylist() == list(map(library.encode_ordinary, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_encodes_long_pieces_and_wide_range_of_code_points(vocabulary, library):
    rng = random.Random(14)
    code_points = rng.sample(
        [*range(0xD800), *range(0xE000, 0x32000), *range(0x10FF00, 0x110000)], 20_000
    )
    texts = [
        "a" * 50_001,
        " " * 20_000,
        "".join(rng.choices("abc", k=50_000)),
        "<|endoftext|>",
    ]
    texts += [f" {chr(code_point)}'s" for code_point in code_points]
    ids = vocabulary.encode(pa.array(texts)).field("token_ids")
    assert ids.to_pylist() == list(map(library.encode_ordinary, texts))


def test_edge_case_rows_round_trip_with_correct_offsets(
    odd_documents, no_documents, vocabulary, library
):
    encoded_df = encode_texts(odd_documents, vocabulary, decode=True)
    rows = collect_sorted_rows(
        encoded_df.select("text", "token_ids", "token_offsets", "decoded")
    )
    assert sorted(encoded_df.columns) == sorted(odd_documents.columns) and len(
        rows
    ) == len(edge_case_rows())
    for text, ids, offsets, decoded in rows:
        assert decoded == (text or "").encode() and ids == library.encode_ordinary(
            text or ""
        )
        assert [
            decoded[a:b] for a, b in zip(offsets, [*offsets[1:], None])
        ] == library.decode_tokens_bytes(ids)
    assert (
        decode_tokens(encode_texts(no_documents, vocabulary), vocabulary).collect()
        == []
    )


def test_selects_tokens_covering_span_and_replaces_invalid_utf8(spark, vocabulary):
    invalid_df = documents(spark, [(1, "one two three")]).withColumn(
        "text", F.expr("text || string(X'FF')")
    )
    encoded_df = encode_texts(invalid_df, vocabulary)
    assert (
        decode_tokens(encoded_df, vocabulary).first().decoded.decode()
        == "one two three\ufffd"
    )
    assert (
        decode_tokens(encoded_df, vocabulary, tokens_covering(F.lit(5), F.lit(7)))
        .first()
        .decoded
        == b" two"
    )


def test_out_of_vocabulary_ids_decode_to_null(spark):
    vocabulary = Vocabulary({bytes([byte]): byte for byte in range(256)} | {b"hi": 300})
    id_lists = [[300, 33], [], None, [None], [-1], [299], [33, 301]]
    decoded_df = decode_tokens(
        make_df(spark, "n int, token_ids array<int>", enumerate(id_lists)), vocabulary
    )
    assert [row[2] for row in collect_sorted_rows(decoded_df)] == [b"hi!", b""] + [
        None
    ] * 5
    with pytest.raises(ValueError, match="every single byte"):
        Vocabulary({b"a": 0})
