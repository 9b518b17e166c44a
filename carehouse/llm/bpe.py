"""Byte-level BPE: encode text to token ids using a given rank table, and decode ids back to bytes."""

import base64
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carehouse.llm.common.arrays import to_list_array, sizes_to_offsets
from carehouse.llm.common.batches import (
    to_binary_array,
    flatten_bytes,
    apply_text_udf,
    ship_library,
    with_struct_fields,
)
from carehouse.llm.pair_merging import PairMerger
from carehouse.llm.pretokenizer import split_pieces
from carehouse.sources.schemas import to_ddl

_MAX_CACHED_PIECES = 200_000
_MAX_CACHED_PIECE_LENGTH = 64
_DECODE_BATCH_SIZE = 256


class Vocabulary:
    """A BPE vocabulary. A token's rank is its id, and pairs that form a lower-ranked token merge first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        self._merger = PairMerger(ranks)
        id_to_token = {rank: token for token, rank in ranks.items()}
        # Append an empty sentinel token after the last id to represent out-of-vocabulary ids.
        self._tokens = pa.array(
            [id_to_token.get(rank, b"") for rank in range(max(id_to_token) + 2)],
            pa.large_binary(),
        )
        self._lengths = pc.binary_length(self._tokens).to_numpy()
        self._cache: dict[bytes, bytes] = {}

    @classmethod
    def from_rank_file(cls, path: str | Path) -> "Vocabulary":
        """Load a `.tiktoken`-style file with one Base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.Array) -> pa.StructArray:
        """Return `token_ids` and `token_offsets` for each text. Each distinct piece is merged once and cached."""
        pieces, piece_offsets = split_pieces(texts)
        dict_encoded = pieces.dictionary_encode()
        data, offsets = flatten_bytes(
            self._packed_ids(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        ids = data.view(np.int32)
        offsets = offsets[piece_offsets] // 4

        byte_offsets = sizes_to_offsets(self._lengths.take(ids))
        token_offsets = (
            byte_offsets[:-1] - np.repeat(byte_offsets[offsets[:-1]], np.diff(offsets))
        ).astype(np.int32)
        columns = [to_list_array(ids, offsets), to_list_array(token_offsets, offsets)]
        return pa.StructArray.from_arrays(columns, ["token_ids", "token_offsets"])

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""
        unknown_id = len(self._tokens) - 1
        ids = token_ids.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        offsets = sizes_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        data, byte_offsets = flatten_bytes(self._tokens.take(ids))
        all_known = (
            np.diff(
                np.searchsorted(np.flatnonzero(np.diff(byte_offsets) == 0), offsets)
            )
            == 0
        )
        return pc.if_else(
            pc.and_(all_known, token_ids.is_valid()),
            to_binary_array(data, byte_offsets[offsets]),
            None,
        )

    def _packed_ids(self, pieces: pa.Array) -> pa.Array:
        """Return each distinct piece's token ids packed as bytes, merging and caching on a cache miss."""
        keys = pieces.to_numpy(zero_copy_only=False)
        cached = pa.array(map(self._cache.get, keys), pa.binary(), size=len(keys))
        is_miss = cached.is_null()
        uncached_pieces = pieces.filter(is_miss)
        ids, offsets = self._merger.merge(uncached_pieces)
        merged = to_binary_array(ids.view(np.uint8), 4 * offsets)

        if len(self._cache) > _MAX_CACHED_PIECES:
            self._cache.clear()
        is_short = (
            pc.binary_length(uncached_pieces).to_numpy() <= _MAX_CACHED_PIECE_LENGTH
        )
        self._cache.update(
            zip(
                keys[np.asarray(is_miss)][is_short],
                merged.to_numpy(zero_copy_only=False)[is_short],
            )
        )
        return pc.replace_with_mask(cached, is_miss, merged)


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, decode: bool = False
) -> DataFrame:
    """Tokenize `text`, adding `token_ids` and `token_offsets` (each token's starting byte offset in the text).

    If `decode` is set, also add the output of `decode_tokens`, using far less memory than a second pass would.
    There are no special tokens and no shuffle. Null or empty text yields no tokens, and invalid UTF-8 bytes
    are read as U+FFFD. All rows are kept, including duplicates; existing output columns are overwritten.
    """
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
    field_types = {"token_ids": "array<int>", "token_offsets": "array<int>"} | (
        {"decoded": "binary"} if decode else {}
    )

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        ids, offsets = vocab_bc.value.encode(texts).flatten()
        return pa.StructArray.from_arrays(
            [ids, offsets, *([vocab_bc.value.decode(ids)] if decode else [])],
            list(field_types),
        )

    return with_struct_fields(
        docs,
        apply_text_udf(docs.sparkSession, encode_batch, to_ddl(field_types), "text"),
    )


def decode_tokens(
    rows: DataFrame, vocabulary: Vocabulary, token_ids: Column | str = "token_ids"
) -> DataFrame:
    """Add or replace `decoded` with the token bytes, or null if the list is null or contains a null or unknown id."""
    ship_library(rows.sparkSession)
    vocab_bc = rows.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        starts = range(0, max(len(id_lists), 1), _DECODE_BATCH_SIZE)
        return pa.concat_arrays(
            [
                vocab_bc.value.decode(id_lists.slice(start, _DECODE_BATCH_SIZE))
                for start in starts
            ]
        )

    return rows.withColumn("decoded", F.arrow_udf(decode_batch, "binary")(token_ids))


def tokens_covering(start: Column, stop: Column) -> Column:
    """Return the shortest slice of an encoded row's `token_ids` that covers the byte range [`start`, `stop`)."""
    first = F.greatest(
        F.size(F.filter("token_offsets", lambda offset: offset <= start)), F.lit(1)
    )
    last = F.size(F.filter("token_offsets", lambda offset: offset < stop))
    return F.slice("token_ids", first, F.greatest(last - first + 1, F.lit(0)))
