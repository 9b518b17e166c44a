"""Feature extraction for the two views used in page quality scoring: content and metadata."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from carehouse.llm.common.arrays import distinct, offsets_to_row_indices, window_hashes
from carehouse.llm.common.batches import flatten_bytes
from carehouse.llm.common.words import Words, split_on_whitespace

# Each ASCII byte has its own group. Other bytes are grouped by their high bits, which distinguish scripts.
_BYTE_GROUP = np.r_[0:128, 128 + np.arange(128) // 8]
_BYTE_GROUPS = 144
_WORD_BUCKETS = 128
_NGRAM_LENGTHS = (1, 2, 4)
_CATEGORY_BUCKETS = 64
_BINS_PER_METRIC = 20
_NUM_METRICS = 5

CONTENT_WIDTH = _BYTE_GROUPS + _WORD_BUCKETS + len(_NGRAM_LENGTHS) + 1
METADATA_WIDTH = _CATEGORY_BUCKETS + _NUM_METRICS * _BINS_PER_METRIC


def category_buckets(columns: tuple[str, ...]) -> Column:
    """Hash categorical columns, such as the source, into buckets. Null is treated as a regular value."""
    buckets = [
        F.pmod(F.xxhash64(F.lit(name), name), F.lit(_CATEGORY_BUCKETS))
        for name in columns
    ]
    return F.array(*buckets).cast("array<int>").alias("categories")


def views(texts: pa.Array, categories: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each page's content and metadata features, quantised to uint8 (0 to 255)."""
    words = split_on_whitespace(texts)
    content = _content_features(texts, words)
    metadata = _metadata(texts, words.counts(), categories)
    return np.rint(255 * content).astype(np.uint8), 255 * metadata.astype(np.uint8)


def _content_features(texts: pa.Array, words: Words) -> np.ndarray:
    """Return the square roots of the relative frequencies of bytes, hashed words, and repeated words and n-grams."""
    data, offsets = flatten_bytes(texts)
    hashes, num_texts = words.hashes(), len(texts)
    byte_counts = _histograms(
        offsets_to_row_indices(offsets), _BYTE_GROUP.take(data), num_texts, _BYTE_GROUPS
    )
    word_counts = _histograms(
        words.texts,
        (hashes >> 32).view(np.int64) & _WORD_BUCKETS - 1,
        num_texts,
        _WORD_BUCKETS,
    )
    is_adjacent_repeat = (hashes[1:] == hashes[:-1]) & (
        words.texts[1:] == words.texts[:-1]
    )
    repeats = [
        _count_repeated_ngrams(words, hashes, ngram_length)
        for ngram_length in _NGRAM_LENGTHS
    ]
    word_features = np.column_stack(
        [
            word_counts,
            *repeats,
            np.bincount(words.texts[1:][is_adjacent_repeat], minlength=num_texts),
        ]
    )
    byte_freqs = byte_counts / np.maximum(np.diff(offsets), 1)[:, None]
    return np.sqrt(
        np.hstack(
            [
                byte_freqs,
                word_features / np.maximum(word_counts.sum(axis=1, keepdims=True), 1),
            ]
        )
    )


def _metadata(
    texts: pa.Array, word_counts: np.ndarray, categories: pa.ListArray
) -> np.ndarray:
    """One-hot encode the categories and the binned size, line count, line length, word length and compression ratio."""
    num_texts = len(texts)
    sizes = pc.binary_length(texts).to_numpy() + 1.0
    line_counts = pc.count_substring(texts, "\n").to_numpy() + 1
    codec = pa.Codec("zstd", 1)
    compressed_sizes = np.array(
        [codec.compress(text.as_buffer()).size for text in texts]
    )
    metrics = [
        np.log2(sizes),
        np.log2(line_counts),
        2 * np.log2(sizes / line_counts),
        1.5 * sizes / (word_counts + 1),
    ]
    bins = (
        np.column_stack([*metrics, _BINS_PER_METRIC * compressed_sizes / sizes])
        .astype(int)
        .clip(0, _BINS_PER_METRIC - 1)
    )
    one_hot = (bins[:, :, None] == np.arange(_BINS_PER_METRIC)).reshape(num_texts, -1)
    rows = np.repeat(np.arange(num_texts), categories.value_lengths())
    return np.hstack(
        [
            _histograms(
                rows, categories.flatten().to_numpy(), num_texts, _CATEGORY_BUCKETS
            )
            > 0,
            one_hot,
        ]
    )


def _count_repeated_ngrams(
    words: Words, hashes: np.ndarray, ngram_length: int
) -> np.ndarray:
    """Count the word n-grams in each text that duplicate an earlier one."""
    ngrams = window_hashes(hashes, ngram_length)
    text_ids = words.texts[: len(ngrams)]
    same_text = text_ids == words.texts[ngram_length - 1 :]
    id_bits = words.text_count.bit_length()
    deduped_text_ids = (
        distinct((ngrams << id_bits).view(np.int64)[same_text] | text_ids[same_text])
        & (1 << id_bits) - 1
    )
    return np.bincount(text_ids[same_text], minlength=words.text_count) - np.bincount(
        deduped_text_ids, minlength=words.text_count
    )


def _histograms(
    rows: np.ndarray, bins: np.ndarray, num_rows: int, num_bins: int
) -> np.ndarray:
    return np.bincount(rows * num_bins + bins, minlength=num_rows * num_bins).reshape(
        num_rows, num_bins
    )
