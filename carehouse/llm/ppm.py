"""Text scoring with byte-level prediction by partial matching (PPM).

A byte is predicted from the longest preceding context seen in training. If it never followed that context, an
escape is coded and the model backs off to the next shorter context, excluding the bytes that the longer one already
ruled out. Escape probabilities use method D. See Cleary and Witten, "Data compression using adaptive coding and
partial string matching", 1984, and Howard, "The design and analysis of efficient lossless data compression
systems", 1993.

An n-gram is a byte and its context packed into an integer: the predicted byte in the lowest bits, then the context
from most to least recent. Masking an n-gram moves up the context trie. The trie is distributed and never pruned. Its
top levels are broadcast, and each subtree below them is scored in a task; neither can exceed 2**24 n-grams,
regardless of corpus size.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carehouse.llm.common.arrays import run_offsets, sum_by_key
from carehouse.llm.common.batches import flatten_bytes
from carehouse.llm.common.key_counts import (
    MAX_BROADCAST_KEYS,
    count_keys,
    sum_over_keys,
)
from carehouse.sources.scratch import materialize

MAX_ORDER = 5

# These two bytes never occur in valid UTF-8. END is predicted like any other byte; START is used only as context.
START, END = b"\xff", b"\xfe"
ALPHABET_SIZE = 255

_GRAMS_PER_GROUP = 500_000


def ppm_scores(
    docs: DataFrame,
    train_filter: Column,
    order: int = MAX_ORDER,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Score every `text` under a model with `order` bytes of context, trained on the rows matching `train_filter`.

    Returns `doc_id`, `text_hash`, `n_bytes`, `log10_probability` (including the end marker) and `bits_per_byte`.
    A null text is treated as empty, so only its end marker is scored. Duplicate rows all count in training, but the
    output is deduplicated by id and text; a null id is treated like any other id. Without training texts, all bytes
    are equally likely. Other columns are ignored, and empty input produces empty output.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    ngram_fn = partial(_extract_ngrams, order=order)
    ngram_scores = _score_ngrams(count_keys(docs, ngram_fn, train_filter), order)
    return sum_over_keys(
        docs, ngram_fn, ngram_scores, ["log10_probability"], max_broadcast_keys
    ).select(
        "doc_id",
        "text_hash",
        (F.col("n_keys") - 1).alias("n_bytes"),
        "log10_probability",
        (-math.log2(10) * F.col("log10_probability") / F.col("n_keys")).alias(
            "bits_per_byte"
        ),
    )


@dataclass(frozen=True)
class TrieLevel:
    """The contexts of one length, and the bytes that followed them in training."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    # Per context: total count, number of distinct successors, and those successors' count in the next shorter context.
    statistics: np.ndarray


def _extend_trie(
    levels: list[TrieLevel], ngrams: np.ndarray, counts: np.ndarray, order: int
) -> list[TrieLevel]:
    """Return the trie `levels` extended to contexts of `order` bytes using the given training n-grams."""
    levels = list(levels)
    for length in range(len(levels), order + 1):
        level_ngrams, totals = sum_by_key(ngrams & _mask(length), counts)
        parent_counts = (
            _lookup_values(
                levels[-1].grams, levels[-1].counts, level_ngrams & _mask(length - 1)
            )
            if levels
            else totals
        )
        context_starts = run_offsets(level_ngrams >> 8)[:-1]
        statistics = np.add.reduceat(
            np.column_stack([totals, np.ones_like(totals), parent_counts]),
            context_starts,
        )
        levels.append(
            TrieLevel(
                level_ngrams, totals, level_ngrams[context_starts] >> 8, statistics
            )
        )
    return levels


def _log10_probabilities(levels: list[TrieLevel], ngrams: np.ndarray) -> np.ndarray:
    """Compute each n-gram's log10 probability, backing off from the longest context until its byte is found.

    Any byte that followed a context also followed the next shorter one, so the bytes to exclude at each level are
    exactly the successors of the next longer context.
    """
    log_probs = np.zeros(len(ngrams))
    unresolved = np.ones(len(ngrams), bool)
    excluded_count = excluded_bytes = np.zeros(len(ngrams), np.int64)
    for length, level in reversed(list(enumerate(levels))):
        suffixes = ngrams & _mask(length)
        count = _lookup_values(level.grams, level.counts, suffixes)
        total, n_successors, parent_count = _lookup_values(
            level.contexts, level.statistics, suffixes >> 8
        ).T
        adjusted_count = np.where(
            count > 0, count - 0.5, (n_successors - excluded_bytes) / 2
        )
        is_coded = unresolved & (n_successors > excluded_bytes)
        log_probs[is_coded] += np.log10(
            adjusted_count[is_coded] / (total - excluded_count)[is_coded]
        )
        unresolved &= count == 0
        excluded_count = parent_count
        excluded_bytes = n_successors
    log_probs[unresolved] -= np.log10(ALPHABET_SIZE - excluded_bytes[unresolved])
    return log_probs


def _score_ngrams(ngrams: DataFrame, order: int) -> DataFrame:
    """Compute `log10_probability` once per distinct n-gram, regardless of how often it occurs."""
    spark = ngrams.sparkSession
    top_order = max(order - 3, 0)
    top_counts = (
        ngrams.filter("count > 0")
        .groupBy(F.col("key").bitwiseAND(_mask(top_order)))
        .sum("count")
        .toArrow()
    )
    top_levels = spark.sparkContext.broadcast(
        _extend_trie([], top_counts[0].to_numpy(), top_counts[1].to_numpy(), top_order)
    )

    def score_subtrees(subtrees: pa.Table) -> pa.Table:
        subtrees = subtrees.sort_by("key")
        keys = subtrees["key"].to_numpy()
        counts = subtrees["count"].to_numpy()
        levels = _extend_trie(
            top_levels.value, keys[counts > 0], counts[counts > 0], order
        )
        return subtrees.select(["key", "uses"]).append_column(
            "log10_probability", [_log10_probabilities(levels, keys)]
        )

    subtree_key = F.shiftright(F.col("key").bitwiseAND(_mask(top_order + 1)), 8)
    n_groups = max(
        ngrams.count() // _GRAMS_PER_GROUP,
        4 * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    grouped = ngrams.withColumn(
        "group", F.pmod(F.xxhash64(subtree_key), F.lit(n_groups))
    ).groupBy("group")
    return materialize(
        grouped.applyInArrow(
            score_subtrees, "key long, uses long, log10_probability double"
        )
    )


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(START * 7, texts.cast(pa.binary()), END, b"")
    )
    windows = np.ndarray(len(data) - 7, ">i8", data, strides=(1,))
    return (windows & _mask(order))[data[7:] != ord(START)], offsets - 7 * np.arange(
        len(offsets)
    )


def _mask(context_length: int) -> int:
    return (1 << 8 * (context_length + 1)) - 1


def _lookup_values(
    sorted_keys: np.ndarray, values: np.ndarray, lookup_keys: np.ndarray
) -> np.ndarray:
    """Return the values for `lookup_keys`, with zeros for missing keys."""
    positions = np.searchsorted(sorted_keys, lookup_keys)
    found = np.append(sorted_keys, -1)[positions] == lookup_keys
    result = np.zeros((len(lookup_keys), *values.shape[1:]), values.dtype)
    result[found] = values[positions[found]]
    return result
