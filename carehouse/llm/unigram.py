"""Unigram language model with add-one (Laplace) smoothing, used as the baseline for byte-level model scores."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carehouse.llm.common.key_counts import (
    MAX_BROADCAST_KEYS,
    count_keys,
    sum_over_keys,
)
from carehouse.llm.common.words import split_on_whitespace

_END_TOKEN = 0


def unigram_scores(
    docs: DataFrame, train_filter: Column, max_broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Score every `text` using token counts from the rows that match `train_filter`.

    Tokens are the hashed words from `split_on_whitespace`, plus one end token per text. With `N` training tokens and
    vocabulary size `V`, a token seen `c` times has probability (c + 1) / (N + V + 1). Returns `doc_id`, `text_hash`,
    `n_tokens`, `n_known`, `train_tokens` and `base_score`, the sum of the log10 probabilities.

    Null text is treated as empty. Duplicate rows all count in training, but the output is deduplicated by id and
    text, with a null id treated as a regular value. Without training texts, scores are 0. Other columns are ignored.
    """
    counts = count_keys(docs, _tokens, train_filter)
    total_tokens, vocab_size = (
        counts.filter("count > 0")
        .agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*"))
        .first()
    )
    value_cols = {
        "n_known": (F.col("count") > 0).cast("double"),
        "base_score": F.log10((F.col("count") + 1) / (total_tokens + vocab_size + 1)),
    }
    return sum_over_keys(
        docs,
        _tokens,
        counts.withColumns(value_cols),
        list(value_cols),
        max_broadcast_keys,
    ).select(
        "doc_id",
        "text_hash",
        F.col("n_keys").alias("n_tokens"),
        F.col("n_known").cast("long"),
        F.lit(total_tokens).cast("long").alias("train_tokens"),
        "base_score",
    )


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_on_whitespace(texts)
    offsets = words.offsets()
    keys = (words.hashes() >> 2).view(np.int64)
    return np.insert(keys, offsets[1:], _END_TOKEN), offsets + np.arange(len(offsets))
