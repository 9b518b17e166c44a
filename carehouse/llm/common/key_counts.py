"""Count keys, such as words or byte contexts, across a corpus and sum per-key values for each text.

The key table grows with the corpus and stays distributed. Frequent keys, which would skew a join, are
broadcast up to a fixed limit. All remaining keys are joined, so the limit never affects the result.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carehouse.llm.common.arrays import (
    KeyHashTable,
    to_list_array,
    run_offsets,
    sum_by_key,
)
from carehouse.llm.common.batches import map_texts
from carehouse.operators.joins import lookup_join
from carehouse.sources.scratch import materialize

# Maps texts to keys from 0 to 2**62 and their per-text offsets. Every text must produce at least one key.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

MAX_BROADCAST_KEYS = 2_000_000
_MIN_FREQUENT_KEY_SHARE = 1e-7
_MAX_BUFFERED_KEYS = 2_000_000


def count_keys(
    docs: DataFrame, extract_keys: KeyExtractor, is_training: Column
) -> DataFrame:
    """Count occurrences of each `key` in all texts (`uses`) and in texts where `is_training` is true (`count`)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for batch in batches:
            keys, offsets = extract_keys(batch["text"])
            flagged_keys = keys << 1 | np.repeat(
                batch["learn"].to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            flagged_keys.sort()
            group_offsets = run_offsets(flagged_keys)
            partial_counts.append(
                (flagged_keys[group_offsets[:-1]], np.diff(group_offsets))
            )
            if sum(len(counts) for _, counts in partial_counts) > _MAX_BUFFERED_KEYS:
                yield _merge_partial_counts(partial_counts)
                partial_counts = []
        if partial_counts:
            yield _merge_partial_counts(partial_counts)

    counts_df = map_texts(
        docs,
        count_partition,
        "key long, uses long, count long",
        is_training.eqNullSafe(True).alias("learn"),
    )
    return materialize(
        counts_df.groupBy("key").agg(
            F.sum("uses").alias("uses"), F.sum("count").alias("count")
        )
    )


def sum_over_keys(
    docs: DataFrame,
    extract_keys: KeyExtractor,
    key_table: DataFrame,
    value_cols: Sequence[str],
    max_broadcast_keys: int,
) -> DataFrame:
    """Return `n_keys` and the sum of each of `value_cols` over a text's keys, per distinct `doc_id` and `text_hash`.

    `key_table` must have one row for every `key` in the texts, with its `uses` and the `value_cols` as doubles.
    """
    is_frequent = _is_frequent(key_table, max_broadcast_keys)
    frequent = (
        key_table.filter(is_frequent)
        .select("key", "uses", *value_cols)
        .toArrow()
        .sort_by([("uses", "descending")])
    )
    # Missing keys resolve to index -1, so append a zero to each column.
    columns = [np.append(frequent[name].to_numpy(), 0.0) for name in value_cols]
    lookup_bc = docs.sparkSession.sparkContext.broadcast(
        (KeyHashTable(frequent["key"].to_numpy()), columns)
    )

    def sum_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_keys, frequent_values = lookup_bc.value
        for batch in batches:
            keys, offsets = extract_keys(batch["text"])
            key_indices = frequent_keys.find(keys)
            rare_positions = np.flatnonzero(key_indices < 0)
            sums = [
                np.add.reduceat(column.take(key_indices), offsets[:-1])
                for column in frequent_values
            ]
            rare_keys = to_list_array(
                keys[rare_positions], np.searchsorted(rare_positions, offsets)
            )
            names = ["doc_id", "text_hash", "rare_keys", "n_keys", *value_cols]
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    batch["text_hash"],
                    rare_keys,
                    np.diff(offsets),
                    *sums,
                ],
                names,
            )

    schema = "doc_id long, text_hash long, rare_keys array<long>, own_n_keys long, "
    schema += ", ".join(f"own_{name} double" for name in value_cols)
    partial_sums = map_texts(
        docs,
        sum_frequent,
        schema,
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
    )

    # Pass each text's partial sums through the join under a negative key, which never matches and causes no skew.
    sentinel_key = F.xxhash64("doc_id", "text_hash").bitwiseOR(-(1 << 63))
    exploded_df = partial_sums.withColumn(
        "key", F.explode(F.array_append("rare_keys", sentinel_key))
    ).withColumns(
        {
            f"own_{name}": F.when(F.col("key") < 0, F.col(f"own_{name}"))
            for name in ["n_keys", *value_cols]
        }
    )
    num_copies = F.count("own_n_keys")
    totals = [
        (F.sum(F.coalesce(name, f"own_{name}")) / num_copies).alias(name)
        for name in value_cols
    ]
    joined_df = lookup_join(
        exploded_df, key_table.filter(~is_frequent).select("key", *value_cols), "key"
    )
    return joined_df.groupBy("doc_id", "text_hash").agg(
        F.max("own_n_keys").alias("n_keys"), *totals
    )


def _merge_partial_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    flagged_keys, counts = map(np.concatenate, zip(*partial_counts))
    return pa.record_batch(
        list(sum_by_key(flagged_keys >> 1, counts, counts * (flagged_keys & 1))),
        ["key", "uses", "count"],
    )


def _is_frequent(key_table: DataFrame, limit: int) -> Column:
    """Build a predicate for keys that reach a minimum relative frequency and are among the `limit` most frequent.

    A relative threshold keeps the broadcast size and the joined fraction of the texts stable as the corpus grows.
    The cutoff for `limit` comes from a histogram with one bucket per power of two.
    """
    histogram = sorted(
        key_table.groupBy(F.length(F.bin("uses")))
        .agg(F.count("*"), F.sum("uses"))
        .collect(),
        reverse=True,
    )
    min_uses = _MIN_FREQUENT_KEY_SHARE * sum(uses for _, _, uses in histogram)
    for bit_length, num_keys, _ in histogram:
        limit -= num_keys
        if limit < 0:
            return F.col("uses") >= max(min_uses, 1 << bit_length)
    return F.col("uses") >= min_uses
