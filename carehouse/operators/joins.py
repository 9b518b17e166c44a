"""Joins that stay eligible for skew join optimization in adaptive query execution (AQE)."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carehouse.operators.frames import union_all

# A broadcast key uses about 100 bytes of memory, regardless of the on-disk size Spark bases its estimate on.
FEW_KEYS = 250_000

_BLOOM_FILTER_WORDS = 1 << 19


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join `table` to `rows` on identically named join keys. Null keys match only if `match_nulls` is set.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and no later
    step relies on the join's partitioning. Aggregating by the same key before or after the join
    prevents this, leaving the skewed key in one task. Null-safe equality partitions by derived
    expressions instead, which gives the join its own shuffles. No broadcast is forced:
    Spark broadcasts `table` automatically if it is small enough.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    if not match_nulls:
        table = table.filter(reduce(and_, [F.col(key).isNotNull() for key in keys]))
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def choose_join_hint(table_rows: float, fallback: str = "merge") -> str:
    """Return the join hint for a narrow table with the given row count."""
    return "broadcast" if table_rows <= FEW_KEYS else fallback


def sparse_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    table_rows: float | None = None,
) -> DataFrame:
    """Run a `lookup_join` against a narrow table that few rows match, shuffling only candidate matches.

    Join key types must match on both sides. `table` is counted unless `table_rows` gives an upper bound.
    """
    strategy = choose_join_hint(table.count() if table_rows is None else table_rows)
    if strategy == "broadcast":
        return lookup_join(rows, table.hint(strategy), on, how, match_nulls)
    flagged = with_bloom_filter_flag(
        rows, build_bloom_filter(table, F.xxhash64(*on)), "_may_match", F.xxhash64(*on)
    )
    joined = lookup_join(
        flagged.filter("_may_match"), table.hint(strategy), on, how, match_nulls
    )
    unmatched = (
        [flagged.filter("NOT _may_match")] if how in ("left", "left_anti") else []
    )
    return union_all([joined, *unmatched]).drop("_may_match")


def build_bloom_filter(keys: DataFrame, key_hash: Column) -> DataFrame:
    """Build a Bloom filter of 64-bit hashes as a bounded-size DataFrame that is always safe to broadcast."""
    word_index, bit_mask = _bloom_word_and_mask()
    return (
        keys.select(key_hash.alias("_hash"))
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(bit_mask).alias("_bits"))
    )


def build_duplicate_bloom_filter(rows: DataFrame, *key_hashes: Column) -> DataFrame:
    """Build a Bloom filter of the hashes that occur more than once. Only the hashes are shuffled."""
    hash_counts = (
        rows.select(F.explode(F.array(*key_hashes)).alias("key_hash"))
        .groupBy("key_hash")
        .count()
    )
    return build_bloom_filter(hash_counts.filter("count > 1"), F.col("key_hash"))


def with_bloom_filter_flag(
    rows: DataFrame, bloom_filter: DataFrame, flag_col: str, *key_hashes: Column
) -> DataFrame:
    """Flag rows with any hash in the Bloom filter, without a shuffle. False positives increase as the filter fills."""
    word_index, bit_mask = _bloom_word_and_mask()
    hit_cols = [f"_hit{index}" for index in range(len(key_hashes))]
    for hit_col, key_hash in zip(hit_cols, key_hashes):
        probed = rows.withColumn("_hash", key_hash).join(
            F.broadcast(bloom_filter), word_index == F.col("_word"), "left"
        )
        rows = probed.withColumn(
            hit_col, F.col("_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
        ).drop("_hash", "_word", "_bits")
    return rows.withColumn(flag_col, reduce(or_, map(F.col, hit_cols))).drop(*hit_cols)


def broadcast_if_small(keys: DataFrame, max_rows: int = 5_000_000) -> DataFrame:
    """Add a broadcast hint to a narrow, fixed-width table if it has at most `max_rows` rows. Triggers a count."""
    return F.broadcast(keys) if keys.count() <= max_rows else keys


def with_match_flag(
    rows: DataFrame, table: DataFrame, on: str, flag_col: str
) -> DataFrame:
    """Flag whether each row's join key exists in `table`. Duplicate keys do not cause fan-out."""
    distinct_keys = table.select(on).distinct().withColumn(flag_col, F.lit(True))
    return lookup_join(rows, distinct_keys, on).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def find_existing_keys(
    existing: DataFrame, incoming: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the distinct keys of `incoming` that are already in the much larger `existing` table.

    With the existing table on the probe side, a small incremental batch only requires scanning its key
    columns, not shuffling them.
    """
    return lookup_join(
        existing.select(*on), incoming.select(*on), on, "left_semi"
    ).distinct()


def _bloom_word_and_mask() -> tuple[Column, Column]:
    """Return the Bloom filter word index for `_hash` and a mask of the four bits it sets in that word."""
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {offset}) & 63))"
        for offset in (32, 38, 44, 50)
    )
    return F.expr(f"_hash & {_BLOOM_FILTER_WORDS - 1}"), F.expr(mask_sql)
