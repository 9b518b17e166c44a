"""Deterministic, size-bounded sampling for model fitting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carehouse.sources.scratch import materialize

_HASH_RANGE = 1 << 52


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def uniform_hash(*key_cols: Column | str) -> Column:
    """Hash the key columns to a number in [0, 1). It depends only on the key, so task retries give the same value."""
    return F.pmod(F.xxhash64(*key_cols), F.lit(_HASH_RANGE)) / _HASH_RANGE


def bounded_sample(rows: DataFrame, size: int, *key_cols: Column | str) -> DataFrame:
    """Return the `size` rows with the lowest `uniform_hash`, prefiltering so no task has to sort many more."""
    fraction = (1.1 * size + 100) / max(rows.count(), 1)
    return (
        rows.filter(uniform_hash(*key_cols) < fraction)
        .orderBy(uniform_hash(*key_cols))
        .limit(size)
    )


def sample_labels(labels: DataFrame, label_col: str, size: int) -> DataFrame:
    """Sample at most `size` rows of `doc_id` and a 0/1 `label`, with a broadcast hint.

    Null ids, other label values, and ids with conflicting labels are dropped.
    """
    label = F.col(label_col).cast("int")
    consistent_labels = (
        labels.filter(F.isnotnull("doc_id") & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter("label = highest")
    )
    return F.broadcast(
        materialize(bounded_sample(consistent_labels.drop("highest"), size, "doc_id"))
    )
