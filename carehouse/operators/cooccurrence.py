"""Pairwise item co-occurrence counts across baskets, for a small, fixed set of items."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Limit on the number of matrix cells addressed per vectorized update.
_CELLS_PER_STEP = 1 << 21


def cooccurrence_counts(baskets: DataFrame, num_items: int) -> DataFrame:
    """Count the baskets (`together`) that contain both `item_a` and `item_b`, for `item_a` <= `item_b`.

    `baskets` must have an `items` array of distinct integers in [0, `num_items`). Diagonal entries give
    single-item counts. To avoid exploding baskets into pair rows, each task accumulates its counts in a
    `num_items` x `num_items` matrix and emits only the nonzero cells of the upper triangle.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_items * num_items, dtype=np.int64)
        for batch in batches:
            items = batch["items"].flatten().to_numpy().astype(np.int64)
            sizes = batch["items"].value_lengths().to_numpy()
            offsets = np.cumsum(sizes) - sizes
            for size in np.unique(sizes[sizes > 0]).tolist():
                same_size_baskets = items[
                    offsets[sizes == size, None] + np.arange(size)
                ]
                chunk_size = max(_CELLS_PER_STEP // (size * size), 1)
                for chunk in np.split(
                    same_size_baskets,
                    range(chunk_size, len(same_size_baskets), chunk_size),
                ):
                    np.add.at(
                        counts,
                        (chunk[:, :, None] * num_items + chunk[:, None, :]).ravel(),
                        1,
                    )
        indices = np.flatnonzero(counts)
        indices = indices[indices // num_items <= indices % num_items]
        yield pa.record_batch(
            {
                "item_a": indices // num_items,
                "item_b": indices % num_items,
                "together": counts[indices],
            }
        )

    partial_counts = baskets.select("items").mapInArrow(
        count_partition, "item_a bigint, item_b bigint, together bigint"
    )
    return partial_counts.groupBy("item_a", "item_b").agg(
        F.sum("together").alias("together")
    )
