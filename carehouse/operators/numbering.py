"""Generate gapless surrogate keys for a wide table with one shuffle and no materialization.

`ordered.with_row_number` lets Spark choose the range partitions (slices), so it must materialize them before counting.
Here the bounds are fixed up front by sampling a few narrow columns, and slices are counted by scanning only those.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carehouse.operators.dedup import nulls_last
from carehouse.operators.frames import numeric_array_literal, with_pushdown_barrier
from carehouse.operators.ordered import running_total, with_running_aggregates

_MIN_SLICE_ROWS = 10_000
_MAX_SLICE_ROWS = 500_000
_MAX_SLICES = 50_000
_SAMPLES_PER_SLICE = 40


def with_gapless_key(
    rows: DataFrame,
    range_cols: Sequence[str],
    tiebreak_cols: Sequence[str],
    name: str,
    start: int = 1,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Prepend a sequential key starting at `start`, ordered by `range_cols` then `tiebreak_cols`, with nulls last.

    Only `range_cols` are sampled, so `tiebreak_cols` may hold strings of any length. Pass `sample_from` to sample a
    cheaper DataFrame with a similar distribution. `rows` is evaluated more than once and must be deterministic.
    """
    bounds, num_slices = _sample_range_bounds(
        rows if sample_from is None else sample_from, range_cols
    )
    bucketed = _with_slots(rows, range_cols, bounds, num_slices)
    slot_counts = (
        dict(bucketed.groupBy("_slot").count().collect()) if num_slices > 1 else {}
    )
    slot_offsets = accumulate(
        (slot_counts.get(slot, 0) for slot in range(2 * num_slices)), initial=start - 1
    )
    offset = F.get(numeric_array_literal(slot_offsets), "_slot")

    order_by = [F.asc_nulls_last(column) for column in (*range_cols, *tiebreak_cols)]
    row_number = F.row_number().over(Window.partitionBy("_slice").orderBy(*order_by))
    numbered = (
        bucketed.filter("_slot % 2 = 0")
        .repartitionById(num_slices, "_slice")
        .withColumn("_place", row_number)
    )
    if any(slot % 2 for slot in slot_counts):
        skewed = _number_skewed_rows(
            bucketed.filter("_slot % 2 = 1"),
            order_by,
            math.ceil(sum(slot_counts.values()) / num_slices),
            num_slices,
        )
        numbered = numbered.union(skewed)
    return numbered.select((offset + F.col("_place")).alias(name), *rows.columns)


def _sort_key(columns: Sequence[str]) -> Column:
    sort_exprs = [
        F.col(expr) if isinstance(expr, str) else expr for expr in nulls_last(*columns)
    ]
    return F.struct(*[expr.alias(f"k{index}") for index, expr in enumerate(sort_exprs)])


def _sample_range_bounds(
    rows: DataFrame, range_cols: Sequence[str]
) -> tuple[Column, int]:
    """Return a constant array of the sampled sort keys that start each new slice, and the number of slices."""
    row_count = rows.count()
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_slices = min(
        row_count // _MIN_SLICE_ROWS,
        max(shuffle_partitions, math.ceil(row_count / _MAX_SLICE_ROWS)),
        _MAX_SLICES,
    )
    sample = rows.sample(target_slices * _SAMPLES_PER_SLICE / max(row_count, 1), seed=0)
    sorted_keys = F.sort_array(F.collect_list(_sort_key(range_cols)))
    bounds = sample.agg(
        F.filter(
            sorted_keys, lambda _, index: (index + 1) % _SAMPLES_PER_SLICE == 0
        ).alias("bounds")
    )
    bounds_json, num_bounds = (
        bounds.select(F.to_json("bounds"), F.size("bounds")).first()
        if target_slices > 1
        else ("[]", 0)
    )
    return (
        F.sort_array(F.from_json(F.lit(bounds_json), bounds.schema["bounds"].dataType)),
        num_bounds + 1,
    )


def _with_slots(
    rows: DataFrame, range_cols: Sequence[str], bounds: Column, num_slices: int
) -> DataFrame:
    """Add `_slice` by binary search, and `_slot` as `2 * _slice`, minus one for skewed keys (repeated in `bounds`)."""
    key, slice_id = F.col("_key"), F.col("_slice")

    def binary_search_step(index: Column, step: Column) -> Column:
        return F.when(F.get(bounds, index + step - 1) <= key, index + step).otherwise(
            index
        )

    steps = F.lit([1 << level for level in reversed(range(num_slices.bit_length()))])
    bucketed = rows.withColumn("_key", _sort_key(range_cols)).withColumn(
        "_slice", F.aggregate(steps, F.lit(0), binary_search_step)
    )
    is_skewed = F.get(bounds, slice_id - 2).eqNullSafe(key)
    return with_pushdown_barrier(
        bucketed, "_slot", 2 * slice_id - is_skewed.cast("int")
    ).drop("_key")


def _number_skewed_rows(
    rows: DataFrame, order: Sequence[Column], rows_per_task: int, num_tasks: int
) -> DataFrame:
    """Number the rows within each slot. Duplicates are shuffled as one row with a count, then expanded in parallel."""
    duplicate_count = F.col("_copies")
    range_start = F.col("_from")
    range_end = F.col("_to")
    distinct_rows = rows.groupBy(*rows.drop("_slice").columns).agg(
        F.count("*").alias("_copies")
    )
    cumulative_counts = with_running_aggregates(
        distinct_rows, ["_slot"], order, _to=running_total(duplicate_count)
    )
    chunks = cumulative_counts.withColumn(
        "_from",
        F.explode(
            F.sequence(range_end - duplicate_count + 1, range_end, F.lit(rows_per_task))
        ),
    )
    partition_id = F.floor(F.col("_slot") / 2 + range_start / rows_per_task) % num_tasks
    repartitioned = chunks.withColumn(
        "_slice", partition_id.cast("int")
    ).repartitionById(num_tasks, "_slice")
    return repartitioned.select(
        *rows.columns,
        F.explode(
            F.sequence(range_start, F.least(range_start + rows_per_task - 1, range_end))
        ),
    )
