"""Row numbers and running aggregates over windows too large for a single task.

A standard window processes a whole partition, or a whole table, in one task. These operators split the
rows into evenly sized range partitions (slices), compute within each, and carry one value between slices.
The slices are materialized to shared storage first, so executor loss cannot change their boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import starmap

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from carehouse.operators.frames import numeric_array_literal
from carehouse.sources.scratch import materialize


def with_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], name: str, start: int = 1
) -> DataFrame:
    """Prepend a gapless row number column, starting at `start` and ordered by `order_by`."""
    sorted_rows = _range_partition(rows, order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        sorted_rows.withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    # IDs are consecutive within a slice, so one offset per slice converts them to row numbers.
    slice_stats = sorted(
        indexed.groupBy("_slice").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets = [0] * (slice_stats[-1][0] + 1 if slice_stats else 1)
    for slice_id, first_id, row_count in slice_stats:
        offsets[slice_id] = start - first_id
        start += row_count
    return indexed.select(
        (F.col("_place") + F.get(numeric_array_literal(offsets), "_slice")).alias(name),
        *rows.columns,
    )


@dataclass(frozen=True)
class RunningAggregate:
    """Defines how a running aggregate is computed within a slice and merged with results from earlier slices."""

    within: Callable[[WindowSpec], Column]
    across: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    # Value carried forward from a slice's last row. Defaults to that row's running aggregate.
    handed_on: Column | None = None


def running_total(value: Column | str) -> RunningAggregate:
    """Return the cumulative sum of a non-null value, including the current row."""
    return RunningAggregate(
        _over_cumulative_window(F.sum(value)),
        F.sum,
        lambda local_sum, carryover: local_sum + F.coalesce(carryover, F.lit(0)),
    )


def running_min(value: Column | str) -> RunningAggregate:
    """Return the cumulative minimum, including the current row."""
    return RunningAggregate(_over_cumulative_window(F.min(value)), F.min, F.least)


def running_max(value: Column | str) -> RunningAggregate:
    """Return the cumulative maximum, including the current row."""
    return RunningAggregate(_over_cumulative_window(F.max(value)), F.max, F.greatest)


def previous_row(*columns: str) -> RunningAggregate:
    """Return the previous row's `columns` as a struct, or null for the first row of a group."""
    row_struct = F.struct(*columns)
    return RunningAggregate(
        F.lag(row_struct).over,
        partial(F.last, ignorenulls=True),
        F.coalesce,
        handed_on=row_struct,
    )


def with_running_aggregates(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over groups of any size. An empty `partition_by` treats all rows as one group.

    Rows that tie on `order_by` are treated as consecutive rows rather than peers.
    """
    range_partitioned = _range_partition(rows, [*partition_by, *order_by]).withColumn(
        "_slice", F.spark_partition_id()
    )
    # Partition by ID, as the window's default hash partitioning would spread slices unevenly across tasks.
    repartitioned = range_partitioned.repartitionById(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_slice"
    )
    # Use a single window. A second would have to buffer a skewed group while the first still holds the task's memory.
    group_window = Window.partitionBy("_slice", *partition_by).orderBy(*order_by)
    partial_results = materialize(
        repartitioned.withColumns(
            {
                name: aggregate.within(group_window)
                for name, aggregate in aggregates.items()
            }
        )
        .withColumn("_group", F.struct(*partition_by) if partition_by else F.lit(0))
        .withColumn("_place", F.monotonically_increasing_id())
    )
    final_cols = [
        aggregates[name].combine(F.col(name), F.col(f"_carried_{name}")).alias(name)
        for name in aggregates
    ]
    carryover = F.broadcast(_compute_slice_carryover(partial_results, aggregates))
    return partial_results.join(carryover, ["_slice", "_group"], "left").select(
        *rows.columns, *final_cols
    )


def _compute_slice_carryover(
    partial_results: DataFrame, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Return one row per slice with its first group and that group's carryover from earlier slices' last rows."""
    bounds = partial_results.groupBy("_slice").agg(
        F.min("_place").alias("_first"), F.max("_place").alias("_last")
    )
    boundary_rows = partial_results.join(F.broadcast(bounds), "_slice").filter(
        "_place IN (_first, _last)"
    )
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rangeBetween(Window.unboundedPreceding, -1)
    )

    def build_carryover_column(name: str, aggregate: RunningAggregate) -> Column:
        value = F.col(name) if aggregate.handed_on is None else aggregate.handed_on
        return (
            aggregate.across(F.when(F.expr("_place = _last"), value))
            .over(preceding_window)
            .alias(f"_carried_{name}")
        )

    is_first_row = F.expr("_place = _first AS _opens")
    return boundary_rows.select(
        "_slice",
        "_group",
        is_first_row,
        *starmap(build_carryover_column, aggregates.items()),
    ).filter("_opens")


def _over_cumulative_window(aggregate: Column) -> Callable[[WindowSpec], Column]:
    return lambda window: aggregate.over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _range_partition(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition by `order_by`, breaking ties by input partition ID so that skewed keys are split too.

    Unlike a random salt, this assigns a row to the same slice when a task is retried.
    """
    return (
        rows.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .drop("_origin")
    )
