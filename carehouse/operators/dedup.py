"""Deduplicate by key using aggregation, so skewed keys are partially aggregated before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *extra_aggs: Column,
) -> DataFrame:
    """Keep the first row per key by `order_by` (ascending, nulls first). `extra_aggs` adds per-key aggregates."""
    return _deduplicate(F.min, rows, keys, order_by, extra_aggs)


def keep_last(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *extra_aggs: Column,
) -> DataFrame:
    """Keep the last row per key by `order_by` (ascending, nulls first). `extra_aggs` adds per-key aggregates."""
    return _deduplicate(F.max, rows, keys, order_by, extra_aggs)


def nulls_last(*columns: Column | str) -> list[Column | str]:
    """Return sort expressions that order nulls after all non-null values."""
    return [expr for column in columns for expr in (F.isnull(column), column)]


def _deduplicate(
    agg_func: Callable,
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence,
    extra_aggs: Sequence,
) -> DataFrame:
    """Select one row per key by aggregating a struct of the sort keys and the other columns, which break ties."""
    sort_exprs = [
        expr if isinstance(expr, str) else expr.alias(f"_term{index}")
        for index, expr in enumerate(order_by)
    ]
    value_cols = [name for name in rows.columns if name not in keys]
    sort_cols = {expr for expr in sort_exprs if isinstance(expr, str)}
    row_struct = F.struct(
        *sort_exprs, *[name for name in value_cols if name not in sort_cols]
    )
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(row_struct).alias("_kept"), *extra_aggs
    )
    return deduplicated.select(
        *keys,
        *[f"_kept.{name}" for name in value_cols],
        *deduplicated.columns[len(keys) + 1 :],
    )
