"""Compute per-group quantiles without collecting a group's values into a single task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carehouse.operators.joins import lookup_join
from carehouse.operators.ordered import running_total, with_running_aggregates

# Any decimal of up to 15 digits round-trips through a double without loss.
_DOUBLE_DIGITS = 15


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return each group's non-null count (`size`) and the value at rank ceil(q * size) for each named quantile q."""
    histogram = rows.filter(F.isnotnull(value_col)).groupBy(*keys, value_col).count()
    cumulative_counts = with_running_aggregates(
        histogram, keys, [value_col], reached=running_total("count")
    )
    group_sizes = cumulative_counts.groupBy(*keys).agg(F.sum("count").alias("size"))
    quantile_aggs = [
        F.min(
            F.when(
                F.col("reached") * q.denominator >= F.col("size") * q.numerator,
                F.col(value_col),
            )
        ).alias(name)
        for name, q in quantiles.items()
    ]
    return (
        lookup_join(cumulative_counts, group_sizes, keys, match_nulls=True)
        .groupBy(*keys, "size")
        .agg(*quantile_aggs)
    )


def approximate_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Return each group's `size` and named quantiles of a decimal column, with rank error at most size / accuracy.

    Spark's sketch stores doubles. The rare values that exceed double precision are recovered from the input,
    so every estimate is a value that actually occurs in the group.
    """
    decimal_type = rows.schema[value_col].dataType
    non_null = rows.filter(F.isnotnull(value_col)).withColumn(
        "_rough", F.col(value_col).cast("double")
    )
    percentiles = non_null.groupBy(*keys).agg(
        F.count("*").alias("size"),
        F.percentile_approx("_rough", list(quantiles.values()), accuracy).alias("_all"),
    )
    estimates = percentiles.select(
        *keys, "size", F.posexplode("_all").alias("_which", "_rough")
    )
    high_precision_rows = non_null.filter(
        F.abs("_rough") >= 10.0 ** (_DOUBLE_DIGITS - decimal_type.scale)
    )
    exact_values = high_precision_rows.groupBy(*keys, "_rough").agg(
        F.min(value_col).alias("_exact")
    )
    decimal_value = F.coalesce("_exact", F.col("_rough").try_cast(decimal_type))
    quantile_aggs = [
        F.max(F.when(F.col("_which") == index, decimal_value)).alias(name)
        for index, name in enumerate(quantiles)
    ]
    return (
        lookup_join(estimates, exact_values, [*keys, "_rough"], match_nulls=True)
        .groupBy(*keys, "size")
        .agg(*quantile_aggs)
    )
