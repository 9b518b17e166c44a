"""Utilities for building DataFrames and controlling their query plans."""

from collections.abc import Iterable, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def subtotals(
    pre_aggregated: DataFrame,
    grouping_sets: Mapping[str, list[str]],
    *aggregates: Column
) -> DataFrame:
    """Aggregate by each grouping set, named in `total_level`. An empty grouping set always produces a row.

    Unlike `rollup` over the detail rows, this replicates only the few pre-aggregated rows and totals empty input too.
    """
    keys = list(
        dict.fromkeys(
            key for group_keys in grouping_sets.values() for key in group_keys
        )
    )
    level = F.col("total_level")
    masked_keys = {
        key: F.when(
            level.isin([name for name in grouping_sets if key in grouping_sets[name]]),
            F.col(key),
        )
        for key in keys
    }
    expanded = pre_aggregated.withColumn(
        "total_level", F.explode(F.lit(list(grouping_sets)))
    ).withColumns(masked_keys)
    grand_totals = [
        {"total_level": name} for name in grouping_sets if not grouping_sets[name]
    ]
    placeholder_rows = create_report_df(
        pre_aggregated.sparkSession, grand_totals, "total_level string"
    )
    return (
        union_all([expanded, placeholder_rows])
        .groupBy("total_level", *keys)
        .agg(*aggregates)
    )


def with_pushdown_barrier(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but block predicate pushdown on it.

    Spark pushes a filter below a projection by inlining the projected expression, which would re-evaluate
    an expensive expression such as parsing for every use. It cannot push the filter below a generator.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def prevent_filter_pushdown(rows: DataFrame) -> DataFrame:
    """Return the same rows, evaluating all columns once before any later filter; see `with_pushdown_barrier`."""
    return rows.select(F.inline(F.array(F.struct("*"))))


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores for expensive text processing. Large scans are unchanged."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if 2 * rows.rdd.getNumPartitions() <= parallelism
        else rows
    )


def numeric_array_literal(numbers: Iterable[int]) -> Column:
    """Build a bigint array from one constant-folded string, which is far cheaper than thousands of literals."""
    return F.split(F.lit(" ".join(map(str, numbers))), " ").cast("array<bigint>")


def create_report_df(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a small set of job results without starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema)), spark_schema
    )
