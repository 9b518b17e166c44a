"""Table and column profiling for quickly inspecting a job's output."""

import math
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carehouse.operators.frames import create_report_df, union_all
from carehouse.sources.schemas import quoted

_DIGEST_CHARS = 64
_COLUMNS_PER_TASK = 4


def null_cells(columns: Iterable[str]) -> Column:
    """Return an aggregate expression that counts null values across the given columns."""
    return F.expr(
        " + ".join(f"count(*) - count({quoted(column)})" for column in columns)
    ).alias("null_cells")


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's `row_count` and its `null_cells` count across all columns."""
    return union_all(
        rows.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            null_cells(rows.columns),
        )
        for name, rows in tables.items()
    )


def profile_columns(tables: Mapping[str, DataFrame], *extra_metrics: str) -> DataFrame:
    """Return each column's row count, null count and exact distinct count, plus any `extra_metrics`.

    The extra metrics are `total_chars` (string columns only) and `value_sum` (bigint columns only).
    Each column is read once, and each task handles only a few columns. Before the single large shuffle,
    long strings are replaced by their SHA-256 digest and duplicate values are pre-aggregated.
    """
    columns = [
        {"table_name": name, "column_name": column, "kind": dtype}
        for name, rows in tables.items()
        for column, dtype in rows.dtypes
    ]

    def unpivot_columns(name: str, rows: DataFrame) -> Iterator[DataFrame]:
        stack_args = [
            f"{index}, {_as_text(column['column_name'], column['kind'])}"
            for index, column in enumerate(columns)
            if column["table_name"] == name
        ]
        num_scans = math.ceil(len(stack_args) / _COLUMNS_PER_TASK)
        for batch in (stack_args[offset::num_scans] for offset in range(num_scans)):
            yield rows.selectExpr(
                f"stack({len(batch)}, {', '.join(batch)}) AS (column_no, value)"
            )

    value_or_digest = F.when(
        F.octet_length("value") < _DIGEST_CHARS, F.col("value")
    ).otherwise(F.sha2("value", 256))
    values = union_all(
        scan for name, rows in tables.items() for scan in unpivot_columns(name, rows)
    )
    frequencies = values.groupBy(
        "column_no", value_or_digest.alias("value"), F.length("value").alias("chars")
    ).count()
    is_bigint = F.col("column_no").isin(
        [index for index, column in enumerate(columns) if column["kind"] == "bigint"]
    )
    column_stats = frequencies.groupBy("column_no").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(F.isnull("value"), F.col("count"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.sum(F.col("chars") * F.col("count")).alias("total_chars"),
        F.sum(
            F.when(
                is_bigint,
                F.expr("CAST(value AS decimal(19)) * CAST(count AS decimal(18))"),
            )
        ).alias("value_sum"),
    )
    column_metadata = create_report_df(
        frequencies.sparkSession,
        [{"column_no": index, **column} for index, column in enumerate(columns)],
        "column_no int, table_name string, column_name string, kind string",
    )
    return (
        column_metadata.join(column_stats, "column_no", "left")
        .fillna(0, ["row_count", "null_count", "distinct_count", "total_chars"])
        .withColumn(
            "total_chars", F.when(F.col("kind") == "string", F.col("total_chars"))
        )
        .select(
            "table_name",
            "column_name",
            "row_count",
            "null_count",
            "distinct_count",
            *extra_metrics,
        )
    )


def _as_text(column: str, dtype: str) -> str:
    """Build a SQL cast to string. Dates and timestamps use epoch values, which are faster and time zone independent."""
    epoch_func = {"timestamp": "unix_micros", "date": "unix_date"}.get(dtype, "")
    return f"CAST({epoch_func}({quoted(column)}) AS STRING)"
