"""Shared test helpers for building small DataFrames, running SQL and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carehouse.operators.frames import create_report_df
from carehouse.sources.schemas import INPUT_TABLES, to_ddl

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    return create_report_df(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def make_input_df(
    spark: SparkSession, table: str, records: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with an input table's schema. Columns missing from a record are null."""
    return create_report_df(spark, records, to_ddl(INPUT_TABLES[table]))


def write_input(path: Path, table: str, records: Iterable[Mapping]) -> None:
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in INPUT_TABLES[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(records), schema), path)


def write_snapshot(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all input tables as Parquet. Tables missing from `tables` are written empty."""
    for table in INPUT_TABLES:
        write_input(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def read_input(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(sql))


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as printed by `explain`. After an action, this is the final adaptive (AQE) plan."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values first, so floating-point error does not change the order."""

    def sort_key(row: tuple) -> list:
        non_float_key = [
            (value is None, 0 if isinstance(value, float) else value) for value in row
        ]
        return [non_float_key, [value for value in row if isinstance(value, float)]]

    return sorted(rows, key=sort_key)


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _get_column_types(table) == _get_column_types(
        expected
    ), f"{_get_column_types(table)} != {_get_column_types(expected)}"
    assert_same_rows(table, collect_sorted_rows(expected))


def assert_same_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows != {len(expected_rows)} rows"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(arrow_type: pa.DataType) -> str:
        return (
            f"list<{arrow_type.value_type}>"
            if pa.types.is_list(arrow_type)
            else str(arrow_type).partition("[")[0]
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
