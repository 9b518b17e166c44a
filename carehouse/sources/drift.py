"""Detect schema drift in CSV sources before loading them."""

from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carehouse.operators.frames import create_report_df
from carehouse.session import run_concurrently
from carehouse.sources.csv_files import (
    DIALECT,
    SourceError,
    parse_header,
    infer_schema,
    read_lines,
    make_record_reader,
)
from carehouse.sources.schemas import SOURCES, Source

_REPORT_SCHEMA = (
    "source_name string, column_name string, declared_type string, inferred_type string, bad_values bigint, "
    "verdict string"
)


def schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each source's declared schema with its files and report each column's compatibility.

    The `verdict` is the first of these that applies. The first three would fail the load.

        doubled        the column is duplicated in a header
        missing        it is missing from a header, or the source does not exist
        incompatible   its position differs between files, or it has `bad_values` invalid for its declared type
        undeclared     it is not in the declared schema and would be loaded as a string
        ok

    Types are inferred from all rows, provided the files share the same header. Empty columns are inferred as strings.
    """
    comparisons = {
        name: partial(_compare_source_schema, spark, source_dir, source)
        for name, source in SOURCES.items()
    }
    return create_report_df(
        spark,
        chain.from_iterable(run_concurrently(spark, comparisons).values()),
        _REPORT_SCHEMA,
    )


def _compare_source_schema(
    spark: SparkSession, source_dir: str, source: Source
) -> list[dict]:
    location = f"{source_dir}/{source.file_name}"
    headers = _read_headers(spark, location, source) or [()]
    profiles = (
        _profile_source_columns(spark, location, source, headers[0])
        if len(headers) == 1 and headers[0]
        else {}
    )

    def classify_column(name: str) -> str:
        if any(header.count(name) > 1 for header in headers):
            return "doubled"
        if any(name not in header for header in headers):
            return "missing"
        if len({header.index(name) for header in headers}) > 1 or profiles.get(
            name, {}
        ).get("bad_values"):
            return "incompatible"
        return "ok" if name in source.columns else "undeclared"

    return [
        {
            "source_name": source.name,
            "column_name": name,
            "declared_type": source.columns.get(name),
        }
        | profiles.get(name, {})
        | {"verdict": classify_column(name)}
        for name in dict.fromkeys(chain(source.columns, *headers))
    ]


def _read_headers(
    spark: SparkSession, location: str, source: Source
) -> list[tuple[str, ...]]:
    """Return the distinct headers across a source's files."""
    try:
        lines_df = read_lines(spark, location).filter("_metadata.file_block_start = 0")
    except SourceError:
        return []
    indexed_df = lines_df.select(
        "_metadata.file_path", "value", F.monotonically_increasing_id().alias("place")
    )
    first_lines_df = (
        indexed_df.groupBy("file_path")
        .agg(F.min_by("value", "place"))
        .drop("file_path")
        .distinct()
    )
    return sorted(
        {tuple(parse_header(line, source)) for (line,) in first_lines_df.collect()}
    )


def _profile_source_columns(
    spark: SparkSession, location: str, source: Source, header: tuple[str, ...]
) -> dict[str, dict]:
    read_csv = make_record_reader(spark, location, source.separator)
    raw_df = read_csv(", ".join(f"field{index} string" for index in range(len(header))))
    inferred_types = [field.dataType.simpleString() for field in infer_schema(raw_df)]
    invalid_counts = [
        F.count_if(_is_invalid_value(raw_df[index], source.columns.get(name)))
        for index, name in enumerate(header)
    ]
    profiles = zip(header, inferred_types, raw_df.agg(*invalid_counts).first())
    return {
        name: {"inferred_type": data_type, "bad_values": invalid_count}
        for name, data_type, invalid_count in profiles
    }


def _is_invalid_value(field: Column, data_type: str | None) -> Column:
    if data_type == "date":
        return field.isNotNull() & F.try_to_date(field, DIALECT["dateFormat"]).isNull()
    if data_type in ("int", "bigint"):
        return field.isNotNull() & (
            ~field.rlike(r"\A[+-]?\d++\z") | field.try_cast(data_type).isNull()
        )
    return F.lit(False)
