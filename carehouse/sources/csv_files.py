"""Read and write CSV sources: UTF-8 with a header, with embedded quotes escaped by doubling.

A source is one file or a folder of files with the same header and line endings. Files are splittable across
tasks unless they are gzipped or contain multiline fields. Such a source should arrive as multiple files, like
those produced by `write_source`.
"""

import csv
import logging
import re
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carehouse.operators.conform import with_snake_case_names
from carehouse.session import run_concurrently
from carehouse.sources.schemas import SOURCES, Source, to_ddl, quoted

log = logging.getLogger(__name__)

# Spark's defaults would treat backslashes and NUL characters inside quotes as escapes.
DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "dateFormat": "yyyy-MM-dd",
}
_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_STRICT_READ_OPTIONS = {
    "mode": "FAILFAST",
    "enforceSchema": False,
    "unescapedQuoteHandling": "RAISE_ERROR",
}

# About 100 MB of consultations or claims, a reasonable input size for one task.
_RECORDS_PER_FILE = 400_000
_LARGE_FILE_BYTES = 1 << 30


class SourceError(ValueError):
    """A source is missing, its header lacks or doubles a column, or one of its files ends inside quotes."""


def read_with_inferred_schema(
    spark: SparkSession, location: str, separator: str = ","
) -> DataFrame:
    """Read CSV files with an inferred schema and snake_case column names. Inference takes two passes."""
    string_schema = spark.read.csv(
        location, sep=separator, multiLine=True, **DIALECT, **_STRICT_READ_OPTIONS
    ).schema
    read_csv = make_record_reader(spark, location, separator, **_STRICT_READ_OPTIONS)
    return with_snake_case_names(read_csv(infer_schema(read_csv(string_schema))))


def make_record_reader(
    spark: SparkSession, location: str, separator: str, **options
) -> Callable[[StructType | str], DataFrame]:
    """Scan once for unsplittable CSV files and return a function that reads all records with a given schema."""
    unsplittable_files = _find_unsplittable_files(
        read_lines(spark, location), separator
    )
    read_csv = partial(spark.read.csv, location, sep=separator, **DIALECT, **options)
    return lambda schema: _read_with_multiline_fallback(
        partial(read_csv, schema), unsplittable_files
    )


def infer_schema(df: DataFrame) -> StructType:
    """Infer the types of string columns from all rows using Spark's CSV reader. Empty columns remain strings.

    On files, Spark applies one `multiLine` mode to all of them, and in single-line mode it treats any header that
    differs from the first as a record. Inference therefore runs on the parsed records, which stay in the JVM.
    """
    spark = df.sparkSession
    dialect = DIALECT | {"header": False}
    csv_df = df.select(
        F.to_csv(
            F.struct("*"), dialect | _PRESERVE_WHITESPACE_OPTIONS | {"quoteAll": True}
        )
    )
    csv_dataset = getattr(csv_df._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    typed_df = DataFrame(
        spark.read.options(inferSchema=True, **dialect)._jreader.csv(csv_dataset), spark
    )
    return typed_df.toDF(*df.columns).schema if typed_df.columns else df.schema


def read_source(spark: SparkSession, source_dir: str, source: Source) -> DataFrame:
    """Read a source with its declared schema, matching columns by header name regardless of case and order.

    Undeclared columns are appended as strings. Empty fields are null. An unclosed quote raises
    immediately; any other malformed record fails the job that reads it.
    """
    location = f"{source_dir}/{source.file_name}"
    lines_df = read_lines(spark, location)
    first_line = (lines_df.first() or [""])[0]
    header = parse_header(first_line, source)
    header_counts = Counter(header)
    invalid_columns = [
        name for name in {**source.columns, **header_counts} if header_counts[name] != 1
    ]
    if invalid_columns:
        raise SourceError(
            f"the header of {location} lacks or doubles: {', '.join(invalid_columns)}"
        )

    schema = to_ddl({name: source.columns.get(name, "string") for name in header})

    def read_csv(**options) -> DataFrame:
        return spark.read.csv(
            location,
            schema,
            sep=source.separator,
            **DIALECT,
            **_STRICT_READ_OPTIONS,
            **options,
        )

    unsplittable_files = _find_unsplittable_files(lines_df, source.separator)
    for path, has_unclosed_quote in unsplittable_files.items():
        if has_unclosed_quote:
            raise SourceError(
                f"{path} has a quote that is never closed; it may have been cut off"
            )
    # Set CRLF explicitly: with auto-detection, Spark would also normalize line endings inside quoted fields.
    df = _read_with_multiline_fallback(
        read_csv, unsplittable_files, "\r\n" if first_line.endswith("\r") else None
    )
    return df.select(
        *source.columns,
        *[quoted(name) for name in header if name not in source.columns],
    )


def read_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Read all five sources, keyed by source name."""
    return run_concurrently(
        spark,
        {
            name: partial(read_source, spark, source_dir, SOURCES[name])
            for name in SOURCES
        },
    )


def write_source(
    rows: DataFrame, source_dir: str, source: Source, compression: str = "none"
) -> None:
    """Write rows as a new CSV source. All values except empty strings round-trip through `read_source`."""
    writer = rows.write.options(
        maxRecordsPerFile=_RECORDS_PER_FILE, compression=compression
    )
    writer.csv(
        f"{source_dir}/{source.file_name}",
        sep=source.separator,
        **DIALECT,
        **_PRESERVE_WHITESPACE_OPTIONS,
    )


def write_sources(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    source_dir: str,
    compression: str = "none",
) -> None:
    """Write tables, keyed by source name, as CSV sources."""
    exports = {
        name: partial(
            write_source, tables[name], source_dir, SOURCES[name], compression
        )
        for name in tables
    }
    run_concurrently(spark, exports)


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read a source's lines into a `value` column, preserving carriage returns."""
    try:
        return spark.read.text(location, lineSep="\n")
    except AnalysisException as error:
        raise SourceError(f"no CSV source at {location}") from error


def parse_header(line: str, source: Source) -> list[str]:
    """Parse a header line into lowercase column names, ignoring a leading BOM."""
    return [
        name.lower()
        for name in next(
            csv.reader([line.removeprefix("\ufeff")], delimiter=source.separator)
        )
    ]


def _read_with_multiline_fallback(
    read_csv: Callable[..., DataFrame],
    unsplittable_files: Collection[str],
    line_sep: str | None = None,
) -> DataFrame:
    """Read `unsplittable_files` in multiline mode, one task per file, and the rest in splittable single-line mode."""
    df = read_csv(multiLine=False)
    if not unsplittable_files:
        return df
    is_unsplittable = F.col("_metadata.file_path").isin(*unsplittable_files)
    return df.filter(~is_unsplittable).union(
        read_csv(multiLine=True, lineSep=line_sep).filter(is_unsplittable)
    )


def _find_unsplittable_files(lines_df: DataFrame, separator: str) -> dict[str, bool]:
    """Find files that cannot be read as one record per line, and map each path to whether it has an unclosed quote.

    Spark's parser would silently read everything after an unclosed quote in the last column as a single field.
    A line with an odd number of quotes opens or closes a quoted field, so a file's last such line must close one.
    """
    line = F.col("value")
    has_odd_quotes = (
        F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    ) % 2 == 1
    closes_field = line.rlike(rf'\A(?:[^"]++|"")*+"(?:{re.escape(separator)}|\r?\z)')
    # In single-line mode, Spark would also end a record at a bare carriage return and skip whitespace-only records.
    needs_multiline = (line.contains("\r") & line.rlike(r"\r(?!\z)")) | line.rlike(
        r"\A(?!\r\z)[\x00- ]++\z"
    )
    position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id().alias("line")
    )
    flagged_lines_df = lines_df.filter(has_odd_quotes | needs_multiline).select(
        "_metadata.file_path",
        "_metadata.file_size",
        F.when(
            has_odd_quotes, F.struct(position, closes_field.alias("leaves_field"))
        ).alias("odd_line"),
    )
    has_unclosed_quote = (F.count("odd_line") % 2 == 1) | ~F.max("odd_line")[
        "leaves_field"
    ]
    files = sorted(
        flagged_lines_df.groupBy("file_path", "file_size")
        .agg(has_unclosed_quote.alias("is_open"))
        .collect()
    )
    for file in files:
        if file.file_size > _LARGE_FILE_BYTES:
            log.warning(
                "%s has line breaks inside fields, so a single task has to read it",
                file.file_path,
            )
    return {file.file_path: bool(file.is_open) for file in files}
