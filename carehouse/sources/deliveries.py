"""File-level validation and parsing of CSV deliveries from branch offices, stored one file per row.

A file's status is the first of these that applies:

    unknown_feed   its feed is not one of the four sources that accept deliveries
    malformed      its quoting is invalid, or a record's field count differs from the header's
    empty          it has no data records
    bad_header     a declared column is missing or duplicated (case-insensitive)
    bad_value      an integer or date column contains an invalid value
    repeat         an earlier delivery had the same feed, file name and content
    ok
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carehouse.functions.csv_text import split_records
from carehouse.functions.dates import iso_date
from carehouse.functions.text import digest, concat_non_blank, snake_case
from carehouse.operators.frames import with_pushdown_barrier
from carehouse.operators.joins import broadcast_if_small, lookup_join
from carehouse.sources.schemas import CERTIFICATES, FEEDS, Source
from carehouse.sources.scratch import materialize

OK = "ok"
REPEAT = "repeat"


def inspect_deliveries(deliveries: DataFrame) -> DataFrame:
    """Add each file's `status`, `record_count`, `header`, `names` (the lowercased header), `records` and `digest`.

    Duplicates are detected from ids and digests alone. File contents are not shuffled unless there are millions
    of duplicates.
    """
    hashed_df = deliveries.withColumn("digest", digest("feed", "file_name", "csv_text"))
    digests_df = materialize(hashed_df.select("file_id", "digest"))
    counts_df = digests_df.groupBy("digest").agg(
        F.min("file_id").alias("original_id"), F.count("*").alias("copies")
    )
    duplicates_df = lookup_join(
        digests_df, counts_df.filter("copies > 1"), "digest", "inner"
    ).filter("file_id > original_id")
    flagged_df = hashed_df.join(
        broadcast_if_small(duplicates_df.select("file_id", "original_id").distinct()),
        "file_id",
        "left",
    )

    status = (
        F.when(~F.col("feed").isin(*FEEDS), "unknown_feed")
        .when(F.isnull("record_count"), "malformed")
        .when(F.col("record_count") == 0, "empty")
        .when(~F.forall(_feed_columns(), _appears_once_in_header), "bad_header")
        .when(
            ~(
                _all_values_match_type("bigint")
                & _all_values_match_type("int")
                & _all_values_match_type("date")
            ),
            "bad_value",
        )
        .when(F.isnotnull("original_id"), REPEAT)
        .otherwise(OK)
    )
    return with_pushdown_barrier(_parse_deliveries(flagged_df), "status", status).drop(
        "original_id"
    )


def inspect_feeds(deliveries: DataFrame, *sources: Source) -> DataFrame:
    """Inspect only the deliveries for the given sources."""
    return inspect_deliveries(
        deliveries.filter(F.col("feed").isin([source.name for source in sources]))
    )


def rejected_files(inspected_df: DataFrame) -> DataFrame:
    """Return the rejected files to quarantine, with their full content and status."""
    return inspected_df.filter(F.col("status") != OK).select(
        "file_id", "feed", "file_name", "delivered_at", "csv_text", "status"
    )


def parse_accepted_records(
    inspected_df: DataFrame, source: Source, *extra_columns: Column
) -> DataFrame:
    """Parse a feed's accepted files into typed records, matching columns by header name. Empty fields are null.

    `record_no` starts at 1 in each file. `extra_columns` may reference the file's `header` and the record's `fields`.
    """
    typed_columns = [
        F.expr(f"CAST(nullif(fields[places[{index}]], '') AS {data_type}) AS {name}")
        for index, (name, data_type) in enumerate(source.columns.items())
    ]
    return (
        inspected_df.filter((F.col("status") == OK) & (F.col("feed") == source.name))
        .withColumn("places", F.transform(_feed_columns(), _place))
        .select(
            "file_id",
            "file_name",
            "header",
            "places",
            F.posexplode("records").alias("index", "fields"),
        )
        .select(
            "file_id",
            (F.col("index") + 1).cast("bigint").alias("record_no"),
            "file_name",
            *typed_columns,
            *extra_columns,
        )
    )


def conform_members(inspected_df: DataFrame) -> DataFrame:
    """Standardize member column names, keeping undeclared columns as sorted 'snake_case=value' entries."""

    def format_extra_field(name: Column, value: Column) -> Column:
        is_extra = ~F.lower(name).isin(*CERTIFICATES.columns) & (value != "")
        return F.when(is_extra, F.concat(snake_case(name), F.lit("="), value))

    extra_fields = F.sort_array(
        F.array_compact(F.zip_with("header", "fields", format_extra_field))
    ).alias("extra_fields")
    return parse_accepted_records(inspected_df, CERTIFICATES, extra_fields).select(
        "file_id",
        "record_no",
        F.col("id").alias("member_id"),
        F.col("numero_certificado").alias("certificate_number"),
        F.col("fecha_nacimiento").alias("birth_date"),
        concat_non_blank(", ", "nombre", "ciudad").alias("member_label"),
        "extra_fields",
    )


def infer_feed_schemas(deliveries: DataFrame) -> DataFrame:
    """Infer each feed's schema from its parseable files, using the narrowest type that fits each column's values."""
    columns_df = (
        _parse_deliveries(deliveries)
        .filter(F.isnotnull("record_count"))
        .select(
            "feed",
            "names",
            "records",
            F.posexplode("names").alias("place", "column_name"),
        )
        .withColumn("values", _non_empty_values(F.col("place")))
    )
    candidate_types = ("bigint", "double", "date")
    profile_df = columns_df.groupBy("feed", "column_name").agg(
        F.count_if(_place(F.col("column_name")) == F.col("place")).alias("files"),
        F.sum(F.size("values")).alias("filled_values"),
        *[
            F.bool_and(F.forall("values", _make_type_validator(data_type))).alias(
                data_type
            )
            for data_type in candidate_types
        ],
    )
    matching_types = [
        F.when(F.col(data_type) & (F.col("filled_values") > 0), data_type)
        for data_type in candidate_types
    ]
    return profile_df.select(
        "feed",
        "column_name",
        F.coalesce(*matching_types, F.lit("string")).alias("inferred_type"),
        "files",
        "filled_values",
    )


def _parse_deliveries(deliveries: DataFrame) -> DataFrame:
    """Parse files from known feeds into a header and records. `record_count` is null for unparseable files."""
    feeds_by_separator: dict[str, list[str]] = {}
    for name, source in FEEDS.items():
        feeds_by_separator.setdefault(source.separator, []).append(name)
    split_exprs = [
        F.when(F.col("feed").isin(feeds), split_records(F.col("csv_text"), separator))
        for separator, feeds in feeds_by_separator.items()
    ]
    header = F.get("lines", 0)
    records = F.slice("lines", 2, F.array_size("lines"))
    field_counts_match = F.forall(
        "lines", lambda fields: F.size(fields) == F.size(header)
    )
    parsed_columns = {
        "header": header,
        "names": F.transform(header, lambda name: F.lower(name)),
        "records": records,
        "record_count": F.when(field_counts_match, F.size(records).cast("bigint")),
    }
    return (
        with_pushdown_barrier(deliveries, "lines", F.coalesce(*split_exprs))
        .withColumns(parsed_columns)
        .drop("lines")
    )


def _feed_columns(data_type: str | None = None) -> Column:
    """Return the declared column names for the row's feed, optionally filtered by data type."""
    cases = [
        f"WHEN '{name}' THEN array({', '.join(map(repr, source.columns_of_type(data_type) if data_type else source.columns))})"
        for name, source in FEEDS.items()
    ]
    return F.expr(f"CASE feed {' '.join(cases)} END")


def _appears_once_in_header(name: Column) -> Column:
    return F.size("names") - F.size(F.array_remove("names", name)) == 1


def _place(name: Column) -> Column:
    return F.array_position("names", name).cast("int") - 1


def _non_empty_values(index: Column) -> Column:
    return F.array_remove(
        F.transform("records", lambda fields: F.get(fields, index)), ""
    )


def _all_values_match_type(data_type: str) -> Column:
    column_indices = F.transform(_feed_columns(data_type), _place)
    return F.forall(
        column_indices,
        lambda index: F.forall(
            _non_empty_values(index), _make_type_validator(data_type)
        ),
    )


def _make_type_validator(data_type: str) -> Callable[[Column], Column]:
    """Return a predicate that checks whether a non-empty field is a valid `data_type` value, without trimming."""
    if data_type == "date":
        return lambda field: iso_date(field).isNotNull()
    if data_type == "double":
        return lambda field: field.rlike(r"\A-?\d++(?:\.\d++)?\z")
    return (
        lambda field: field.rlike(r"\A-?\d++\z") & field.try_cast(data_type).isNotNull()
    )
