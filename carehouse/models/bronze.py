"""Bronze layer: raw source data with ingestion time and source file lineage."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINEAGE_COLUMNS = ("_ingested_at", "_source_file")


def audit_timestamp(run_time: datetime) -> Column:
    """Return the run time as a literal for audit columns. Naive datetimes are treated as UTC."""
    return F.lit(run_time if run_time.tzinfo else run_time.replace(tzinfo=timezone.utc))


def with_lineage(
    rows: DataFrame, source_file: Column | str, run_time: datetime
) -> DataFrame:
    """Add the ingestion timestamp and source file name. `source_file` can be a literal or a column."""
    return rows.withColumns(
        {"_ingested_at": audit_timestamp(run_time), "_source_file": F.lit(source_file)}
    )
