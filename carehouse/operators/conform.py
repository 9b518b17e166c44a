"""Column name standardization and type conversion for raw tables."""

import re
from collections import Counter
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carehouse.functions.text import WORD_BREAK


def with_snake_case_names(rows: DataFrame) -> DataFrame:
    """Rename all columns to snake_case, raising `ValueError` if the resulting names collide."""
    names = [re.sub(WORD_BREAK, "_", name).strip("_").lower() for name in rows.columns]
    duplicate_names = [name for name, count in Counter(names).items() if count > 1]
    if duplicate_names:
        raise ValueError(f"several columns would be named {', '.join(duplicate_names)}")
    return rows.toDF(*names)


def with_conversions(
    rows: DataFrame, conversions: Mapping[str, tuple[str, Callable[[Column], Column]]]
) -> DataFrame:
    """Add typed columns from a `target: (source column, parser)` mapping, without raising on invalid values.

    `failed_columns` lists the non-null source columns that parsed to null, comma-separated in schema order.
    """
    typed = rows.withColumns(
        {
            target: parser(F.col(source))
            for target, (source, parser) in conversions.items()
        }
    )
    source_to_target = {source: target for target, (source, _) in conversions.items()}
    failures = [
        F.when(F.isnotnull(source) & F.isnull(source_to_target[source]), source)
        for source in rows.columns
        if source in source_to_target
    ]
    return typed.withColumn("failed_columns", F.concat_ws(",", *failures))
