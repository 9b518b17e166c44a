"""Point-in-interval lookups without a range join.

Day ordinals are recursively bisected, as in an interval tree. At its coarsest level, each period spans
exactly one split point, which divides it into a part that ends there and a part that starts there.
A period that covers a day also covers every day between it and the split point, so a running maximum
ordered towards the split point gives each day's best period. Each day is evaluated once per level its key uses.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carehouse.operators.frames import union_all

_UNIX_EPOCH = date(1970, 1, 1).toordinal()


def best_covering_period(
    days: DataFrame, periods: DataFrame, key: str, date_col: str, priority: Column
) -> DataFrame:
    """Return the maximum `priority` of the periods covering each distinct key and date, as column `best`.

    Uncovered dates are omitted. `periods` has `key`, `start_date` and an exclusive `end_date`. Both
    inputs are aggregated to one row per key, level and day before any window, so the work per key is
    bounded by the date range rather than the row count.
    """
    first_day = _day_number("start_date")
    last_day = _day_number("end_date") - 1
    endpoints = periods.filter(
        F.isnotnull(key) & (F.col("start_date") < F.col("end_date"))
    ).select(
        key,
        (F.length(F.bin(first_day.bitwiseXOR(last_day))) - 1).alias("level"),
        priority.alias("best"),
        F.explode(F.array(first_day, last_day)).alias("number"),
    )
    query_points = days.select(key, _day_number(date_col).alias("number")).dropna()
    points = (
        union_all([endpoints, query_points])
        .groupBy(key, "level", "number")
        .agg(F.max("best").alias("best"))
    )

    levels_in_use = F.collect_set("level").over(Window.partitionBy(key))
    is_query_point = F.isnull("level")
    points_by_level = points.withColumn(
        "levels", F.when(is_query_point, levels_in_use).otherwise(F.array("level"))
    ).select(
        key,
        "number",
        "best",
        is_query_point.alias("is_question"),
        F.explode("levels").alias("level"),
    )

    block = F.expr("shiftright(number, level)")
    day_number = F.col("number")
    sweep_window = Window.partitionBy(key, "level", block).orderBy(
        F.when(block % 2 == 0, day_number).otherwise(-day_number)
    )
    return (
        points_by_level.withColumn("best", F.max("best").over(sweep_window))
        .filter(F.col("is_question") & F.isnotnull("best"))
        .groupBy(key, "number")
        .agg(F.max("best").alias("best"))
        .select(
            key, F.date_from_unix_date(day_number - _UNIX_EPOCH).alias(date_col), "best"
        )
    )


def _day_number(date_col: str) -> Column:
    return F.unix_date(date_col) + _UNIX_EPOCH
