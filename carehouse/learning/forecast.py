"""Daily consultation forecasts per specialty, using a linear trend with month and weekday seasonality.

All specialties are fitted by least squares on the same calendar, so they share one 19 by 19 Gram matrix.
Each specialty then needs only 19 sums over its consultations: one aggregation fits any number of
specialties, and days without consultations do not need to be zero-filled.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carehouse.sources.scratch import materialize

# Separating trend from seasonality requires at least two years of history.
MIN_HISTORY_DAYS = 730

# Intercept, trend, 11 month indicators and 6 weekday indicators.
_NUM_FEATURES = 19


def forecast_consultations(
    consultas: DataFrame, as_of: date, horizon_days: int = 90
) -> DataFrame:
    """Forecast daily consultations per specialty for the `horizon_days` after `as_of`, floored at 0.

    The history runs from the table's first consultation to `as_of`. If it is too short, the forecasts are null.
    """
    daily_counts = materialize(
        consultas.groupBy("specialty", F.col("consultation_date").alias("day")).count()
    )
    history = daily_counts.filter(F.col("day") <= as_of)
    history_days = (
        history.agg(F.datediff(F.lit(as_of), F.min("day")) + 1).first()[0] or 0
    )

    moments = (
        history.filter(F.isnotnull("specialty"))
        .withColumn("terms", _calendar_features("day", as_of))
        .groupBy("specialty")
        .agg(
            F.array(
                *[
                    F.expr(f"sum(count * terms[{index}])")
                    for index in range(_NUM_FEATURES)
                ]
            ).alias("moments")
        )
    )
    prediction = F.lit(None).cast("double")
    if history_days >= MIN_HISTORY_DAYS:
        gram_inverse = np.linalg.inv(
            _gram_matrix(consultas.sparkSession, as_of, history_days)
        )
        inverse_rows = F.array(*[F.lit(row) for row in gram_inverse])
        moments = moments.withColumn(
            "coefficients", F.transform(inverse_rows, lambda row: _dot(row, "moments"))
        )
        prediction = F.greatest(
            _dot("coefficients", _calendar_features("forecast_date", as_of)), F.lit(0.0)
        )

    horizon = F.sequence(
        F.lit(as_of + timedelta(1)), F.lit(as_of + timedelta(horizon_days))
    )
    future_df = moments.withColumn("forecast_date", F.explode(horizon))
    return future_df.select(
        "specialty", "forecast_date", prediction.alias("expected_consultations")
    )


def _calendar_features(date_col: str, as_of: date) -> Column:
    trend = f"datediff({date_col}, DATE '{as_of}') / 365"
    months = [f"double(month({date_col}) = {month})" for month in range(2, 13)]
    weekdays = [f"double(weekday({date_col}) = {weekday})" for weekday in range(1, 7)]
    return F.expr(f"array({', '.join(['1D', trend, *months, *weekdays])})")


def _gram_matrix(spark: SparkSession, as_of: date, history_days: int) -> np.ndarray:
    calendar = spark.range(history_days).select(
        F.date_sub(F.lit(as_of), F.col("id").cast("int")).alias("day")
    )
    features = calendar.select(_calendar_features("day", as_of).alias("terms")).select(
        "terms", F.posexplode("terms")
    )
    sums = features.groupBy("pos").agg(
        *[F.expr(f"sum(col * terms[{index}])") for index in range(_NUM_FEATURES)]
    )
    return np.array([row[1:] for row in sorted(sums.collect())])


def _dot(left: Column | str, right: Column | str) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )
