"""Source freshness metrics and detection of late-arriving rows that an incremental load would miss."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carehouse.functions.dates import days_between
from carehouse.models.interactions import CLAIM, CONSULTATION, MEMBERSHIP_START
from carehouse.operators.frames import create_report_df
from carehouse.operators.ordered import running_max, with_running_aggregates


def source_freshness(
    events: DataFrame, as_of: date, recent_days: int = 7, baseline_periods: int = 8
) -> DataFrame:
    """Report each event type's lag behind `as_of` and its recent volume against a baseline.

    `usual_events` is the mean count over the `baseline_periods` equal-length periods before the recent one.
    This reveals stalled or partially delivered feeds before any check fails.
    An event type with no events has a null date and zero counts.
    """
    age_days = F.col("age")
    periods_ago = F.floor(age_days / recent_days)
    type_rows = [
        {"interaction_type": event_type}
        for event_type in (CONSULTATION, CLAIM, MEMBERSHIP_START)
    ]
    metrics_df = (
        events.withColumn("age", days_between("interaction_date", F.lit(as_of)))
        .groupBy("interaction_type")
        .agg(
            F.max(F.when(age_days >= 0, F.col("interaction_date"))).alias(
                "latest_date"
            ),
            F.min(F.when(age_days >= 0, age_days)).alias("days_behind"),
            F.count_if(periods_ago == 0).alias("recent_events"),
            (
                F.count_if(periods_ago.between(1, baseline_periods)) / baseline_periods
            ).alias("usual_events"),
            F.count_if(age_days < 0).alias("future_events"),
            F.count_if(age_days.isNull()).alias("undated_events"),
        )
    )
    expected_types_df = create_report_df(
        events.sparkSession, type_rows, "interaction_type string"
    )
    count_columns = [name for name in metrics_df.columns if name.endswith("_events")]
    return expected_types_df.join(metrics_df, "interaction_type", "left").fillna(
        0, count_columns
    )


def late_consultations(consultas: DataFrame) -> DataFrame:
    """Return consultations that a date-watermarked load would miss because a lower id has a later date."""
    # Rows with the same id are sorted by ascending date, so they cannot mark each other as late.
    watermarked_df = with_running_aggregates(
        consultas.select("consulta_id", "member_id", "consultation_date"),
        [],
        ["consulta_id", "consultation_date"],
        watermark_date=running_max("consultation_date"),
    )
    days_late = days_between("consultation_date", "watermark_date")
    return watermarked_df.withColumn("days_late", days_late).filter("days_late > 0")
