"""Reports on care utilization over time and doctor workload."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carehouse.functions.dates import day_of_week
from carehouse.functions.numbers import zero_if_null
from carehouse.operators.frames import subtotals
from carehouse.operators.joins import lookup_join

# 2^16 registers give a standard error of 0.4% and use at most 64 KB per sketch.
_HLL_LG_CONFIG_K = 16


def interaction_seasonality(timeline: DataFrame) -> DataFrame:
    """Compute the distribution of each interaction type by month, quarter and weekday across all years."""
    interaction_date = F.col("interaction_date")
    periods = {
        "month": F.month(interaction_date),
        "quarter": F.quarter(interaction_date),
        "day_of_week": day_of_week(interaction_date),
    }
    total = F.sum("interactions").over(
        Window.partitionBy("interaction_type", "period_kind")
    )
    return (
        timeline.withColumns(periods)
        .groupBy("interaction_type", "member_id", *periods)
        .count()
        .unpivot(
            ["interaction_type", "member_id", "count"],
            list(periods),
            "period_kind",
            "period_no",
        )
        .filter(F.isnotnull("period_no"))
        .groupBy("interaction_type", "period_kind", "period_no")
        .agg(
            F.sum("count").alias("interactions"),
            F.count_distinct("member_id").alias("members"),
        )
        .withColumn("share", F.col("interactions") / total)
    )


def quarterly_interactions(timeline: DataFrame) -> DataFrame:
    """Count interactions and distinct members per type and calendar quarter, with year-over-year growth."""
    year = F.year("interaction_date")
    quarter = F.quarter("interaction_date")
    prior_year_window = (
        Window.partitionBy("interaction_type", "quarter")
        .orderBy("year")
        .rangeBetween(-1, -1)
    )
    return (
        timeline.groupBy(
            "interaction_type",
            year.cast("bigint").alias("year"),
            quarter.cast("bigint").alias("quarter"),
        )
        .agg(
            F.count("*").alias("interactions"),
            F.count_distinct("member_id").alias("members"),
        )
        .withColumn(
            "yearly_growth",
            F.col("interactions") / F.sum("interactions").over(prior_year_window) - 1,
        )
        .filter(F.isnotnull("year"))
    )


def rolling_activity(consultas: DataFrame, window_days: int = 28) -> DataFrame:
    """Count daily consultations per specialty, with rolling totals and exact distinct patients over `window_days`.

    Each visit emits +1 on its date and -1 when it leaves the window or the member's next visit supersedes it.
    A running sum of these deltas gives the distinct patient count while processing each visit only once.
    """
    day = F.col("day")
    visits = consultas.groupBy(
        "specialty", "member_id", F.unix_date("consultation_date").alias("day")
    ).count()
    next_visit_day = F.lead(day).over(
        Window.partitionBy("specialty", "member_id").orderBy(day)
    )
    daily_counts = (
        visits.withColumns(
            {
                "leaves": F.least(next_visit_day, day + window_days),
                "patient": F.isnotnull("member_id").cast("int"),
            }
        )
        .filter(day.isNotNull())
        .selectExpr(
            "specialty",
            "stack(2, day, count, patient, leaves, 0L, -patient) AS (day, visits, change)",
        )
        .groupBy("specialty", "day")
        .agg(F.sum("visits").alias("consultations"), F.sum("change").alias("change"))
    )
    specialty_window = Window.partitionBy("specialty").orderBy(day)
    return daily_counts.select(
        "specialty",
        F.date_from_unix_date(day).alias("consultation_date"),
        "consultations",
        F.sum("consultations")
        .over(specialty_window.rangeBetween(1 - window_days, 0))
        .alias(f"consultations_{window_days}d"),
        F.sum("change").over(specialty_window).alias(f"patients_{window_days}d"),
    ).filter("consultations > 0")


def doctor_workload(consultas: DataFrame) -> DataFrame:
    """Compute consultations, patients, working days, note completion rate and main specialty per doctor and year."""
    group_keys = ["doctor_id", "year"]
    visits = consultas.withColumn("year", F.year("consultation_date").cast("bigint"))
    has_note = F.coalesce(F.col("closure_json").rlike("[^ ]"), F.lit(False))
    workload = visits.groupBy(*group_keys).agg(
        F.count("*").alias("consultations"),
        F.count_distinct("member_id").alias("patients"),
        F.count_distinct("consultation_date").alias("working_days"),
        F.avg(has_note.cast("int")).alias("noted_share"),
    )
    main_specialties = (
        visits.filter(F.isnotnull("specialty"))
        .groupBy(*group_keys, "specialty")
        .count()
        .groupBy(*group_keys)
        .agg(
            F.min_by("specialty", F.struct(-F.col("count"), "specialty")).alias(
                "main_specialty"
            )
        )
    )
    return lookup_join(workload, main_specialties, group_keys, match_nulls=True)


def patient_sketches(consultas: DataFrame) -> DataFrame:
    """Compute the exact consultation count and a HyperLogLog sketch of patients per specialty and year."""
    return (
        consultas.filter(F.isnotnull("member_id"))
        .groupBy("specialty", F.year("consultation_date").cast("bigint").alias("year"))
        .agg(
            F.count("*").alias("consultations"),
            F.hll_sketch_agg("member_id", _HLL_LG_CONFIG_K).alias("patients"),
        )
        .filter(F.isnotnull("year"))
    )


def approximate_patients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per specialty and year, per specialty and overall, using only the sketches."""
    merged_sketch = F.hll_union_agg("patients")
    # Union the sketch with itself: an unmerged sketch's estimate depends on row order, but a merged one's does not.
    estimate = F.hll_sketch_estimate(F.hll_union(merged_sketch, merged_sketch))
    return subtotals(
        sketches,
        {"year": ["specialty", "year"], "specialty": ["specialty"], "all": []},
        zero_if_null(F.sum("consultations")).alias("consultations"),
        zero_if_null(estimate).alias("approx_patients"),
    )
