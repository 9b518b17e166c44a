"""Patient journey reports. `timeline` is the interaction fact table or the output of `attribute_events_to_members`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carehouse.functions.dates import days_between
from carehouse.functions.numbers import TOTAL_TYPE, zero_if_null
from carehouse.models.interactions import CLAIM, CONSULTATION, MEMBERSHIP_START
from carehouse.operators.frames import union_all
from carehouse.operators.joins import lookup_join
from carehouse.operators.ordered import (
    previous_row,
    running_min,
    running_total,
    with_running_aggregates,
)

_MEMBER_DAY = ["member_id", "interaction_date"]


def member_summary(
    members: DataFrame, terms: DataFrame, consultas: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return one row per member with utilization counts, total paid, and first and last interaction dates."""

    def aggregate_activity(
        df: DataFrame, group_key: str, date_col: str, label: str, *extra_aggs: Column
    ) -> DataFrame:
        date_bounds = F.min(date_col).alias(f"first_{label}"), F.max(date_col).alias(
            f"last_{label}"
        )
        return df.groupBy(group_key).agg(
            F.count("*").alias(f"{label}_rows"), *date_bounds, *extra_aggs
        )

    specialty_count = F.count_distinct("specialty").alias("specialties")
    code_count = F.count_distinct("cie10_code").alias("claim_codes")
    paid_total = F.sum("paid").alias("paid_total")
    claim_stats = aggregate_activity(
        payments,
        "certificate_number",
        "occurrence_date",
        "claim",
        code_count,
        paid_total,
    )
    joined = (
        lookup_join(members, claim_stats, "certificate_number")
        .join(
            aggregate_activity(terms, "member_id", "start_date", "term"),
            "member_id",
            "left",
        )
        .join(
            aggregate_activity(
                consultas,
                "member_id",
                "consultation_date",
                "consultation",
                specialty_count,
            ),
            "member_id",
            "left",
        )
    )
    count_cols = (
        "term_rows",
        "consultation_rows",
        "claim_rows",
        "specialties",
        "claim_codes",
    )
    return joined.select(
        "member_id",
        "age_group",
        *[zero_if_null(col_name).alias(col_name) for col_name in count_cols],
        zero_if_null("paid_total").cast(TOTAL_TYPE).alias("paid_total"),
        F.least("first_term", "first_consultation", "first_claim").alias("first_date"),
        F.greatest("last_term", "last_consultation", "last_claim").alias("last_date"),
    )


def patient_journey(timeline: DataFrame) -> DataFrame:
    """Number each member's interactions chronologically and add the days since the previous and first ones."""
    order_cols = ("interaction_date", "interaction_id", "interaction_type")
    steps = with_running_aggregates(
        timeline.filter(F.isnotnull("member_id")).select("member_id", *order_cols),
        ["member_id"],
        [F.asc_nulls_last(col_name) for col_name in order_cols],
        step_no=running_total(F.lit(1)),
        before=previous_row("interaction_type", "interaction_date"),
        first_date=running_min("interaction_date"),
    )
    return steps.select(
        "member_id",
        "step_no",
        "interaction_type",
        "interaction_id",
        "interaction_date",
        F.col("before.interaction_type").alias("previous_type"),
        days_between("before.interaction_date", "interaction_date").alias(
            "days_since_previous"
        ),
        days_between("first_date", "interaction_date").alias("days_since_first"),
    )


def journey_transitions(journey: DataFrame, members: DataFrame) -> DataFrame:
    """Compute transition counts, probabilities and elapsed days between interaction types per age group."""
    transitions = journey.filter(F.isnotnull("days_since_previous")).select(
        "member_id",
        F.col("previous_type").alias("from_type"),
        F.col("interaction_type").alias("to_type"),
        F.col("days_since_previous").alias("days"),
    )
    group_keys = ["age_group", "from_type", "to_type"]
    enriched = lookup_join(
        transitions, members.select("member_id", "age_group"), "member_id"
    )
    # Grouping sets give the distinct members and a histogram of the gaps (for an exact median) in one pass.
    counts = enriched.groupingSets(
        [[*group_keys, "member_id"], [*group_keys, "days"]],
        *group_keys,
        "member_id",
        "days",
    ).count()
    transition_count = F.sum(F.when(F.isnotnull("days"), F.col("count")))
    outgoing_total = F.sum("transitions").over(
        Window.partitionBy("age_group", "from_type")
    )
    return (
        counts.groupBy(*group_keys)
        .agg(
            transition_count.alias("transitions"),
            F.count("member_id").alias("members"),
            (F.sum(F.col("days") * F.col("count")) / transition_count).alias(
                "mean_days"
            ),
            F.percentile("days", 0.5, F.col("count")).alias("median_days"),
        )
        .withColumn("probability", F.col("transitions") / outgoing_total)
    )


def care_episodes(timeline: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Sessionize each member's consultations and claims into episodes, splitting on gaps over `max_gap_days`."""
    care_events = timeline.filter(F.col("interaction_type").isin(CONSULTATION, CLAIM))
    member_window = Window.partitionBy("member_id").orderBy("interaction_date")
    is_same_episode = (
        days_between(F.lag("interaction_date").over(member_window), "interaction_date")
        <= max_gap_days
    )
    episode_dates = (
        care_events.select(*_MEMBER_DAY)
        .dropna()
        .distinct()
        .withColumn("opens_episode", F.when(is_same_episode, 0).otherwise(1))
        .withColumn("episode_no", F.sum("opens_episode").over(member_window))
    )
    return (
        lookup_join(care_events, episode_dates, _MEMBER_DAY, "inner")
        .groupBy("member_id", "episode_no")
        .agg(
            F.min("interaction_date").alias("start_date"),
            F.max("interaction_date").alias("end_date"),
            F.count_if(_is_interaction_type(CONSULTATION)).alias("consultations"),
            F.count_if(_is_interaction_type(CLAIM)).alias("claims"),
            F.count_distinct("cie10_code").alias("distinct_codes"),
        )
    )


def consultation_before_claim(
    timeline: DataFrame, consultas: DataFrame, lookback_days: int = 90
) -> DataFrame:
    """As-of join each claim to the member's latest consultation and count consultations within `lookback_days`."""
    claims = timeline.filter(_is_interaction_type(CLAIM)).select(
        "claim_id", *_MEMBER_DAY, F.lit(False).alias("is_visit")
    )
    visits = consultas.select(
        "member_id",
        F.col("consultation_date").alias("interaction_date"),
        "consulta_id",
        F.lit(True).alias("is_visit"),
    )
    daily_activity = (
        union_all([visits, claims])
        .groupBy(*_MEMBER_DAY)
        .agg(
            F.max("consulta_id").alias("consulta_id"),
            F.count_if("is_visit").alias("visits"),
            F.bool_or(~F.col("is_visit")).alias("has_claim"),
        )
        .dropna(subset=_MEMBER_DAY)
    )
    member_window = Window.partitionBy("member_id").orderBy(
        F.unix_date("interaction_date")
    )
    last_visit_date = F.max(
        F.when(F.col("visits") > 0, F.col("interaction_date"))
    ).over(member_window)
    visit_history = daily_activity.select(
        *_MEMBER_DAY,
        "has_claim",
        F.last("consulta_id", ignorenulls=True)
        .over(member_window)
        .alias("consulta_id"),
        days_between(last_visit_date, "interaction_date").alias("days_before"),
        F.sum("visits")
        .over(member_window.rangeBetween(-lookback_days, 0))
        .alias("recent_consultations"),
    )
    return lookup_join(claims, visit_history.filter("has_claim"), _MEMBER_DAY).select(
        "claim_id",
        "member_id",
        F.col("interaction_date").alias("occurrence_date"),
        "consulta_id",
        "days_before",
        zero_if_null("recent_consultations").alias("recent_consultations"),
    )


def membership_funnel(timeline: DataFrame) -> DataFrame:
    """Build the enrollment, consultation and claim funnel per enrollment year, with mean days between stages."""
    stages = {"joined": MEMBERSHIP_START, "consulted": CONSULTATION, "claimed": CLAIM}
    daily_stages = timeline.groupBy(*_MEMBER_DAY).agg(
        *[
            F.bool_or(_is_interaction_type(interaction_type)).alias(stage)
            for stage, interaction_type in stages.items()
        ]
    )

    # Replace each stage's flag with the first date it was reached on or after the previous stage.
    member_window = Window.partitionBy("member_id").orderBy("interaction_date")
    previous_stage_reached = F.lit(True)
    for stage in stages:
        daily_stages = daily_stages.withColumn(
            stage,
            F.min(
                F.when(F.col(stage) & previous_stage_reached, F.col("interaction_date"))
            ).over(member_window),
        )
        previous_stage_reached = F.isnotnull(stage)
    return (
        daily_stages.dropna(subset=["member_id", "joined"])
        .groupBy("member_id")
        .agg(*[F.min(stage).alias(stage) for stage in stages])
        .groupBy(F.year("joined").cast("bigint").alias("join_year"))
        .agg(
            *[F.count(stage).alias(stage) for stage in stages],
            F.avg(days_between("joined", "consulted")).alias("mean_days_to_visit"),
            F.avg(days_between("consulted", "claimed")).alias("mean_days_to_claim"),
        )
    )


def _is_interaction_type(interaction_type: str) -> Column:
    return F.col("interaction_type") == interaction_type
