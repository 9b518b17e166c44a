"""Member coverage reports. A term covers the half-open interval [start_date, end_date)."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carehouse.functions.dates import days_between, month_index
from carehouse.functions.numbers import TOTAL_TYPE, sum_amounts, zero_if_null
from carehouse.operators.frames import with_pushdown_barrier
from carehouse.operators.intervals import best_covering_period
from carehouse.operators.joins import lookup_join, with_match_flag


def member_status(members: DataFrame, terms: DataFrame, as_of: date) -> DataFrame:
    """Return each member's coverage status on `as_of`, distinct term counts and latest active term end date."""
    is_active = (F.col("start_date") <= as_of) & (F.col("end_date") > as_of)
    term_stats = (
        terms.groupBy("member_id", "term_id")
        .agg(F.max(F.when(is_active, F.col("end_date"))).alias("active_until"))
        .groupBy("member_id")
        .agg(
            F.count("term_id").alias("total_terms"),
            F.count("active_until").alias("active_terms"),
            F.max("active_until").alias("active_until"),
        )
    )
    return members.join(term_stats, "member_id", "left").select(
        "member_id",
        F.isnotnull("active_until").alias("is_active"),
        zero_if_null("total_terms").alias("total_terms"),
        zero_if_null("active_terms").alias("active_terms"),
        "active_until",
    )


def coverage_spells(terms: DataFrame) -> DataFrame:
    """Merge each member's terms into continuous coverage spells, with term counts and gaps between spells."""
    term_ids = _filter_valid_terms(terms).select("member_id", "start_date", "term_id")
    member_window = Window.partitionBy("member_id").orderBy("spell_start")
    return (
        lookup_join(term_ids, _assign_spell_starts(terms), ["member_id", "start_date"])
        .groupBy("member_id", "spell_start")
        .agg(
            F.max("end_date").alias("spell_end"),
            F.count_distinct("term_id").alias("term_count"),
        )
        .select(
            "member_id",
            "spell_start",
            "spell_end",
            days_between("spell_start", "spell_end").alias("covered_days"),
            "term_count",
            days_between(F.lag("spell_end").over(member_window), "spell_start").alias(
                "gap_days"
            ),
        )
    )


def cohort_retention(terms: DataFrame, as_of: date) -> DataFrame:
    """Compute the share of each monthly enrollment cohort covered for at least one day per month, up to `as_of`."""
    member_window = Window.partitionBy("member_id").orderBy("spell_start")
    end_month_exclusive = month_index(F.date_sub("spell_end", 1)) + 1
    # Avoid double-counting a month in which one spell ends and the next starts.
    month_ranges = _spell_bounds(terms).select(
        F.trunc(F.first("spell_start").over(member_window), "month").alias(
            "cohort_month"
        ),
        F.greatest(
            month_index("spell_start"), F.lag(end_month_exclusive).over(member_window)
        ).alias("first_month"),
        end_month_exclusive.alias("month_after"),
    )
    as_of_month = month_index(F.lit(as_of))
    monthly_deltas = (
        month_ranges.selectExpr(
            "cohort_month",
            "stack(2, first_month, 1, month_after, -1) AS (month, change)",
        )
        .filter(F.col("month") <= as_of_month)
        .groupBy("cohort_month", "month")
        .agg(F.sum("change").alias("change"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("month")
    covered_counts = monthly_deltas.select(
        "cohort_month",
        F.first("change").over(cohort_window).alias("cohort_size"),
        F.sum("change").over(cohort_window).alias("covered_members"),
        F.sequence(
            "month", F.coalesce(F.lead("month").over(cohort_window) - 1, as_of_month)
        ).alias("months"),
    )
    return covered_counts.withColumn("month", F.explode("months")).select(
        "cohort_month",
        (F.col("month") - month_index("cohort_month")).alias("months_since"),
        "cohort_size",
        "covered_members",
        (F.col("covered_members") / F.col("cohort_size")).alias("retention"),
    )


def with_coverage(claims: DataFrame, members: DataFrame, terms: DataFrame) -> DataFrame:
    """Add each claim's `coverage` status and the `term_id` in force on its occurrence date.

    Terms of all certificate holders are considered. Ties are broken by latest start date, then highest term id.
    """
    coverage_status = (
        F.when(F.isnotnull("best"), "covered")
        .when(~F.col("has_holder"), "unknown_certificate")
        .when(F.isnull("occurrence_date"), "no_date")
        .otherwise("uncovered")
    )
    claims_with_terms = _join_term_in_force(claims, members, terms, "left")
    return with_match_flag(
        claims_with_terms, members, "certificate_number", "has_holder"
    ).select(*claims.columns, coverage_status.alias("coverage"), "best.term_id")


def cost_per_member_month(
    payments: DataFrame, members: DataFrame, terms: DataFrame, as_of: date
) -> DataFrame:
    """Compute monthly covered claims, exposure and cost per member per month (PMPM), up to `as_of`."""
    claims = with_pushdown_barrier(
        payments, "occurrence_date", F.col("occurrence_date")
    )
    monthly_costs = (
        _join_term_in_force(
            claims.filter(F.col("occurrence_date") <= as_of), members, terms, "inner"
        )
        .groupBy(F.trunc("occurrence_date", "month").alias("month_start"))
        .agg(F.count("*").alias("claim_rows"), sum_amounts("paid").alias("paid_total"))
    )
    return (
        _monthly_exposure(members, terms, as_of)
        .join(monthly_costs, "month_start", "left")
        .withColumn("claim_rows", zero_if_null("claim_rows"))
        .withColumn("paid_total", zero_if_null("paid_total").cast(TOTAL_TYPE))
        .withColumn(
            "paid_per_member_month", F.col("paid_total") / F.col("member_months")
        )
    )


def _join_term_in_force(
    claims: DataFrame, members: DataFrame, terms: DataFrame, how: str
) -> DataFrame:
    periods = lookup_join(
        terms, members.select("member_id", "certificate_number"), "member_id", "inner"
    )
    join_keys = ["certificate_number", "occurrence_date"]
    return lookup_join(
        claims,
        best_covering_period(
            claims, periods, *join_keys, F.struct("start_date", "term_id")
        ),
        join_keys,
        how,
    )


def _monthly_exposure(members: DataFrame, terms: DataFrame, as_of: date) -> DataFrame:
    last_covered_day = F.date_sub("spell_end", 1)
    previous_end_month = F.trunc(
        F.lag(last_covered_day).over(
            Window.partitionBy("member_id").orderBy("spell_start")
        ),
        "month",
    )
    # Pre-aggregate identical spells so the number of exploded month rows does not grow with the member count.
    spell_counts = (
        _spell_bounds(terms.filter(F.col("start_date") <= as_of))
        .withColumn(
            "first_month_counted",
            previous_end_month.eqNullSafe(F.trunc("spell_start", "month")),
        )
        .join(members.select("member_id"), "member_id")
        .groupBy(
            "spell_start",
            F.least(last_covered_day, F.lit(as_of)).alias("last_day"),
            "first_month_counted",
        )
        .count()
    )
    month_offsets = F.sequence(
        F.lit(0), month_index("last_day") - month_index("spell_start")
    )
    month_end = F.last_day("month_start")
    covered_days = (
        days_between(
            F.greatest("spell_start", "month_start"), F.least("last_day", month_end)
        )
        + 1
    )
    is_already_counted = F.col("first_month_counted") & (F.col("offset") == 0)
    return (
        spell_counts.withColumn("offset", F.explode(month_offsets))
        .withColumn(
            "month_start", F.add_months(F.trunc("spell_start", "month"), "offset")
        )
        .groupBy("month_start")
        .agg(
            F.sum(F.when(~is_already_counted, F.col("count"))).alias("covered_members"),
            (F.sum(covered_days * F.col("count")) / F.day(month_end)).alias(
                "member_months"
            ),
        )
    )


def _filter_valid_terms(terms: DataFrame) -> DataFrame:
    return terms.filter(
        F.isnotnull("member_id") & (F.col("start_date") < F.col("end_date"))
    )


def _assign_spell_starts(terms: DataFrame) -> DataFrame:
    """Return one row per member and start date, with its latest end date and the start date of its spell."""
    member_window = Window.partitionBy("member_id").orderBy("start_date")
    previous_max_end = F.max("end_date").over(
        member_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_spell_start = F.coalesce(F.col("start_date") > previous_max_end, F.lit(True))
    return (
        _filter_valid_terms(terms)
        .groupBy("member_id", "start_date")
        .agg(F.max("end_date").alias("end_date"))
        .withColumn("spell_start", F.when(is_spell_start, F.col("start_date")))
        .withColumn("spell_start", F.max("spell_start").over(member_window))
    )


def _spell_bounds(terms: DataFrame) -> DataFrame:
    return (
        _assign_spell_starts(terms)
        .groupBy("member_id", "spell_start")
        .agg(F.max("end_date").alias("spell_end"))
    )
