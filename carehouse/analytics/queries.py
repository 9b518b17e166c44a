"""Report entry points. Each function runs one report against a `Snapshot` directory."""

from pyspark.sql import DataFrame, SparkSession

from carehouse.analytics import activity, costs, coverage, diagnoses, journeys
from carehouse.snapshot import Snapshot


def member_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each member is covered on the run date."""
    snapshot = Snapshot(spark, data_dir)
    return coverage.member_status(
        snapshot.silver_members, snapshot.terms, snapshot.as_of
    )


def coverage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each member's terms into continuous coverage spells and measure the gaps between them."""
    return coverage.coverage_spells(Snapshot(spark, data_dir).terms)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly enrollment cohort that is covered in each later month."""
    snapshot = Snapshot(spark, data_dir)
    return coverage.cohort_retention(snapshot.terms, snapshot.as_of)


def claim_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's coverage status and the term in force on its occurrence date, if any."""
    snapshot = Snapshot(spark, data_dir)
    claims = snapshot.claims.select("claim_id", "certificate_number", "occurrence_date")
    return coverage.with_coverage(claims, snapshot.silver_members, snapshot.terms)


def cost_per_member_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly covered claims, exposure and cost per member per month (PMPM)."""
    snapshot = Snapshot(spark, data_dir)
    return coverage.cost_per_member_month(
        snapshot.payments, snapshot.silver_members, snapshot.terms, snapshot.as_of
    )


def member_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each member's terms, consultations, claims, payments, and first and last interaction dates."""
    snapshot = Snapshot(spark, data_dir)
    return journeys.member_summary(
        snapshot.members, snapshot.terms, snapshot.consultas, snapshot.payments
    )


def patient_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's full interaction history, numbered chronologically."""
    return journeys.patient_journey(Snapshot(spark, data_dir).timeline)


def journey_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition counts and elapsed days between interaction types per age group."""
    snapshot = Snapshot(spark, data_dir)
    return journeys.journey_transitions(
        journeys.patient_journey(snapshot.timeline), snapshot.members
    )


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each member's consultations and claims into episodes, splitting on gaps over 30 days."""
    return journeys.care_episodes(Snapshot(spark, data_dir).timeline)


def consultation_before_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each claim to the member's latest consultation to show whether preventive care preceded it."""
    snapshot = Snapshot(spark, data_dir)
    return journeys.consultation_before_claim(snapshot.timeline, snapshot.consultas)


def membership_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the funnel from enrollment to first consultation to claim for each enrollment year."""
    return journeys.membership_funnel(Snapshot(spark, data_dir).timeline)


def age_at_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every diagnosis from claims and notes with the member's age at diagnosis in completed years."""
    snapshot = Snapshot(spark, data_dir)
    return diagnoses.age_at_diagnosis(
        snapshot.claims, snapshot.inferred, snapshot.silver_members
    )


def diagnosis_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute patients per 1,000 members for each code and age group."""
    snapshot = Snapshot(spark, data_dir)
    return diagnoses.diagnosis_incidence(
        snapshot.claims, snapshot.inferred, snapshot.members
    )


def disease_group_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count diagnoses, patients and first-time patients per disease group and quarter."""
    snapshot = Snapshot(spark, data_dir)
    return diagnoses.disease_group_trend(
        snapshot.claims, snapshot.inferred, snapshot.silver_members
    )


def top_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten catalog diagnoses by patient count for each age group and gender."""
    snapshot = Snapshot(spark, data_dir)
    return diagnoses.top_diagnoses(
        snapshot.claims, snapshot.inferred, snapshot.members, snapshot.catalog
    )


def comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of diagnoses that co-occur in the same members and compute their lift."""
    snapshot = Snapshot(spark, data_dir)
    return diagnoses.comorbidity_pairs(
        snapshot.claims, snapshot.inferred, snapshot.silver_members
    )


def diagnosis_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare claims and notes as sources of each diagnosis."""
    snapshot = Snapshot(spark, data_dir)
    return diagnoses.source_overlap(
        snapshot.claims, snapshot.inferred, snapshot.silver_members
    )


def interaction_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each interaction type by month, quarter and weekday."""
    return activity.interaction_seasonality(Snapshot(spark, data_dir).timeline)


def quarterly_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count interactions per type and calendar quarter, with year-over-year growth."""
    return activity.quarterly_interactions(Snapshot(spark, data_dir).timeline)


def rolling_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily consultations per specialty, with rolling 28-day totals and distinct patients."""
    return activity.rolling_activity(Snapshot(spark, data_dir).consultas)


def doctor_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each doctor's yearly consultations, patients and note completion rate."""
    return activity.doctor_workload(Snapshot(spark, data_dir).consultas)


def approx_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write HyperLogLog sketches per specialty and year, then use them to estimate patients at each rollup level."""
    snapshot = Snapshot(spark, data_dir)
    sketches = snapshot.warehouse.replace(
        "patient_sketches", activity.patient_sketches(snapshot.consultas)
    )
    return activity.approximate_patients(sketches)


def claim_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report claims, claimants, amount paid and days to payment by cause and provider classification."""
    return costs.claim_utilization(Snapshot(spark, data_dir).payments)


def claims_accounting_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the claim amounts by accounting month and province, with subtotals."""
    return costs.accounting_rollup(Snapshot(spark, data_dir).payments)


def claims_development(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the paid development triangle."""
    snapshot = Snapshot(spark, data_dir)
    return costs.development_triangle(snapshot.payments, snapshot.as_of)


def high_cost_certificates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all certificates by amount paid to measure cost concentration."""
    return costs.cost_concentration(Snapshot(spark, data_dir).payments)


def claim_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that are high outliers for their diagnosis, based on the interquartile range."""
    return costs.cost_outliers(Snapshot(spark, data_dir).payments)


def approx_claim_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile payment per provider classification and year."""
    return costs.payment_percentiles(Snapshot(spark, data_dir).payments)
