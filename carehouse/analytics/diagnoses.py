"""Epidemiology reports on diagnoses recorded in claims or inferred from notes by a model."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carehouse.functions.ages import completed_years
from carehouse.functions.codes import disease_group, is_well_formed, normalize_code
from carehouse.functions.dates import days_between
from carehouse.operators.cooccurrence import cooccurrence_counts
from carehouse.operators.frames import union_all, with_pushdown_barrier
from carehouse.operators.joins import lookup_join
from carehouse.sources.scratch import materialize

# A block is a code's letter and first two digits, giving 26 * 100 possible blocks. This bounds the size
# of each member's block set and of the broadcast table with one row per block.
_NUM_CODE_BLOCKS = 2600


def age_at_diagnosis(
    claims: DataFrame, inferred: DataFrame, members: DataFrame
) -> DataFrame:
    """Return each coded claim (once per certificate holder) and note with the age at diagnosis in completed years.

    Claims with no holder are kept with a null member id. Notes keep their member id even if it is not in `members`.
    """
    return _union_and_join_members(
        *_diagnoses_by_source(claims, inferred), members, "birth_date"
    ).select(
        "origin",
        "record_id",
        "member_id",
        "cie10_code",
        "diagnosis_date",
        completed_years("birth_date", "diagnosis_date").alias("age_at_diagnosis"),
    )


def diagnosis_incidence(
    claims: DataFrame, inferred: DataFrame, members: DataFrame
) -> DataFrame:
    """Compute patients per 1,000 members by unnormalised code and age group."""
    counts = (
        _count_member_diagnoses(
            _diagnoses_by_source(claims, inferred), ["cie10_code"], members, "age_group"
        )
        .filter(F.isnotnull("age_group"))
        .groupBy("cie10_code", "age_group")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.count_distinct("member_id").alias("patients"),
        )
    )
    # Safe to broadcast: there are only four age groups, regardless of the member count.
    group_sizes = F.broadcast(
        members.groupBy("age_group").agg(F.count("*").alias("members"))
    )
    return lookup_join(counts, group_sizes, "age_group").withColumn(
        "per_1000", 1000 * F.col("patients") / F.col("members")
    )


def disease_group_trend(
    claims: DataFrame, inferred: DataFrame, members: DataFrame
) -> DataFrame:
    """Count diagnoses, patients and first-time patients per main disease group and quarter."""
    sources = [
        _normalise_and_filter_codes(df).withColumn(
            "code_group", disease_group(F.col("cie10_code"))
        )
        for df in _diagnoses_by_source(claims, inferred)
    ]
    age = F.col("age")
    occurrences = F.col("occurrences")
    patient_stats = (
        _count_member_diagnoses(
            sources, ["code_group", "diagnosis_date"], members, "birth_date"
        )
        .withColumn("age", completed_years("birth_date", "diagnosis_date"))
        .groupBy(
            "code_group",
            "member_id",
            F.trunc("diagnosis_date", "quarter").alias("period"),
        )
        .agg(
            F.sum(occurrences).alias("diagnoses"),
            F.sum(age * occurrences).alias("age_sum"),
            F.sum(F.when(age.isNotNull(), occurrences)).alias("age_count"),
        )
    )
    first_period = F.min("period").over(Window.partitionBy("code_group", "member_id"))
    period_cols = F.year("period").cast("bigint").alias("year"), F.quarter(
        "period"
    ).cast("bigint").alias("quarter")
    return (
        patient_stats.withColumn(
            "is_new", F.isnotnull("member_id") & (F.col("period") == first_period)
        )
        .filter(F.isnotnull("period"))
        .groupBy("code_group", *period_cols)
        .agg(
            F.sum("diagnoses").alias("diagnoses"),
            F.count("member_id").alias("patients"),
            F.count_if("is_new").alias("new_patients"),
            F.try_divide(F.sum("age_sum"), F.sum("age_count")).alias("mean_age"),
        )
    )


def top_diagnoses(
    claims: DataFrame,
    inferred: DataFrame,
    members: DataFrame,
    catalog: DataFrame,
    top_n: int = 10,
) -> DataFrame:
    """Return the `top_n` catalog codes by patient count per age group and gender, breaking ties by lowest code."""
    patient_counts = (
        _count_member_diagnoses(
            _diagnoses_by_source(claims, inferred),
            ["cie10_code"],
            members,
            "age_group",
            "gender",
        )
        .filter(F.isnotnull("age_group"))
        .groupBy("age_group", "gender", "cie10_code")
        .agg(F.count_distinct("member_id").alias("patients"))
    )
    diagnosis_names = catalog.groupBy("cie10_code").agg(
        F.min("diagnosis_name").alias("diagnosis_name")
    )
    rank = F.row_number().over(
        Window.partitionBy("age_group", "gender").orderBy(
            F.desc("patients"), "cie10_code"
        )
    )
    return (
        lookup_join(patient_counts, diagnosis_names, "cie10_code", "inner")
        .select(
            "age_group",
            "gender",
            rank.alias("rank_no"),
            "cie10_code",
            "diagnosis_name",
            "patients",
        )
        .filter(F.col("rank_no") <= top_n)
    )


def comorbidity_pairs(
    claims: DataFrame, inferred: DataFrame, members: DataFrame, min_patients: int = 5
) -> DataFrame:
    """Return code block pairs that co-occur in at least `min_patients` members. A `lift` of 1 means independence."""
    code = F.col("cie10_code")
    block_id = (F.ascii(code) - ord("A")) * 100 + F.substring(code, 2, 2).try_cast(
        "int"
    )
    sources = [
        _normalise_and_filter_codes(df).withColumn("block", block_id)
        for df in _diagnoses_by_source(claims, inferred)
    ]
    # Add a sentinel item to every basket to get the total patient count in the same pass.
    sentinel_item = _NUM_CODE_BLOCKS
    baskets = (
        _count_member_diagnoses(sources, ["block"], members)
        .filter(F.isnotnull("member_id"))
        .groupBy("member_id")
        .agg(F.array_append(F.collect_set("block"), sentinel_item).alias("items"))
    )
    counts = materialize(
        cooccurrence_counts(baskets, _NUM_CODE_BLOCKS + 1).filter(
            F.col("together") >= min_patients
        )
    )

    item_counts = counts.filter("item_a = item_b")
    total_patients = (
        item_counts.filter(F.col("item_a") == sentinel_item)
        .select(F.col("together").cast("double"))
        .scalar()
    )
    pairs = counts.filter(
        (F.col("item_a") < F.col("item_b")) & (F.col("item_b") < sentinel_item)
    )
    for side in ("a", "b"):
        block_counts = item_counts.select(
            f"item_{side}", F.col("together").alias(f"patients_{side}")
        )
        pairs = lookup_join(pairs, F.broadcast(block_counts), f"item_{side}")
    return pairs.select(
        _block_name("item_a").alias("block_a"),
        _block_name("item_b").alias("block_b"),
        F.col("together").alias("patients_both"),
        "patients_a",
        "patients_b",
        (
            F.col("together")
            * total_patients
            / (F.col("patients_a").cast("double") * F.col("patients_b"))
        ).alias("lift"),
    )


def source_overlap(
    claims: DataFrame, inferred: DataFrame, members: DataFrame
) -> DataFrame:
    """Count members per normalised code found in claims, notes or both, with the lead time when notes came first."""

    def build_origin_aggs(origin: str) -> list[Column]:
        matches_origin = F.col("origin") == origin
        first_date = F.min(F.when(matches_origin, F.col("first_date")))
        return [
            F.bool_or(matches_origin).alias(origin),
            first_date.alias(f"{origin}_date"),
        ]

    has_claim = F.col("claim")
    has_note = F.col("note")
    lead_days = days_between("note_date", "claim_date")
    sources = [
        _normalise_and_filter_codes(df) for df in _diagnoses_by_source(claims, inferred)
    ]
    return (
        _count_member_diagnoses(sources, ["cie10_code"], members)
        .filter(F.isnotnull("member_id"))
        .groupBy("cie10_code", "member_id")
        .agg(*build_origin_aggs("claim"), *build_origin_aggs("note"))
        .groupBy("cie10_code")
        .agg(
            F.count_if(~has_note).alias("claim_only"),
            F.count_if(~has_claim).alias("note_only"),
            F.count_if(has_claim & has_note).alias("both_sources"),
            F.count_if(lead_days > 0).alias("note_first"),
            F.avg(F.when(lead_days > 0, lead_days)).alias("mean_lead_days"),
        )
    )


def _diagnoses_by_source(claims: DataFrame, inferred: DataFrame) -> list[DataFrame]:
    """Return the claims and notes that have a non-null code, using common column names."""
    claim_diagnoses = claims.select(
        F.lit("claim").alias("origin"),
        F.col("claim_id").alias("record_id"),
        "certificate_number",
        "cie10_code",
        F.col("occurrence_date").alias("diagnosis_date"),
    )
    note_diagnoses = inferred.select(
        F.lit("note").alias("origin"),
        F.col("consulta_id").cast("string").alias("record_id"),
        "member_id",
        F.col("extracted_cie10").alias("cie10_code"),
        F.col("consultation_date").alias("diagnosis_date"),
    )
    return [
        df.filter(F.isnotnull("cie10_code")) for df in (claim_diagnoses, note_diagnoses)
    ]


def _union_and_join_members(
    claim_diagnoses: DataFrame,
    note_diagnoses: DataFrame,
    members: DataFrame,
    *member_cols: str,
) -> DataFrame:
    """Add `member_cols` to both sources and union them, attributing each claim to every holder of its certificate."""
    claim_diagnoses = lookup_join(
        claim_diagnoses,
        members.select("certificate_number", "member_id", *member_cols),
        "certificate_number",
    )
    if member_cols:
        note_diagnoses = lookup_join(
            note_diagnoses, members.select("member_id", *member_cols), "member_id"
        )
    return union_all([claim_diagnoses, note_diagnoses])


def _count_member_diagnoses(
    sources: list[DataFrame],
    group_keys: list[str],
    members: DataFrame,
    *member_cols: str,
) -> DataFrame:
    """Like `_union_and_join_members`, but each row represents `occurrences` diagnoses, the earliest on `first_date`.

    Claims are pre-aggregated per certificate to limit join fan-out when a certificate has multiple holders.
    """
    claim_diagnoses, note_diagnoses = sources
    claim_counts = claim_diagnoses.groupBy(
        "origin", "certificate_number", *group_keys
    ).agg(
        F.count("*").alias("occurrences"), F.min("diagnosis_date").alias("first_date")
    )
    note_counts = note_diagnoses.withColumns(
        {"occurrences": F.lit(1), "first_date": F.col("diagnosis_date")}
    )
    return _union_and_join_members(claim_counts, note_counts, members, *member_cols)


def _normalise_and_filter_codes(rows: DataFrame) -> DataFrame:
    """Normalise the codes and keep the well-formed ones."""
    code = F.col("cie10_code")
    return with_pushdown_barrier(rows, "cie10_code", normalize_code(code)).filter(
        is_well_formed(code)
    )


def _block_name(col_name: str) -> Column:
    block_id = F.col(col_name)
    return F.concat(
        F.char(F.floor(block_id / 100) + ord("A")),
        F.lpad((block_id % 100).cast("string"), 2, "0"),
    )
