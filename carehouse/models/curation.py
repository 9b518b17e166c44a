"""Validation and deduplication for the curated silver layer.

Each row's `outcome` is the first that applies:

    incomplete   a required field is null
    orphan       a term, consultation or claim does not reference a surviving member
    duplicate    removed when the remaining rows are deduplicated by business key, then by ID
    kept

Terms and consultations of a duplicate member are first remapped to the surviving member for that certificate.
Validation uses only key columns, so clean rows are not shuffled or materialized.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carehouse.models import silver
from carehouse.models.consultations import VISIT_KEY
from carehouse.operators.dedup import keep_first, nulls_last
from carehouse.operators.frames import with_pushdown_barrier
from carehouse.operators.joins import (
    choose_join_hint,
    lookup_join,
    build_duplicate_bloom_filter,
    sparse_lookup_join,
    with_bloom_filter_flag,
)
from carehouse.session import run_concurrently
from carehouse.sources.schemas import CLAIMS
from carehouse.sources.scratch import materialize

KEPT = "kept"


@dataclass(frozen=True)
class CuratedSplit:
    """The kept and rejected rows of a silver table. Claims also include the raw spreadsheet row as `source_row`."""

    kept: DataFrame
    # Includes the rejection reason in `outcome`.
    rejected: DataFrame


def split_bronze_tables(
    bronze: Mapping[str, DataFrame], as_of: date
) -> dict[str, CuratedSplit]:
    """Split the five bronze tables into kept and rejected rows, keyed by target silver table name."""
    all_members = silver.silver_members(bronze["bronze_certificates"], as_of)
    member_split = _validate_and_deduplicate(
        all_members, ["member_id", "certificate_number"], ["certificate_number"]
    )
    member_keys = materialize(
        member_split.kept.select("member_id", "certificate_number")
    )
    join_hint = choose_join_hint(all_members.count())
    id_mapping = materialize(
        _map_to_surviving_members(all_members, member_keys.hint(join_hint))
    )

    def resolve_member_ids(rows: DataFrame) -> DataFrame:
        referenced_ids = lookup_join(
            rows.select("member_id").distinct(), id_mapping.hint(join_hint), "member_id"
        )
        invalid_ids = referenced_ids.filter("NOT (successor <=> member_id)").withColumn(
            "_is_orphan", F.isnull("successor")
        )
        joined = sparse_lookup_join(rows, materialize(invalid_ids), ["member_id"])
        return joined.withColumn(
            "member_id", F.coalesce("successor", "member_id")
        ).drop("successor")

    def flag_orphan_certificates(rows: DataFrame) -> DataFrame:
        join_keys = ["certificate_number"]
        unmatched = lookup_join(
            rows.select(*join_keys).distinct(),
            member_keys.hint(join_hint),
            join_keys,
            "left_anti",
        )
        return sparse_lookup_join(
            rows,
            materialize(unmatched.withColumn("_is_orphan", F.lit(True))),
            join_keys,
        )

    terms = resolve_member_ids(silver.silver_terms(bronze["bronze_terms"]))
    consultas = resolve_member_ids(silver.silver_consultas(bronze["bronze_consultas"]))
    claims = silver.silver_claims(
        bronze["bronze_claims"], F.struct(*CLAIMS.columns).alias("source_row")
    )
    claims = flag_orphan_certificates(claims)
    catalog = silver.silver_diagnosticos(bronze["bronze_pathologies"])

    visit_order = [F.isnull("closure_json"), "consulta_id", "closure_json"]
    claim_order = nulls_last(
        -F.unix_date("payment_date"),
        *[F.col(f"source_row.{name}") for name in CLAIMS.columns],
    )
    tasks = {
        "silver_terms": partial(
            _validate_and_deduplicate,
            terms,
            ["member_id", "start_date"],
            ["member_id", "start_date"],
        ),
        "silver_consultas": partial(
            _validate_and_deduplicate,
            consultas,
            ["member_id", "consultation_date"],
            VISIT_KEY,
            visit_order,
        ),
        "silver_claims": partial(
            _validate_and_deduplicate,
            claims,
            ["claim_id", "certificate_number", "occurrence_date"],
            ["claim_id"],
            claim_order,
        ),
        "silver_diagnosticos": partial(
            _validate_and_deduplicate,
            catalog,
            ["cie10_code", "diagnosis_name"],
            ["cie10_code"],
        ),
    }
    return {"silver_members": member_split} | run_concurrently(
        all_members.sparkSession, tasks
    )


def _validate_and_deduplicate(
    rows: DataFrame,
    required: Sequence[str],
    business_key: Sequence[str],
    preference: Sequence[Column | str] = (),
) -> CuratedSplit:
    """Reject incomplete and orphan rows, then deduplicate by business key and by ID (the first column).

    Business key duplicates are ranked by `preference`, which defaults to all columns in ascending order.
    ID duplicates always use that default order.
    """
    is_orphan = F.col("_is_orphan") if "_is_orphan" in rows.columns else F.lit(False)
    is_incomplete = F.array_contains(F.array(*map(F.isnull, required)), True)
    outcome = F.when(is_incomplete, "incomplete").when(is_orphan, "orphan")
    columns = rows.drop("_is_orphan").columns
    dedup_keys = (
        [business_key]
        if list(business_key) == columns[:1]
        else [business_key, columns[:1]]
    )
    hashes = [F.xxhash64(F.lit(index), *key) for index, key in enumerate(dedup_keys)]
    flagged = with_bloom_filter_flag(
        rows,
        materialize(build_duplicate_bloom_filter(rows, *hashes)),
        "_may_repeat",
        *hashes,
    )
    classified = with_pushdown_barrier(flagged, "outcome", outcome)

    is_suspect = F.isnotnull("outcome") | F.col("_may_repeat")
    row_id = F.monotonically_increasing_id().alias("_row")
    suspect_rows = materialize(
        classified.filter(is_suspect).select(*columns, "outcome", row_id)
    )
    deduplicated = keep_first(
        suspect_rows.filter(F.isnull("outcome")),
        business_key,
        preference or nulls_last(*columns),
    )
    if len(dedup_keys) > 1:
        deduplicated = keep_first(deduplicated, columns[:1], nulls_last(*columns))
    deduplicated = materialize(deduplicated)
    rejected = suspect_rows.join(
        deduplicated.hint(choose_join_hint(deduplicated.count())), "_row", "left_anti"
    )
    valid_rows = (
        classified.filter(~is_suspect)
        .select(*columns)
        .union(deduplicated.select(*columns))
    )
    return CuratedSplit(
        valid_rows,
        rejected.fillna({"outcome": "duplicate"}).select(*columns, "outcome"),
    )


def _map_to_surviving_members(
    all_members: DataFrame, surviving_members: DataFrame
) -> DataFrame:
    """Map each `member_id` to itself if it survived curation, otherwise to its certificate's surviving member."""
    holders = surviving_members.select(
        "certificate_number", F.col("member_id").alias("successor")
    )
    candidates = lookup_join(
        all_members.select("member_id", "certificate_number"),
        holders,
        "certificate_number",
        "inner",
    )
    return keep_first(
        candidates.drop("certificate_number"),
        ["member_id"],
        [F.col("successor") != F.col("member_id")],
    )
