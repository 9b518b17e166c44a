"""Propagate inserts, updates and deletes through silver to gold, changing only the affected rows."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carehouse.functions.text import digest
from carehouse.models.dimensions import dim_members
from carehouse.models.interactions import (
    CLAIM,
    CONSULTATION,
    MEMBERSHIP_START,
    interactions,
    union_source_events,
    with_surrogate_keys,
)
from carehouse.operators.frames import union_all
from carehouse.operators.joins import (
    choose_join_hint,
    build_bloom_filter,
    lookup_join,
    sparse_lookup_join,
    with_match_flag,
    with_bloom_filter_flag,
)
from carehouse.plans.layers import (
    INTERACTION_FACT,
    BRONZE_TO_SILVER,
    gold_builders,
    silver_model,
)
from carehouse.session import run_concurrently
from carehouse.sources.scratch import materialize
from carehouse.sources.warehouse import Warehouse

_INTERACTION_TYPES = {
    "consultas": CONSULTATION,
    "claims": CLAIM,
    "terms": MEMBERSHIP_START,
}


@dataclass(frozen=True)
class Correction:
    """Bronze `records` that replace all rows matching `ids`. An id with no replacement record is deleted."""

    ids: DataFrame
    records: DataFrame


def correct_silver(
    warehouse: Warehouse, feed: str, correction: Correction, run_time: datetime, **notes
) -> None:
    """Apply a correction to the silver table of one source."""
    table = BRONZE_TO_SILVER[f"bronze_{feed}"]
    corrected_df = silver_model(table, run_time)(correction.records)
    warehouse.replace_keys(
        table, correction.ids.toDF(corrected_df.columns[0]), corrected_df, **notes
    )


def restate(
    warehouse: Warehouse,
    corrections: Mapping[str, Correction],
    run_time: datetime,
    is_done: Callable[[str], bool] = lambda table: False,
    **notes,
) -> None:
    """Apply corrections, keyed by source name, so that silver and gold match a full rebuild.

    Unchanged interactions keep their surrogate key, and the others get previously unused keys. The diagnosis
    dimension is recomputed from silver: it uses distinct patient counts, and any batch affects the most common codes.
    Each table is published with `notes` as metadata; a retry skips tables for which `is_done` returns True.
    """
    silver_jobs = {
        feed: partial(correct_silver, warehouse, feed, correction, run_time, **notes)
        for feed, correction in corrections.items()
        if not is_done(BRONZE_TO_SILVER[f"bronze_{feed}"])
    }
    run_concurrently(warehouse.spark, silver_jobs)

    def restate_fact_and_members() -> None:
        # Restate the fact table first: it needs the old member dimension to detect certificate changes.
        if not is_done(INTERACTION_FACT):
            _restate_fact(warehouse, corrections, notes)
        if "certificates" in corrections and not is_done("dim_members"):
            member_correction = corrections["certificates"]
            corrected_df = dim_members(
                silver_model("silver_members", run_time)(member_correction.records)
            )
            warehouse.replace_keys(
                "dim_members",
                member_correction.ids.toDF("member_id"),
                corrected_df,
                **notes,
            )

    def rebuild_diagnosis_dimension() -> None:
        if {"certificates", "claims"} & set(corrections) and not is_done(
            "dim_diagnosticos"
        ):
            warehouse.replace(
                "dim_diagnosticos",
                gold_builders(warehouse, run_time)["dim_diagnosticos"](),
                **notes,
            )

    run_concurrently(
        warehouse.spark,
        {
            INTERACTION_FACT: restate_fact_and_members,
            "dim_diagnosticos": rebuild_diagnosis_dimension,
        },
    )


def last_interaction_key(warehouse: Warehouse) -> int:
    """Return the fact table's surrogate key high-water mark since its last rebuild, including deleted rows."""
    max_key = (
        warehouse.read(INTERACTION_FACT).agg(F.max("interaction_key")).first()[0] or 0
    )
    return max(max_key, warehouse.notes(INTERACTION_FACT).get("last_key", 0))


def _restate_fact(
    warehouse: Warehouse, corrections: Mapping[str, Correction], notes: dict
) -> None:
    fact = warehouse.read(INTERACTION_FACT)
    members = warehouse.read("silver_members")
    events = union_source_events(
        *warehouse.read_all(
            ["silver_consultas", "silver_claims", "silver_terms"]
        ).values()
    )
    change_keys = materialize(_find_change_keys(warehouse, corrections))

    restated_df = interactions(
        materialize(_filter_affected_rows(events, change_keys)), members
    )
    row_hash = digest(*restated_df.drop("_ingested_at").columns)
    # Existing rows have an interaction_key; restated rows have null, which distinguishes them after the union.
    combined_df = materialize(
        union_all([_filter_affected_rows(fact, change_keys), restated_df]).withColumn(
            "content", row_hash
        )
    )
    count_deltas = combined_df.groupBy("content").agg(
        (2 * F.count("interaction_key") - F.count("*")).alias("balance")
    )
    changed_df = materialize(
        sparse_lookup_join(
            combined_df,
            materialize(count_deltas.filter("balance != 0")),
            ["content"],
            "left_semi",
        )
    )

    last_key = last_interaction_key(warehouse)
    inserts_df = with_surrogate_keys(
        changed_df.filter(F.isnull("interaction_key")).select(*restated_df.columns),
        last_key + 1,
    )
    warehouse.replace_keys(
        INTERACTION_FACT,
        changed_df.select("interaction_key").dropna(),
        inserts_df,
        last_key=last_key,
        **notes,
    )


def _find_change_keys(
    warehouse: Warehouse, corrections: Mapping[str, Correction]
) -> DataFrame:
    """Return a `cause` key for each corrected interaction and for each member and certificate whose mapping changed."""
    change_key_dfs = [
        corrections[feed]
        .ids.toDF("id")
        .select(_change_key(F.lit(interaction_type), "id"))
        for feed, interaction_type in _INTERACTION_TYPES.items()
        if feed in corrections
    ]
    if "certificates" in corrections:
        corrected_ids = corrections["certificates"].ids.toDF("member_id")
        old_mappings, new_mappings = (
            sparse_lookup_join(
                members.select("member_id", "certificate_number"),
                corrected_ids,
                ["member_id"],
                "left_semi",
            )
            for members in warehouse.read_all(
                ["dim_members", "silver_members"]
            ).values()
        )
        changed_mappings = old_mappings.exceptAll(new_mappings).union(
            new_mappings.exceptAll(old_mappings)
        )
        change_key_dfs.append(
            changed_mappings.select(
                F.explode(
                    F.array(
                        *[
                            _change_key(F.lit(name), name)
                            for name in changed_mappings.columns
                        ]
                    )
                )
            )
        )
    return union_all(df.toDF("cause") for df in change_key_dfs).distinct()


def _filter_affected_rows(rows: DataFrame, change_keys: DataFrame) -> DataFrame:
    """Return the event or fact rows that were corrected or whose member-certificate mapping changed.

    A Bloom filter drops most unaffected rows during the scan, before any shuffle.
    """
    certificate_key, member_key = (
        _change_key(F.lit(name), name) for name in ("certificate_number", "member_id")
    )
    owner_key = F.when(F.col("interaction_type") == CLAIM, certificate_key).otherwise(
        member_key
    )
    keys_by_flag = {
        "_is_corrected": _change_key("interaction_type", "interaction_id"),
        "_is_moved": owner_key,
    }
    bloom_filter = build_bloom_filter(change_keys, F.xxhash64("cause"))
    join_hint = choose_join_hint(change_keys.count())
    flagged_df = with_bloom_filter_flag(
        rows, bloom_filter, "_may_match", *map(F.xxhash64, keys_by_flag.values())
    ).filter("_may_match")
    for flag, join_key in keys_by_flag.items():
        flagged_df = with_match_flag(
            flagged_df.withColumn("cause", join_key),
            change_keys.hint(join_hint),
            "cause",
            flag,
        )
    return flagged_df.filter("_is_corrected OR _is_moved").select(*rows.columns)


def _change_key(kind: Column | str, column: str) -> Column:
    return F.concat(kind, F.lit(" "), F.col(column).cast("string"))
