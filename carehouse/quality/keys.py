"""Diagnostics for failed key checks: duplicate keys, orphaned foreign keys and join fan-out."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carehouse.functions.text import digest
from carehouse.models.interactions import CLAIM
from carehouse.operators.frames import union_all
from carehouse.operators.joins import lookup_join
from carehouse.quality.checks import key_usage

# The unique key columns of each source.
SOURCE_KEYS = {
    "certificates": ["id", "numero_certificado"],
    "terms": ["id"],
    "consultas": ["id"],
    "claims": ["siniestro"],
    "pathologies": ["id", "code"],
}
# Maps each foreign key column to the column it references.
SOURCE_LINKS = {
    "terms.certificate_number": "certificates.id",
    "consultas.certificate_number": "certificates.id",
    "claims.numcertificado": "certificates.numero_certificado",
    "claims.cie10": "pathologies.code",
}


def key_violations(
    tables: Mapping[str, DataFrame], keys: Mapping[str, list[str]] = SOURCE_KEYS
) -> DataFrame:
    """Return the null and duplicate values of each key. `variants` is 1 when the rows are exact duplicates.

    Rows are compared by their SHA-256 hash to avoid shuffling long clinical notes.
    """

    def unpivot_keys(table: str) -> DataFrame:
        key_columns = [F.col(column).cast("string") for column in keys[table]]
        hashed_df = tables[table].select(
            F.lit(table).alias("table_name"), digest("*").alias("digest"), *key_columns
        )
        return hashed_df.unpivot(
            ["table_name", "digest"], keys[table], "column_name", "key_value"
        )

    is_null = F.isnull("key_value")
    return (
        union_all(map(unpivot_keys, keys))
        .groupBy("table_name", "column_name", "key_value")
        .agg(
            F.when(is_null, "not_null").otherwise("unique").alias("check_name"),
            F.count("*").alias("row_count"),
            F.count_distinct("digest").alias("variants"),
        )
        .filter(is_null | (F.col("row_count") > 1))
    )


def key_coverage(
    tables: Mapping[str, DataFrame], foreign_keys: Mapping[str, str] = SOURCE_LINKS
) -> DataFrame:
    """For each foreign key, count null, matched, orphan and ambiguous child rows, and unreferenced parent keys."""

    def count_child_rows(condition: str, alias: str) -> Column:
        return F.expr(
            f"coalesce(sum(children) FILTER (WHERE {condition}), 0) AS {alias}"
        )

    def compute_coverage(foreign_key: str) -> DataFrame:
        (child_table, column), (parent_table, parent_column) = foreign_key.split(
            "."
        ), foreign_keys[foreign_key].split(".")
        return key_usage(
            tables[child_table], column, tables[parent_table], parent_column
        ).agg(
            F.lit(foreign_key).alias("link"),
            count_child_rows("true", "child_rows"),
            count_child_rows("key IS NULL", "null_rows"),
            count_child_rows("parents > 0", "matched_rows"),
            count_child_rows("parents = 0 AND key IS NOT NULL", "orphan_rows"),
            count_child_rows("parents > 1", "ambiguous_rows"),
            F.expr("count_if(parents = 0 AND key IS NOT NULL) AS orphan_keys"),
            F.expr("count_if(children = 0) AS unused_parent_keys"),
        )

    return union_all(map(compute_coverage, foreign_keys))


def orphan_interactions(events: DataFrame, members: DataFrame) -> DataFrame:
    """Return interactions whose non-null join key (certificate number for claims, else member id) matches no member."""

    def find_orphans(df: DataFrame, key: str) -> DataFrame:
        unmatched_df = lookup_join(
            df.filter(F.isnotnull(key)),
            members.select(key).distinct(),
            key,
            "left_anti",
        )
        return unmatched_df.withColumn("broken_key", F.lit(key))

    is_claim = F.col("interaction_type") == CLAIM
    projected_df = events.select(
        "interaction_type",
        "interaction_id",
        "member_id",
        "certificate_number",
        "interaction_date",
    )
    return find_orphans(projected_df.filter(~is_claim), "member_id").union(
        find_orphans(projected_df.filter(is_claim), "certificate_number")
    )


def fact_reconciliation(fact: DataFrame, sources: Mapping[str, DataFrame]) -> DataFrame:
    """For each interaction type, check that the fact table has exactly one row per source row."""
    has_id = F.isnotnull("interaction_id")
    row_count = F.col("count")
    fact_counts = (
        fact.groupBy("interaction_type", "interaction_id")
        .count()
        .groupBy("interaction_type")
        .agg(
            F.sum(row_count).alias("fact_rows"),
            F.count_if(has_id & (row_count > 1)).alias("repeated_ids"),
            F.sum(F.when(~has_id, row_count)).alias("null_ids"),
        )
    )
    source_counts = union_all(
        source_df.agg(
            F.lit(interaction_type).alias("interaction_type"),
            F.count("*").alias("source_rows"),
        )
        for interaction_type, source_df in sources.items()
    )
    return (
        source_counts.join(fact_counts, "interaction_type", "left")
        .fillna(0)
        .withColumn("extra_rows", F.col("fact_rows") - F.col("source_rows"))
        .select(
            "interaction_type",
            "source_rows",
            "fact_rows",
            "extra_rows",
            "repeated_ids",
            "null_ids",
        )
        .withColumn(
            "passed", F.expr("extra_rows = 0 AND repeated_ids = 0 AND null_ids = 0")
        )
    )
