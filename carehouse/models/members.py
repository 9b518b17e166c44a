"""Member history (SCD Type 2) and identity resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carehouse.functions.text import null_if_empty
from carehouse.operators.components import connected_components
from carehouse.operators.dedup import keep_last
from carehouse.operators.frames import union_all
from carehouse.operators.joins import lookup_join
from carehouse.operators.ordered import (
    previous_row,
    running_total,
    with_running_aggregates,
)

DELETE = "D"

# Map tracked attributes to their source columns. A change to any of them creates a new version.
_TRACKED_COLUMNS = {
    "full_name": "nombre",
    "email": "email",
    "city": "ciudad",
    "birth_date": "fecha_nacimiento",
    "certificate_number": "numero_certificado",
    "gender": "sexo",
}


def member_history(certificates: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 member dimension from a certificates snapshot and the subsequent change feed.

    A version ends when a tracked attribute changes or the member is deleted. Snapshot versions have a null
    `valid_from`. If a member has several changes with the same timestamp, the highest `change_id` is used.
    """
    deduplicated_changes = keep_last(changes, ["id", "changed_at"], ["change_id"])
    tracked_values = F.struct(
        *[F.col(source).alias(target) for target, source in _TRACKED_COLUMNS.items()]
    )
    states = union_all([certificates, deduplicated_changes]).select(
        F.col("id").alias("member_id"),
        "changed_at",
        F.when(~F.col("change_type").eqNullSafe(DELETE), tracked_values).alias("state"),
    )

    order_by = [F.asc_nulls_first("changed_at")]
    state = F.col("state")
    previous_state = F.col("before.state")
    transitions = (
        with_running_aggregates(
            states, ["member_id"], order_by, before=previous_row("state")
        )
        .filter(~state.eqNullSafe(previous_state))
        .select(
            "member_id",
            "changed_at",
            "state",
            previous_state.isNotNull().alias("closes"),
        )
    )
    new_version_flag = state.isNotNull().cast("int")
    versioned = with_running_aggregates(
        transitions, ["member_id"], order_by, version_no=running_total(new_version_flag)
    )

    versions = versioned.filter(state.isNotNull()).select(
        "member_id", "version_no", "state.*", F.col("changed_at").alias("valid_from")
    )
    end_times = versioned.filter("closes").select(
        "member_id",
        (F.col("version_no") - new_version_flag).alias("version_no"),
        F.col("changed_at").alias("valid_to"),
    )
    return versions.join(end_times, ["member_id", "version_no"], "left").withColumn(
        "is_current", F.isnull("valid_to")
    )


def identity_clusters(members: DataFrame) -> DataFrame:
    """Cluster registrations that are transitively linked by a shared certificate number or email address.

    The lowest member ID in each cluster becomes its `person_id`.
    """
    match_keys = members.select(
        "member_id",
        "certificate_number",
        null_if_empty(F.lower(F.trim("email"))).alias("email"),
    )

    def build_edges(key_col: str) -> DataFrame:
        """Link each member to the lowest member ID sharing its key, producing one edge per row instead of all pairs."""
        key_groups = match_keys.groupBy(key_col).agg(
            F.min("member_id").alias("neighbor"), F.count("*").alias("holders")
        )
        matched = lookup_join(
            match_keys, key_groups.filter("holders > 1"), key_col, "inner"
        )
        return matched.select(F.col("member_id").alias("node"), "neighbor")

    components = connected_components(
        build_edges("certificate_number").union(build_edges("email"))
    )
    clusters = components.groupBy("component").agg(
        F.min("node").alias("person_id"), F.count("*").alias("registrations")
    )
    resolved = lookup_join(components, clusters, "component").withColumnRenamed(
        "node", "member_id"
    )
    person_id = F.coalesce("person_id", "member_id")
    return lookup_join(members.select("member_id"), resolved, "member_id").select(
        "member_id",
        person_id.alias("person_id"),
        F.coalesce("registrations", F.lit(1)).alias("registrations"),
        (person_id == F.col("member_id")).alias("is_primary"),
    )
