"""Gold layer: the interaction fact table, combining consultations, claims and membership starts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carehouse.functions.dates import day_of_week
from carehouse.operators.frames import union_all
from carehouse.operators.joins import choose_join_hint, lookup_join
from carehouse.operators.numbering import with_gapless_key

# The three values of `interaction_type`.
CONSULTATION = "CONSULTA"
CLAIM = "SINIESTRO"
MEMBERSHIP_START = "INICIO_MEMBRESIA"

# Surrogate keys are ordered by date and ID. The other columns break ties to keep keys stable across rebuilds.
_KEY_ORDER = ("interaction_date", "interaction_id", "interaction_type")
_TIEBREAK_COLUMNS = (
    "member_id",
    "certificate_number",
    "specialty",
    "doctor_id",
    "cie10_code",
    "closure_json",
)


def union_source_events(
    consultas: DataFrame, claims: DataFrame, terms: DataFrame
) -> DataFrame:
    """Union three silver tables or streams into a common event schema, without joining to members."""

    def to_events(
        rows: DataFrame,
        interaction_type: str,
        id_col: str,
        date_col: str,
        *extra_cols: str
    ) -> DataFrame:
        return rows.select(
            F.lit(interaction_type).alias("interaction_type"),
            F.col(id_col).cast("string").alias("interaction_id"),
            F.col(date_col).alias("interaction_date"),
            "_ingested_at",
            *extra_cols,
        )

    visit_cols = ("member_id", "specialty", "doctor_id", "closure_json")
    return union_all(
        [
            to_events(
                consultas, CONSULTATION, "consulta_id", "consultation_date", *visit_cols
            ),
            to_events(
                claims,
                CLAIM,
                "claim_id",
                "occurrence_date",
                "certificate_number",
                "cie10_code",
                "claim_id",
            ),
            to_events(terms, MEMBERSHIP_START, "term_id", "start_date", "member_id"),
        ]
    )


def attribute_events_to_members(events: DataFrame, members: DataFrame) -> DataFrame:
    """Attribute each claim to every holder of its certificate. Unmatched claims get a null `member_id`.

    Returns fact rows before the certificate number lookup and surrogate key assignment, neither of which
    the journey reports need.
    """
    is_claim = F.col("interaction_type") == CLAIM
    holders = members.select("certificate_number", "member_id")
    claims = lookup_join(
        events.filter(is_claim).drop("member_id"), holders, "certificate_number"
    )
    return events.filter(~is_claim).unionByName(claims)


def interactions(events: DataFrame, members: DataFrame) -> DataFrame:
    """Build fact rows without surrogate keys, populating member ID and certificate number where known.

    Each task holds only its partition of the members. Events and their notes stream through the join unsorted.
    """
    members = members.hint(choose_join_hint(members.count(), "shuffle_hash"))
    is_claim = F.col("interaction_type") == CLAIM
    certificate_lookup = members.select("member_id", "certificate_number")
    non_claim_events = lookup_join(
        events.filter(~is_claim).drop("certificate_number"),
        certificate_lookup,
        "member_id",
    )
    return non_claim_events.unionByName(
        attribute_events_to_members(events.filter(is_claim), members)
    )


def fact_interacciones_clinicas(
    events: DataFrame, members: DataFrame, first_key: int = 1
) -> DataFrame:
    """Build the interaction fact table with date parts and gapless surrogate keys in date order.

    The output is clustered by date, so date filters on the stored table can skip most files.
    """
    return with_surrogate_keys(
        interactions(events, members), first_key, sample_from=events
    )


def with_surrogate_keys(
    rows: DataFrame, first_key: int, sample_from: DataFrame | None = None
) -> DataFrame:
    """Add date parts and surrogate keys starting at `first_key` to the output of `interactions`."""
    return with_gapless_key(
        rows, _KEY_ORDER, _TIEBREAK_COLUMNS, "interaction_key", first_key, sample_from
    ).select(
        "interaction_key",
        "interaction_type",
        "interaction_id",
        "member_id",
        "certificate_number",
        "interaction_date",
        "specialty",
        "doctor_id",
        "cie10_code",
        "claim_id",
        "closure_json",
        "_ingested_at",
        F.year("interaction_date").cast("bigint").alias("year"),
        F.month("interaction_date").cast("bigint").alias("month"),
        day_of_week("interaction_date").alias("day_of_week"),
    )
