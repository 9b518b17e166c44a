"""Data quality checks for the warehouse tables."""

from collections.abc import Sequence
from fnmatch import fnmatchcase

from carehouse.quality.checks import (
    Check,
    NotEmpty,
    Relationship,
    RowRule,
    Unique,
    accepted_values,
    in_range,
    not_null,
)
from carehouse.sources.warehouse import layer_of

# Columns that must be non-null and unique.
_KEY_COLUMNS = {
    "bronze_certificates": ["id"],
    "bronze_terms": ["id"],
    "bronze_consultas": ["id"],
    "bronze_claims": ["siniestro"],
    "bronze_pathologies": ["id"],
    "silver_members": ["member_id"],
    "silver_terms": ["term_id"],
    "silver_consultas": ["consulta_id"],
    "silver_claims": ["claim_id"],
    "silver_diagnosticos": ["diagnosis_id"],
    "dim_members": ["member_id"],
    "dim_diagnosticos": ["diagnosis_key", "cie10_code"],
    "fact_interacciones_clinicas": ["interaction_key"],
}
# Additional columns that must be non-null.
_REQUIRED_COLUMNS = {
    "silver_members": ["certificate_number"],
    "silver_diagnosticos": ["cie10_code"],
    "dim_diagnosticos": [
        "diagnosis_name",
        "cie10_category",
        "total_patients",
        "total_occurrences",
        "_created_at",
    ],
}

# The 36 checks that run at the end of every refresh.
WAREHOUSE_CHECKS: tuple[Check, ...] = (
    *[
        make_check(table, column)
        for table, columns in _KEY_COLUMNS.items()
        for column in columns
        for make_check in (not_null, Unique)
    ],
    *[
        not_null(table, column)
        for table, columns in _REQUIRED_COLUMNS.items()
        for column in columns
    ],
    Relationship(
        "fact_interacciones_clinicas", "member_id", "dim_members", "member_id"
    ),
)

# Optional checks for a quality gate: non-empty sources and referential integrity between silver tables.
COMPLETENESS_CHECKS: tuple[Check, ...] = (
    *[NotEmpty(table) for table in _KEY_COLUMNS if layer_of(table) == "bronze"],
    Relationship("silver_terms", "member_id", "silver_members", "member_id"),
    Relationship("silver_consultas", "member_id", "silver_members", "member_id"),
    Relationship(
        "silver_claims", "certificate_number", "silver_members", "certificate_number"
    ),
    Relationship("silver_claims", "cie10_code", "silver_diagnosticos", "cie10_code"),
)

# Business rules for the silver layer. Violations are reported but never fail a job.
BUSINESS_RULES: tuple[Check, ...] = (
    *[NotEmpty(table) for table in _KEY_COLUMNS if layer_of(table) == "silver"],
    accepted_values("silver_members", "gender", ["M", "F"]),
    in_range("silver_members", "age", low=65),
    RowRule("silver_terms", None, "start_before_end", "start_date < end_date"),
    accepted_values("silver_claims", "cause", ["ENFERMEDAD", "ACCIDENTE"]),
    RowRule(
        "silver_claims",
        None,
        "paid_after_occurrence",
        "payment_date >= occurrence_date",
    ),
)


def select_checks(checks: Sequence[Check], selector: str | None) -> list[Check]:
    """Filter checks by layer ('silver') or table glob pattern ('fact_*'). Return all if `selector` is None."""
    return [
        c
        for c in checks
        if selector in (None, layer_of(c.table)) or fnmatchcase(c.table, selector)
    ]
