"""Declarative data quality checks. Each check targets a table, can list its violations, and passes if there are none."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from carehouse.operators.frames import union_all
from carehouse.operators.joins import lookup_join

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class RowRule:
    """Check that every row satisfies a SQL condition. Rows where it evaluates to null are skipped."""

    table: str
    column: str | None
    name: str
    condition: str

    def violations(self, tables: Tables) -> DataFrame:
        return tables[self.table].filter(f"NOT ({self.condition})")

    def counts(self) -> tuple[str, str]:
        return f"count({self.condition})", f"count_if(NOT ({self.condition}))"


@dataclass(frozen=True)
class NotEmpty:
    """Check that the table has at least one row."""

    table: str
    column = None
    name = "not_empty"

    def violations(self, tables: Tables) -> DataFrame:
        return tables[self.table].groupBy().count().filter("count = 0")

    def counts(self) -> tuple[str, str]:
        return "count(*)", "bigint(count(*) = 0)"


@dataclass(frozen=True)
class Unique:
    """Check that non-null values are unique. Each duplicated value counts as one failure."""

    table: str
    column: str
    name = "unique"

    def violations(self, tables: Tables) -> DataFrame:
        return self.evidence(tables).filter(f"{self.column} IS NOT NULL AND count > 1")

    def evidence(self, tables: Tables) -> DataFrame:
        return tables[self.table].groupBy(self.column).count()

    def counts(self) -> tuple[str, str]:
        return f"count({self.column})", f"count({self.column}) FILTER (WHERE count > 1)"

    def null_counts(self) -> tuple[str, str]:
        """Return SQL count expressions for the column's `not_null` check that reuse this check's aggregation."""
        return (
            "coalesce(sum(count), 0)",
            f"coalesce(sum(count) FILTER (WHERE {self.column} IS NULL), 0)",
        )


@dataclass(frozen=True)
class Relationship:
    """Check referential integrity for non-null foreign keys. Each orphan row counts as one failure."""

    table: str
    column: str
    parent_table: str
    parent_column: str
    name = "relationships"

    def violations(self, tables: Tables) -> DataFrame:
        parent_keys = tables[self.parent_table].select(
            F.col(self.parent_column).alias(self.column)
        )
        return lookup_join(
            tables[self.table].filter(F.isnotnull(self.column)),
            parent_keys,
            self.column,
            "left_anti",
        )

    def evidence(self, tables: Tables) -> DataFrame:
        key_counts = key_usage(
            tables[self.table],
            self.column,
            tables[self.parent_table],
            self.parent_column,
        )
        return key_counts.filter("key IS NOT NULL")

    def counts(self) -> tuple[str, str]:
        return (
            "coalesce(sum(children), 0)",
            "coalesce(sum(children) FILTER (WHERE parents = 0), 0)",
        )


Check = RowRule | NotEmpty | Unique | Relationship


def not_null(table: str, column: str) -> RowRule:
    """Create a check that the column contains no nulls."""
    return RowRule(table, column, "not_null", f"{column} IS NOT NULL")


def accepted_values(table: str, column: str, values: Sequence[str]) -> RowRule:
    """Create a check that every non-null value is one of the given strings."""
    return RowRule(
        table,
        column,
        f"{column}_accepted",
        f"{column} IN ({', '.join(map(_sql_string_literal, values))})",
    )


def in_range(
    table: str, column: str, low: float | None = None, high: float | None = None
) -> RowRule:
    """Create a check that non-null values are within inclusive bounds. At least one bound is required."""
    conditions = [
        f"{column} {op} {bound}"
        for op, bound in ((">=", low), ("<=", high))
        if bound is not None
    ]
    if not conditions:
        raise ValueError("a range needs at least one bound")
    return RowRule(table, column, f"{column}_in_range", " AND ".join(conditions))


def key_usage(
    child_df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Count the `children` and `parents` for each `key` of a foreign key relationship. A null key has no parents."""
    child_keys = child_df.selectExpr(f"{column} AS key", "true AS is_child")
    parent_keys = parent_df.selectExpr(
        f"{parent_column} AS key", "false AS is_child"
    ).filter("key IS NOT NULL")
    count_exprs = F.expr("count_if(is_child) AS children"), F.expr(
        "count_if(NOT is_child) AS parents"
    )
    return child_keys.union(parent_keys).groupBy("key").agg(*count_exprs)


def get_required_tables(checks: Sequence[Check]) -> list[str]:
    """Return the names of all tables that the checks read."""
    parent_tables = [
        check.parent_table for check in checks if isinstance(check, Relationship)
    ]
    return list(dict.fromkeys([check.table for check in checks] + parent_tables))


def run_checks(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its target, `checked` and `failures` counts, and `passed` flag.

    All row-level checks on a table share one scan, and a key's `not_null` and `unique` share one aggregation.
    A failed check is reported as a row and does not stop the other checks.
    """
    if not checks:
        raise ValueError("no check was selected")
    pending = {check: check.counts() for check in checks}
    metric_dfs = []
    for check in [
        check for check in pending if isinstance(check, Unique | Relationship)
    ]:
        count_exprs = {check: pending.pop(check)}
        if isinstance(check, Unique) and pending.pop(
            not_null_check := not_null(check.table, check.column), None
        ):
            count_exprs[not_null_check] = check.null_counts()
        metric_dfs.append(_compute_check_metrics(check.evidence(tables), count_exprs))
    checks_by_table: dict[str, dict] = defaultdict(dict)
    for check, count_exprs in pending.items():
        checks_by_table[check.table][check] = count_exprs
    metric_dfs += [
        _compute_check_metrics(tables[table], table_checks)
        for table, table_checks in checks_by_table.items()
    ]
    return (
        union_all(metric_dfs)
        .select(F.inline("outcomes"))
        .withColumn("passed", F.col("failures") == 0)
    )


def describe(outcome: Row) -> str:
    """Format a failed result row from `run_checks` as a readable message."""
    target = ".".join(filter(None, [outcome.table_name, outcome.column_name]))
    return f"{target} fails {outcome.check_name} {outcome.failures} times"


def _compute_check_metrics(
    rows: DataFrame, checks: Mapping[Check, tuple[str, str]]
) -> DataFrame:
    def build_outcome_expr(check: Check) -> str:
        checked_expr, failures_expr = checks[check]
        return (
            f"struct({_sql_string_literal(check.table)} AS table_name, {_sql_string_literal(check.column)} AS column_name, "
            f"{_sql_string_literal(check.name)} AS check_name, {checked_expr} AS checked, {failures_expr} AS failures)"
        )

    return rows.selectExpr(
        f"array({', '.join(map(build_outcome_expr, checks))}) AS outcomes"
    )


def _sql_string_literal(text: str | None) -> str:
    return (
        "string(NULL)"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )
