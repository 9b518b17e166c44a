"""Assemble the DuckDB reference SQL that defines each query's expected result.

Each statement is a single SELECT over views named after the input tables, stored in a `sql` directory next
to the code it describes. A `-- uses:` line lists the other statements it reads as tables. In that list,
`name=other` substitutes the statement `other` wherever `name` is referenced.
"""

import re
from functools import cache
from pathlib import Path

import carehouse

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statement(name: str, *extra_roots: Path) -> str:
    """Return the named SQL statement with its transitive dependencies included as CTEs."""
    sql_by_name = _read_sql_files(Path(carehouse.__file__).parent, *extra_roots)
    dependencies: dict[str, str] = {}

    def add_dependencies(sql: str) -> None:
        for item in " ".join(_USES_PATTERN.findall(sql)).replace(",", " ").split():
            table, _, replacement = item.partition("=")
            if table not in dependencies:
                add_dependencies(sql_by_name[replacement or table])
                dependencies[table] = sql_by_name[replacement or table]

    add_dependencies(sql_by_name[name])
    ctes = [
        f"{table} AS MATERIALIZED (\n{sql})"
        for table, sql in {**dependencies, "answer": sql_by_name[name]}.items()
    ]
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM answer"


@cache
def _read_sql_files(*roots: Path) -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for root in roots
        for path in root.rglob("*.sql")
    }
