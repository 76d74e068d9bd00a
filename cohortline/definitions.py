"""Reference SQL for each query, used to validate Spark results against DuckDB.

Each definition is a ``.sql`` file next to its query's code and can declare dependencies::

    -- uses: a, b                 exposes definitions a and b as tables
    -- uses as of 2022-07-01: a   exposes earlier_a: a evaluated on rows loaded before that date
    -- uses as of 2023-01-01: a as b   exposes that snapshot under the alias b instead
"""

import re
from pathlib import Path

from cohortline.sources.schemas import INPUT_TABLES

DEFINITION_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))
}

_USES_PATTERN = re.compile(r"^-- uses(?: as of (\S+))?: (.+)$", re.MULTILINE)


def build_sql_definition(name: str, loaded_before: str | None = None) -> str:
    """Build a self-contained DuckDB query over views named after the input tables."""
    ctes = {
        table: f"SELECT * FROM main.{table} WHERE loaded_at < TIMESTAMP '{loaded_before}'\n"
        for table, schema in INPUT_TABLES.items()
        if loaded_before and "loaded_at" in schema.columns
    }
    _add_definition(name, ctes)
    clauses = ",\n".join(f"{table} AS (\n{sql})" for table, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}\n"


def _add_definition(name: str, ctes: dict[str, str]) -> None:
    """Add a definition to ``ctes`` after recursively adding its dependencies."""
    sql = DEFINITION_FILES[name].read_text(encoding="utf-8")
    for cutoff, dependencies in _USES_PATTERN.findall(sql):
        for dependency in dependencies.split(", "):
            if cutoff:
                dependency, _, alias = dependency.partition(" as ")
                ctes[alias or f"earlier_{dependency}"] = build_sql_definition(
                    dependency, cutoff
                )
            elif dependency not in ctes:
                _add_definition(dependency, ctes)
    ctes[name] = sql
