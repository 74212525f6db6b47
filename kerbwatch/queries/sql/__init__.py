"""Reference implementations of the queries in plain DuckDB SQL, not optimised for scale.

Each file defines one relation and may read the input tables and the other files' relations.
"""

import re
from importlib.resources import files


def _collect_definitions(name: str, definitions: dict[str, str]) -> dict[str, str]:
    """Add the SQL of a relation and its dependencies to ``definitions`` in topological order."""
    sql_file = files(__name__) / f"{name}.sql"
    if name not in definitions and sql_file.is_file():
        sql = sql_file.read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            _collect_definitions(dependency, definitions)
        definitions[name] = sql
    return definitions


def build_statement(name: str) -> str:
    """Build a self-contained statement that computes the named relation from the input tables."""
    ctes = [
        f"{relation} AS MATERIALIZED (\n{sql})"
        for relation, sql in _collect_definitions(name, {}).items()
    ]
    if not ctes:
        raise KeyError(f"No SQL is stored for {name}")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
