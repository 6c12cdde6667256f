"""Reference SQL definitions (DuckDB dialect) of the queries over the input tables.

The statements in `sql/` are written for clarity rather than scale, and share no code with the
Spark jobs. They document each result, and the tests validate the jobs against them.

A statement may select from another by its file name, and can begin with two kinds of directive:

* `-- amounts: a, b` lists the decimal money columns, which are cast to double in the output;
* `-- using x as y` substitutes statement x for y throughout this statement's dependencies.
"""

import re
from collections.abc import Mapping
from functools import cache
from importlib.resources import files


def has_sql_definition(name: str) -> bool:
    """Return whether the query has a SQL definition. Estimates and fitted models do not."""
    return name in _load_statements()


def definition(name: str) -> str:
    """Return a self-contained SQL statement for the query."""
    amounts_match = re.search(
        r"^-- amounts: (.*)", _load_statements()[name], re.MULTILINE
    )
    if not amounts_match:
        return _build_query_sql(name, "*")
    casts = ", ".join(
        f"{column}::DOUBLE AS {column}" for column in amounts_match[1].split(", ")
    )
    return _build_query_sql(name, f"* REPLACE ({casts})")


@cache
def _load_statements() -> dict[str, str]:
    entries = (files(__package__) / "sql").iterdir()
    return {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8") for entry in entries
    }


def _build_query_sql(name: str, columns: str) -> str:
    overrides = re.findall(
        r"^-- using (\w+) as (\w+)", _load_statements()[name], re.MULTILINE
    )
    statements = _load_statements() | {
        cte: _build_query_sql(override, "*") for override, cte in overrides
    }
    ctes = ",\n".join(
        f"{cte} AS (\n{statements[cte]})"
        for cte in _resolve_dependencies(name, statements)
    )
    return f"WITH {ctes}\nSELECT {columns} FROM {name}"


def _resolve_dependencies(name: str, statements: Mapping[str, str]) -> list[str]:
    """Return dependencies in topological order, then `name`. Overrides are self-contained."""
    is_override = statements[name] != _load_statements()[name]
    refs = [] if is_override else re.findall(r"\b(?:FROM|JOIN) (\w+)", statements[name])
    dependencies = [
        cte
        for ref in refs
        if ref in statements
        for cte in _resolve_dependencies(ref, statements)
    ]
    return list(dict.fromkeys([*dependencies, name]))
