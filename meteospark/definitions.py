"""Reference implementations of the queries in single-node SQL (DuckDB dialect).

Each package keeps these statements in its ``sql`` folder. They favor brevity over scalability, document
the exact semantics, and provide the expected results for testing the Spark jobs. A statement references
input tables and other statements by name.
"""

import re
from collections.abc import Iterator
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}

# ``typed_<table>`` resolves to this template with the table name substituted.
_TYPED_PREFIX = "typed_"
_TYPED_TEMPLATE = "typed_readings"


def names() -> list[str]:
    return sorted(set(_SQL_FILES) - {_TYPED_TEMPLATE})


def resolve_definition(name: str) -> str:
    """Return a query for the named statement, including all its dependencies."""
    return with_definitions(f"SELECT * FROM {name}")


def with_definitions(statement: str, **overrides: str) -> str:
    """Prepend the dependencies of ``statement`` as CTEs. ``overrides`` add or replace definitions."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql}\n)"
        for name, sql in dict(_needed(statement, overrides)).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)" if ctes else statement


def _needed(statement: str, overrides: dict[str, str]) -> Iterator[tuple[str, str]]:
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement):
        if sql := overrides.get(name) or _load_sql(name):
            yield from _needed(sql, overrides)
            yield name, sql


def _load_sql(name: str) -> str | None:
    if name.startswith(_TYPED_PREFIX):
        return (
            _SQL_FILES[_TYPED_TEMPLATE]
            .read_text("utf-8")
            .replace("$table", name.removeprefix(_TYPED_PREFIX))
        )
    return _SQL_FILES[name].read_text("utf-8") if name in _SQL_FILES else None
