"""Reference SQL for validating query results against an independent engine.

Each query with an exact result has a DuckDB SQL file of the same name next to its module. Estimates
and models have files that compute the exact values they are evaluated against. The statements favour
clarity over speed. They build on ``shared_relations.sql``, and ``${name}`` includes another
statement from the same package.
"""

import re
from collections.abc import Callable
from importlib.resources import files


def build_sql_statement(package: str, name: str) -> str:
    """Build the complete SQL for ``name.sql`` in a package. It expects views named after the input tables."""
    return f"{_read(__package__, 'shared_relations')}\nSELECT * FROM (\n{_read(package, name)})"


def get_sql_for_query(query: Callable) -> str | None:
    """Return the reference SQL for a query, or None if its result is not exact."""
    package = query.__module__.rpartition(".")[0]
    has_file = package and (files(package) / f"{query.__name__}.sql").is_file()
    return build_sql_statement(package, query.__name__) if has_file else None


def _read(package: str, name: str) -> str:
    sql = (files(package) / f"{name}.sql").read_text("utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: _read(package, match[1]), sql)
