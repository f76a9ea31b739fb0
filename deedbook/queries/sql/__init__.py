"""Reference implementations of the queries in DuckDB SQL.

``<query>.sql`` reads the input tables as views. A first line such as ``-- uses: market`` declares
dependencies from ``shared/``, which are prepended as common table expressions (CTEs).
``raw_sales=records`` includes the shared table ``records`` under the alias ``raw_sales``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"-- uses: (.+)\n")


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_statement(name: str) -> str:
    """Build the full SQL statement for a query, including its shared CTEs."""
    ctes: dict[str, str] = {}
    body = _read_sql_with_dependencies(_SQL_DIR / f"{name}.sql", ctes)
    if not ctes:
        return body
    cte_definitions = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{body})"


def _read_sql_with_dependencies(path: Path, ctes: dict[str, str]) -> str:
    """Return a file's SQL body, recursively adding its shared dependencies to ``ctes``."""
    sql = path.read_text(encoding="utf-8")
    uses_match = _USES_PATTERN.match(sql)
    if not uses_match:
        return sql
    for dependency in uses_match.group(1).split(", "):
        alias, _, source = dependency.partition("=")
        if alias not in ctes:
            ctes[alias] = _read_sql_with_dependencies(
                _SQL_DIR / "shared" / f"{source or alias}.sql", ctes
            )
    return sql[uses_match.end() :]
