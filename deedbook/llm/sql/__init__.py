"""Reference implementations of the deduplication queries in DuckDB SQL."""

from pathlib import Path


def get_statement(name: str) -> str:
    """Load the SQL for the named query. It expects the input tables to be registered as views."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
