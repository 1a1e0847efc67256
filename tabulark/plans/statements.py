"""Reference DuckDB queries for testing jobs with exact results, stored in each domain package's ``sql`` directory."""

import re
from importlib import resources
from types import ModuleType


def load_statement(package: ModuleType, name: str) -> str:
    """Load a package's SQL statement ``name``, recursively inlining each ``{{other}}`` reference as a subquery."""
    sql = (resources.files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"({load_statement(package, match[1])})", sql
    )
