"""Reference implementations of the named queries in plain DuckDB SQL.

Each is a ``.sql`` file next to the query's module. They serve as precise specifications and as an
independent check; no job runs them.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a statement with this name exists."""
    return name in _FILES


def load_statement(name: str) -> str:
    """Load the named statement, expanded to run against a data folder's tables."""
    return expand_statement(_FILES[name].read_text(encoding="utf-8"))


def expand_statement(sql: str) -> str:
    """Prepend a CTE for each named statement that ``sql`` selects from."""
    dependencies = sorted(set(re.findall(r"(?:FROM|JOIN) (\w+)", sql)) & _FILES.keys())
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{load_statement(name)})" for name in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
