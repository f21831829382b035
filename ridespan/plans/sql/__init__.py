"""DuckDB reference queries for the exact reports, used by tests to validate job output.

Queries read the tables in a data directory as views. Common SQL fragments are stored in
``shared`` and included with ``{name}`` placeholders.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def expand_sql(template: str) -> str:
    """Recursively replace ``{name}`` placeholders with shared SQL fragments."""
    return re.sub(
        r"\{(\w+)\}", lambda match: load_statement(f"shared/{match[1]}"), template
    )


def load_statement(name: str) -> str:
    """Load a SQL statement by name and expand its placeholders."""
    return expand_sql(_SQL_DIR.joinpath(f"{name}.sql").read_text().strip())
