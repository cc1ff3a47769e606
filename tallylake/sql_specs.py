"""Reference SQL that specifies each query's expected results, in DuckDB's dialect.

Each statement lives in the `sql` directory next to the code it describes. They favor clarity over
scalability and share no logic with the Spark jobs, which are tested against them.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def sql_spec(name: str) -> str:
    """Load the SQL statement `name`, recursively expanding each `{{other}}` into a subquery."""
    path = next(Path(__file__).parent.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise KeyError(f"no SQL statement is named {name!r}")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{sql_spec(match[1])})", path.read_text("utf-8")
    )
