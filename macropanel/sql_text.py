"""Load the DuckDB reference SQL that defines each query's expected result independently of the Spark code.

Each statement is stored in a ``sql`` folder next to its query. ``{{name}}`` includes another one as a subquery.
"""

from __future__ import annotations

import functools
import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@functools.cache
def sql_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_sql(name: str) -> str:
    """Load the SQL statement ``name``, inlining its dependencies as subqueries."""
    template = sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_sql(match[1])})", template)
