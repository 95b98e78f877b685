"""Reference SQL definitions of the job outputs.

The queries are written for DuckDB, live in a ``sql`` folder next to each job, and give the tests an
independent implementation to compare against. A ``${name}`` placeholder expands to the query of that name.
"""

from functools import cache
from pathlib import Path
from re import sub


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    return name in _find_sql_files()


def load_sql_definition(name: str) -> str:
    """Load the query called ``name``, recursively expanding its placeholders into subqueries."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql_definition(match[1])})", template
    )
