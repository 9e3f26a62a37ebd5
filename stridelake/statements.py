"""Reference SQL queries that define the expected output of each job.

Each job has an adjacent ``.sql`` file in the DuckDB dialect, written for clarity rather than
scalability. The tests compare the output of the Spark jobs against these queries.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    return name in _files()


def render_statement(name: str) -> str:
    """Load ``<name>.sql`` and replace each ``{{other}}`` placeholder with that statement as a subquery."""
    template = _files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{render_statement(match[1])})", template
    )
