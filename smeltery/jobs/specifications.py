"""Specifications of job results, written as DuckDB SQL queries over the source tables.

``sql/<job>.sql`` specifies the job of that name, and ``sql/parts`` holds shared steps.
Within a file, ``{{name}}`` expands to another file as a subquery. To run an included file on
different input, define a common table expression (CTE) that shadows the source table. With
``{{name: step}}``, a CTE also overrides the named step of the included file.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_jobs_with_specification() -> list[str]:
    """Return the sorted names of the jobs that have a specification."""
    names = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def load_specification(name: str, cte_names: Sequence[str] = ()) -> str:
    """Load the query for a job or shared step, with all placeholders expanded."""
    path = _SQL_DIR / f"{name}.sql"
    if not path.is_file():
        path = _SQL_DIR / "parts" / f"{name}.sql"
    return expand_subqueries(path.read_text(encoding="utf-8"), cte_names)


def expand_subqueries(query: str, cte_names: Sequence[str] = ()) -> str:
    """Replace each ``{{name}}`` with its subquery, or the bare name if it is in ``cte_names``."""

    def expand_placeholder(match: re.Match) -> str:
        name, *steps = match[1].replace(":", " ").split()
        return (
            name
            if name in cte_names
            else f"(\n{load_specification(name, [*cte_names, *steps])})"
        )

    return re.sub(r"\{\{([\w: ]+)\}\}", expand_placeholder, query)
