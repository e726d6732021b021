"""Load the DuckDB reference queries used to cross-check job results independently of Spark.

Each query is stored next to its job's module as ``<job>.sql`` and reads the feed tables as views.
A ``${name}`` placeholder expands to the shared fragment ``policies/<name>.sql``.
"""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path

_FRAGMENT_PATTERN = re.compile(r"\$\{(\w+)\}")


def has_crosscheck(job: Callable) -> bool:
    """Return whether a job function has a cross-check query."""
    return _get_sql_path(job).is_file()


def load_crosscheck_sql(job: Callable) -> str:
    """Load the cross-check query for a job function."""
    return expand_sql_fragments(_get_sql_path(job).read_text(encoding="utf-8"))


def expand_sql_fragments(sql: str) -> str:
    """Recursively replace placeholders with their shared SQL fragments."""

    def load_fragment(match: re.Match) -> str:
        fragment_path = files("feedsieve.policies") / f"{match[1]}.sql"
        return expand_sql_fragments(fragment_path.read_text(encoding="utf-8"))

    return _FRAGMENT_PATTERN.sub(load_fragment, sql)


def _get_sql_path(job: Callable) -> Path:
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
