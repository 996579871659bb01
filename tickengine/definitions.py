"""Reference SQL queries for validating job output against another engine.

Each deterministic job has a ``<job>.sql`` file next to its module. The queries target DuckDB and
favor clarity over scalability. They read views named after the tables and CTEs from ``inputs.sql``.
"""

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def has_definition(job: Callable[..., object]) -> bool:
    """Return whether ``job`` has a reference SQL file."""
    return "." in job.__module__ and _get_sql_file(job).is_file()


def load_job_sql(job: Callable[..., object]) -> str:
    """Load a self-contained query that returns the same rows as ``job``."""
    return with_input_ctes(_get_sql_file(job).read_text(encoding="utf-8"))


def with_input_ctes(query: str) -> str:
    """Prepend the CTEs from ``inputs.sql`` so that ``query`` can reference them."""
    input_ctes = (files("tickengine") / "inputs.sql").read_text(encoding="utf-8")
    return f"{input_ctes}SELECT * FROM (\n{query})"


def _get_sql_file(job: Callable[..., object]) -> Traversable:
    return files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
