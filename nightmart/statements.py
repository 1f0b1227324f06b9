"""Reference SQL queries that specify the jobs' expected results.

A job whose result can be specified exactly has a DuckDB query with the same name in its package's
``sql`` folder. The queries are written for clarity, not scale, and the tests compare job output
against them.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def has_statement(job: Callable) -> bool:
    return _get_statement_path(job).exists()


def read_statement(job: Callable) -> str:
    """Return the reference SQL for the result of ``job`` with its default arguments."""
    return _get_statement_path(job).read_text(encoding="utf-8")


def _get_statement_path(job: Callable) -> Path:
    return Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
