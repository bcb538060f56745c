"""DuckDB SQL reference implementations for cross-checking job results.

Each job that can be expressed in SQL has a file of the same name in the ``sql`` directory next
to its module. The queries are deliberately simple, using plain window functions and processing
events one at a time, and are meant for data that fits on a single machine. ``${name}`` inlines
another SQL file, usually from ``operators/sql``, as a subquery. Day and hour boundaries depend
on DuckDB's time zone, which must be UTC.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path
from string import Template

from tallyrail.sources.catalog import INPUT_TABLES

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(job: Callable) -> bool:
    """Return whether the job has a reference SQL query."""
    return _get_sql_path(job).exists()


def load_job_sql(job: Callable) -> str:
    """Load the reference SQL that reproduces the job's output with default parameters."""
    return _render_sql_template(_get_sql_path(job))


def connect(data_dir: str):
    """Open an in-process DuckDB connection with a view for each table in a local data directory."""
    import duckdb

    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in INPUT_TABLES:
        path = Path(data_dir, f"{table.name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table.name)
    return connection


def _get_sql_path(job: Callable) -> Path:
    return Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"


def _render_sql_template(path: Path) -> str:
    template = Template(path.read_text(encoding="utf-8"))
    return template.safe_substitute(
        {
            name: f"(\n{_render_sql_template(_SQL_FILES[name])})"
            for name in template.get_identifiers()
        }
    )
