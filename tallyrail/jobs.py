"""Discover the library's jobs and the tables they declare."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from tallyrail import audits, models, plans, reports, streaming
from tallyrail.sources.warehouse import Table


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions that take ``spark`` and ``data_dir`` and return a DataFrame, keyed by name."""
    return {
        member.__name__: member for member in _iter_public_members() if _is_job(member)
    }


def discover_tables() -> dict[str, Table]:
    """Find the tables that jobs read or write, keyed by name."""
    groups = (
        member.values() if isinstance(member, dict) else [member]
        for member in _iter_public_members()
    )
    return {
        table.name: table
        for group in groups
        for table in group
        if isinstance(table, Table)
    }


def _iter_public_members() -> Iterator[object]:
    for package in (plans, streaming, audits, reports, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name))
            yield from (
                member for name, member in members.items() if not name.startswith("_")
            )


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )
