"""Helpers for building large expressions as SQL strings.

A SQL string reaches the JVM in one call, whereas a Column tree takes several calls per node.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from tallyrail.entities import ENTITIES, Entity


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once per row and make it available to ``body`` as ``name``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def let_each(bindings: Mapping[str, str], body: str) -> str:
    """Apply :func:`let` to several bindings, each of which may reference earlier ones."""
    for name, value in reversed(bindings.items()):
        body = let(name, value, body)
    return body


def build_struct(fields: Mapping[str, str]) -> str:
    """Build a ``named_struct`` from a mapping of field names to expressions."""
    return "named_struct({})".format(
        ", ".join(f"'{name}', {expr}" for name, expr in fields.items())
    )


def format_literals(names: Iterable[str | None]) -> str:
    """Format internal names as comma-separated SQL literals. Nothing is escaped, so do not pass external input."""
    return ", ".join("NULL" if name is None else f"'{name}'" for name in names)


def case_by_entity(build_expr: Callable[[Entity], str]) -> str:
    """Build a CASE expression on the ``entity`` column, calling ``build_expr`` for each entity's branch."""
    branches = (
        f"WHEN '{entity.name}' THEN {build_expr(entity)}" for entity in ENTITIES
    )
    return f"CASE entity {' '.join(branches)} END"


def case_by_event_type(
    event_type: str, build_expr: Callable[[Entity], str], otherwise: str = "NULL"
) -> str:
    """Build a CASE expression on the event type, calling ``build_expr`` for each entity's branch."""
    branches = (
        f"WHEN {event_type} IN ({format_literals(e.event_types)}) THEN {build_expr(e)}"
        for e in ENTITIES
    )
    return f"CASE {' '.join(branches)} ELSE {otherwise} END"


def event_type_to_entity(event_type: str) -> str:
    """Map an event type to its entity name, or null if the type is unknown."""
    return case_by_event_type(event_type, lambda entity: f"'{entity.name}'")
