"""Fast-path parser that uses one regex match for complete envelopes with values in common formats.

Each function returns :class:`ParseExpressions` whose struct is null for any other input. A non-null
struct equals the result of the same-named function in :mod:`tallyrail.functions.any_envelopes`.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from tallyrail.entities import ENTITIES, EVENT_FIELDS, HEADER_COLUMNS, MAX_HEADER_LENGTH
from tallyrail.functions import conversion, json_patterns
from tallyrail.functions.sql_text import format_literals, build_struct

_FIELD_PATTERNS = {
    **dict.fromkeys(
        HEADER_COLUMNS,
        f'[1-9][0-9]{{0,18}}|"{json_patterns.UNESCAPED_CHAR}{{1,{MAX_HEADER_LENGTH}}}"',
    ),
    **{
        name: conversion.get_fast_path_pattern(field)
        for entity in ENTITIES
        for name, field in entity.event_fields.items()
    },
}
_TOP_LEVEL_FIELDS = [*HEADER_COLUMNS, "event_timestamp"]
_CAPTURE_EXPRS = {name: f"found[{index}]" for index, name in enumerate(_FIELD_PATTERNS)}
_HEADER_VALUES = {
    "storable": "true",
    **{name: _CAPTURE_EXPRS[name] for name in HEADER_COLUMNS},
}
_NO_ERROR_EXPRS = {
    "payload_fault": "string(NULL)",
    "faults": "CAST(array() AS array<struct<field_name: string, problem: string>>)",
}


class ParseExpressions(NamedTuple):
    """SQL for the array of captured values, and for the struct that reads that array from the ``found`` column."""

    found: str
    struct: str


def header(json: str) -> ParseExpressions:
    """Parse a message's header."""
    return _build_parse_exprs(
        json,
        HEADER_COLUMNS,
        f"IF({_all_fields_present(HEADER_COLUMNS)}, {build_struct(_HEADER_VALUES)}, NULL)",
    )


def message(json: str) -> ParseExpressions:
    """Parse a message's header and record."""
    return _build_parse_exprs(
        json,
        list(_FIELD_PATTERNS),
        _build_record_expr(_CAPTURE_EXPRS["event_type"], _HEADER_VALUES),
    )


def event(json: str, event_type: str) -> ParseExpressions:
    """Parse the record from the payload of a raw event of the given type."""
    return _build_parse_exprs(
        json, list(_FIELD_PATTERNS), _build_record_expr(event_type, {})
    )


def _build_parse_exprs(
    json: str, field_names: Sequence[str], body: str
) -> ParseExpressions:
    """Build expressions that capture the given fields and expose them to ``body`` as the ``found`` array."""

    def build_patterns(names: Iterable[str]) -> dict[str, str]:
        return {
            n: (
                json_patterns.group(n, _FIELD_PATTERNS[n])
                if n in field_names
                else json_patterns.SCALAR
            )
            for n in names
        }

    # The extracts' metadata fields are listed only to speed up matching.
    top_level_patterns = build_patterns(
        ["source_(?:system|schema|table)", *_TOP_LEVEL_FIELDS]
    )
    data_patterns = build_patterns(
        [
            "(?:created|updated)_at",
            *(name for name in field_names if name not in _TOP_LEVEL_FIELDS),
        ]
    )
    envelope_pattern = json_patterns.build_object_pattern(
        {
            **top_level_patterns,
            "data": json_patterns.build_nested_object_pattern(data_patterns),
        }
    )
    return ParseExpressions(
        json_patterns.extract_groups(json, envelope_pattern, field_names),
        f"IF(found[{len(field_names)}] != '', {body}, NULL)",
    )


def _all_fields_present(names: Iterable[str]) -> str:
    return f"least({', '.join(_CAPTURE_EXPRS[name] for name in names)}) != ''"


def _build_record_expr(event_type: str, header_values: dict[str, str]) -> str:
    branches = []
    for entity in ENTITIES:
        values = {
            field.name: f"CAST(NULL AS {field.sql_type})" for field in EVENT_FIELDS
        }
        required_fields = [name for name in HEADER_COLUMNS if name in header_values]
        for name, field in entity.event_fields.items():
            values[field.name] = conversion.convert_fast_path(
                _CAPTURE_EXPRS[name], field
            )
            if field.required:
                required_fields.append(name)
            else:
                values[field.name] = (
                    f"IF({_CAPTURE_EXPRS[name]} = '', NULL, {values[field.name]})"
                )
        record = build_struct(
            {**header_values, "entity": f"'{entity.name}'", **values, **_NO_ERROR_EXPRS}
        )
        branches.append(
            f"WHEN {event_type} IN ({format_literals(entity.event_types)}) AND {_all_fields_present(required_fields)} THEN {record}"
        )
    return f"CASE {' '.join(branches)} END"
