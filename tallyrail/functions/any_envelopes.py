"""Token-based parser for arbitrary event envelopes that reports every validation error.

Each function returns a SQL expression for a non-null struct, whose fields are described in
:mod:`tallyrail.operators.decoding`.
"""

from __future__ import annotations

from tallyrail.entities import (
    EVENT_FIELDS,
    HEADER_COLUMNS,
    MAX_HEADER_LENGTH,
    Entity,
    Field,
)
from tallyrail.functions import conversion, json_tokens
from tallyrail.functions.sql_text import (
    case_by_event_type,
    event_type_to_entity,
    let_each,
    format_literals,
    build_struct,
)

_HEADER_TOKEN_SCHEMA = "`|event_id`: string, `|event_type`: string"
_BODY_TOKEN_SCHEMA = "`|event_timestamp`: string, `|data`: map<string,string>"


def header(json: str) -> str:
    """Parse a message's header."""
    return let_each(_build_header_steps(json, _HEADER_TOKEN_SCHEMA), "header")


def message(json: str) -> str:
    """Parse a message's header and record."""
    record = _build_record_expr(
        "header.event_type",
        {name: f"header.{name}" for name in ["storable", *HEADER_COLUMNS]},
    )
    return let_each(
        _build_header_steps(json, f"{_HEADER_TOKEN_SCHEMA}, {_BODY_TOKEN_SCHEMA}"),
        record,
    )


def event(json: str, event_type: str) -> str:
    """Parse the record from a raw event's payload, unwrapping double-encoded JSON."""
    steps = {
        "json": json_tokens.unwrap_json_string(json),
        **_build_parsing_steps("json", _BODY_TOKEN_SCHEMA),
    }
    return let_each(steps, _build_record_expr(event_type, {}))


def _build_parsing_steps(json: str, token_schema: str) -> dict[str, str]:
    return {
        "is_json": json_tokens.is_json(json),
        "envelope": f"IF(is_json, {json_tokens.parse_tokens(json, token_schema)}, NULL)",
    }


def _build_header_steps(json: str, token_schema: str) -> dict[str, str]:
    max_field_length = (
        f"greatest(0, {', '.join(f'length(given.{name})' for name in HEADER_COLUMNS)})"
    )
    valid_header = build_struct(
        {"storable": "true", **{name: f"given.{name}" for name in HEADER_COLUMNS}}
    )
    rejected_header = build_struct(
        {"storable": "false", **dict.fromkeys(HEADER_COLUMNS, "string(NULL)")}
    )
    return {
        **_build_parsing_steps(json, token_schema),
        "given": build_struct(
            {name: conversion.as_text(f"envelope.`|{name}`") for name in HEADER_COLUMNS}
        ),
        "header": f"IF(is_json AND {max_field_length} <= {MAX_HEADER_LENGTH}, {valid_header}, {rejected_header})",
    }


def _build_record_expr(event_type: str, header_values: dict[str, str]) -> str:
    """Build the record struct. The ``names``, ``tokens`` and ``numbers`` arrays align with ``EVENT_FIELDS``."""
    null_names = f"array_repeat(string(NULL), {len(EVENT_FIELDS)})"
    steps = {
        "names": case_by_event_type(
            event_type, _build_column_names_expr, otherwise=null_names
        ),
        "tokens": """transform(names, n -> IF(n = 'event_timestamp',
            envelope.`|event_timestamp`, envelope.`|data`[concat('|', n)]))""",
        "numbers": f"transform(tokens, t -> {conversion.as_number('t')})",
        "converted": build_struct(
            {
                f.name: conversion.convert_token(f"tokens[{i}]", f"numbers[{i}]", f)
                for i, f in enumerate(EVENT_FIELDS)
            }
        ),
    }
    error_exprs = ", ".join(
        _build_field_error_expr(f"tokens[{i}]", field)
        for i, field in enumerate(EVENT_FIELDS)
    )
    field_errors = f"zip_with(names, array({error_exprs}), (n, p) -> named_struct('field_name', n, 'problem', p))"
    record = {
        **header_values,
        "entity": event_type_to_entity(event_type),
        **{field.name: f"converted.{field.name}" for field in EVENT_FIELDS},
        "payload_fault": f"""CASE WHEN envelope IS NULL THEN 'no_object'
            WHEN envelope.`|data` IS NULL THEN 'no_data'
            WHEN {conversion.is_blank("envelope.`|event_timestamp`")} THEN 'no_timestamp' END""",
        "faults": f"filter({field_errors}, f -> f.field_name IS NOT NULL AND f.problem IS NOT NULL)",
    }
    return let_each(steps, build_struct(record))


def _build_column_names_expr(entity: Entity) -> str:
    """Build an array of the entity's column name for each event field, with null for unmapped fields."""
    column_by_field = {field: column for column, field in entity.event_fields.items()}
    return f"array({format_literals(map(column_by_field.get, EVENT_FIELDS))})"


def _build_field_error_expr(token: str, field: Field) -> str:
    missing_error = "'missing'" if field.required else "NULL"
    value_error = (
        f"IF({conversion.as_text(token)} IS NULL, 'invalid', 'too_long')"
        if field.max_length
        else "'invalid'"
    )
    return f"CASE WHEN {token} IS NULL THEN {missing_error} WHEN converted.{field.name} IS NULL THEN {value_error} END"
