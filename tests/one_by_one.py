"""Row-by-row reference implementation of event parsing and validation."""

from __future__ import annotations

import json
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from tallyrail.entities import ENTITIES, OFFSET_KEY, Field
from tallyrail.functions.times import utc

INVALID_JSON = object()

_INTEGER_PATTERN = re.compile(r" *[+-]?\d+ *", re.ASCII)
_NUMBER_PATTERN = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", re.ASCII)
_ISO_DATETIME_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?)?",
    re.ASCII,
)
_NUMERIC_BOUNDS = {
    "bigint": 2**63,
    "int": 2**31,
    "decimal(18,2)": 10**16,
    "decimal(5,2)": 10**3,
}


def parse_json(text: str | None) -> object:
    try:
        return json.loads(text, parse_float=Decimal, parse_constant=int)
    except (TypeError, ValueError):
        return INVALID_JSON


def header(text: str | None) -> dict:
    value = parse_json(text)
    fields = {
        name: _parse_string(value.get(name)) if isinstance(value, dict) else None
        for name in ("event_id", "event_type")
    }
    is_storable = value is not INVALID_JSON and all(
        len(text or "") <= 100 for text in fields.values()
    )
    return {
        "storable": is_storable,
        **(fields if is_storable else dict.fromkeys(fields)),
    }


def fit(value: object, field: Field) -> object:
    """Cast a value to its staging column's type, returning None if it is invalid."""
    if field.sql_type == "string":
        text = _parse_string(value)
        return (
            text[: field.max_length]
            if text is not None and len(text.rstrip(" ")) <= field.max_length
            else None
        )
    if field.sql_type in _NUMERIC_BOUNDS:
        return _parse_number(value, field.sql_type)
    try:
        timestamp = (
            utc(value)
            if isinstance(value, str) and _ISO_DATETIME_PATTERN.fullmatch(value)
            else None
        )
    except ValueError:
        return None
    return (
        date.fromisoformat(value[:10])
        if timestamp and field.sql_type == "date"
        else timestamp
    )


def decode_event(event: dict) -> tuple[str | None, dict]:
    """Validate and decode an event, returning (None, record) if valid or (error message, {}) otherwise."""
    for name in ("event_id", "event_type"):
        if not event[name]:
            return f"{name} is missing", {}
    entity = next((e for e in ENTITIES if event["event_type"] in e.event_types), None)
    if entity is None:
        return f"Unsupported event type: {event['event_type']}", {}
    payload = parse_json(event["payload"])
    payload = parse_json(payload) if isinstance(payload, str) else payload
    if not isinstance(payload, dict):
        return "Payload must be a valid JSON object", {}
    if not isinstance(payload.get("data"), dict):
        return f"payload.data must contain the {entity.noun} object", {}
    if not payload.get("event_timestamp"):
        return "event_timestamp is missing", {}

    raw_values = {**payload["data"], "event_timestamp": payload["event_timestamp"]}
    fields = entity.event_fields
    if missing_columns := [
        column
        for column, field in fields.items()
        if field.required and raw_values.get(column) is None
    ]:
        return f"Missing {entity.noun} fields: {', '.join(missing_columns)}", {}
    record = {
        field.name: fit(raw_values.get(column), field)
        for column, field in fields.items()
    }
    invalid_columns = [
        column
        for column, field in fields.items()
        if raw_values.get(column) is not None and record[field.name] is None
    ]
    invalid_columns += [column for column in OFFSET_KEY if event[column] is None]
    return (
        (f"Invalid value for {invalid_columns[0]}", {})
        if invalid_columns
        else (None, {"entity": entity.name, **record})
    )


def _parse_string(value: object) -> str | None:
    return str(value) if type(value) in (str, int) else None


def _parse_number(value: object, sql_type: str) -> int | Decimal | None:
    is_decimal = sql_type.startswith("decimal")
    if isinstance(value, bool):
        return int(value) if sql_type == "bigint" else None
    if isinstance(value, str) and (
        _NUMBER_PATTERN if is_decimal else _INTEGER_PATTERN
    ).fullmatch(value):
        value = Decimal(value)
    if not isinstance(value, int | Decimal) or not -(10**20) < value < 10**20:
        return None
    if is_decimal:
        rounded = Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
        return rounded if abs(rounded) < _NUMERIC_BOUNDS[sql_type] else None
    int_value = int(
        value
        if sql_type == "bigint"
        else Decimal(value).quantize(Decimal(1), ROUND_HALF_UP)
    )
    return (
        int_value
        if -_NUMERIC_BOUNDS[sql_type] <= int_value < _NUMERIC_BOUNDS[sql_type]
        else None
    )
