"""Validation rules for decoded events.

Every rule is a column expression, so an invalid event produces a row with an error reason
instead of an exception that would fail the whole batch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyrail.entities import OFFSET_KEY
from tallyrail.functions.sql_text import case_by_entity
from tallyrail.operators.decoding import HAS_COMPLETE_POSITION

MAX_ERROR_LENGTH = 2000
POSITION_CONFLICT_ERROR = "Position already used"

_ENTITY_NOUN_EXPR = case_by_entity(lambda entity: f"'{entity.noun}'")
_MISSING_FIELDS_EXPR = "filter(faults, f -> f.problem = 'missing').field_name"
_NO_EVENT_ID = "coalesce(event_id, '') = ''"
_NO_EVENT_TYPE = "coalesce(event_type, '') = ''"

# Maps conditions to error messages; the first match is used. Operations staff search for these exact messages.
_ENVELOPE_RULES = {
    _NO_EVENT_ID: "'event_id is missing'",
    _NO_EVENT_TYPE: "'event_type is missing'",
    "entity IS NULL": "concat('Unsupported event type: ', event_type)",
    "payload_fault = 'no_object'": "'Payload must be a valid JSON object'",
    "payload_fault = 'no_data'": f"concat('payload.data must contain the ', {_ENTITY_NOUN_EXPR}, ' object')",
    "payload_fault = 'no_timestamp'": "'event_timestamp is missing'",
    f"size({_MISSING_FIELDS_EXPR}) > 0": f"concat('Missing ', {_ENTITY_NOUN_EXPR}, ' fields: ', array_join({_MISSING_FIELDS_EXPR}, ', '))",
}
_VALUE_RULES = {
    "size(faults) > 0": "concat('Invalid value for ', get(faults, 0).field_name)",
    **{f"{column} IS NULL": f"'Invalid value for {column}'" for column in OFFSET_KEY},
}
_DEAD_LETTER_RULES = {
    f"{_NO_EVENT_ID} OR {_NO_EVENT_TYPE}": "'header'",
    "entity IS NULL": "'type'",
    "payload_fault IN ('no_object', 'no_data')": "'payload'",
    f"size({_MISSING_FIELDS_EXPR}) > 0": "'missing'",
    "size(faults) > 0": "'value'",
    f"NOT ({HAS_COMPLETE_POSITION})": "'position'",
}


def envelope_error() -> Column:
    """Return the first structural error, or null. Value types and offset keys are not checked."""
    return _first_matching_rule(_ENVELOPE_RULES)


def first_error() -> Column:
    """Return the error message to store for a malformed event, or null if it is well-formed."""
    return F.substring(
        _first_matching_rule(_ENVELOPE_RULES | _VALUE_RULES), 1, MAX_ERROR_LENGTH
    )


def dead_letter_reason() -> Column:
    """Return the category of the first error the producer must fix in a malformed event, or null."""
    return _first_matching_rule(_DEAD_LETTER_RULES)


def _first_matching_rule(rules: dict[str, str]) -> Column:
    return F.expr(
        f"CASE {' '.join(f'WHEN {condition} THEN {message}' for condition, message in rules.items())} END"
    )
