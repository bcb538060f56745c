"""Decode JSON envelopes into typed records in one pass.

Decoding adds these columns to raw events or messages:

``entity``
    derived from ``event_type`` alone, never from the topic; null for unknown types.
the fields of the record schema, and ``event_timestamp``
    the parsed value, or null if it is missing or does not fit the column.
``payload_fault``
    ``no_object``, ``no_data``, ``no_timestamp`` or null.
``faults``
    ``(field_name, problem)`` for each column that is ``missing``, ``too_long`` or
    ``invalid``, in table order.
``content_ok``, ``well_formed``
    whether the event is valid for a staging table, ignoring or including its Kafka position.

Most envelopes have all their values in a standard format and take the fast path, a single
regex match. The rest fall back to being parsed and converted token by token. Both paths give
the same result within the limits of Spark's parser: a nesting depth of 997, numbers of 1,000
digits and field names of 49,999 characters. An envelope that needs the parser and exceeds one
of these limits, even in an unused field, is treated as invalid JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyrail.entities import OFFSET_KEY, Entity
from tallyrail.functions import any_envelopes, usual_envelopes
from tallyrail.session import repartition_if_small

HAS_COMPLETE_POSITION = " AND ".join(f"{column} IS NOT NULL" for column in OFFSET_KEY)

_CONTENT_OK = "(event_id != '' AND entity IS NOT NULL AND size(faults) = 0) IS TRUE"
_VALIDITY_FLAG_EXPRS = (
    f"{_CONTENT_OK} AS content_ok",
    f"{_CONTENT_OK} AND {HAS_COMPLETE_POSITION} AS well_formed",
)


def decode_events(events: DataFrame) -> DataFrame:
    """Decode raw events, unwrapping payloads that are double-encoded as a JSON string."""
    parse_exprs = (
        parser.event("payload", "event_type")
        for parser in (usual_envelopes, any_envelopes)
    )
    return _with_struct_fields(events, *parse_exprs).selectExpr(
        "*", *_VALIDITY_FLAG_EXPRS
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode topic messages, also adding the columns of :func:`with_header`."""
    parse_exprs = (
        parser.message("message_value") for parser in (usual_envelopes, any_envelopes)
    )
    return _with_struct_fields(messages, *parse_exprs).selectExpr(
        "*", *_VALIDITY_FLAG_EXPRS
    )


def with_header(messages: DataFrame) -> DataFrame:
    """Add the ``storable`` flag, plus ``event_id`` and ``event_type`` for storable messages.

    The raw table can store any valid JSON whose header values fit their columns.
    """
    return _with_struct_fields(
        messages,
        usual_envelopes.header("message_value"),
        any_envelopes.header("message_value"),
    )


def decode_well_formed_events(events: DataFrame) -> DataFrame:
    """Decode raw events and keep those that are valid for a staging table."""
    return decode_events(events).filter("well_formed")


def decode_well_formed_messages(
    messages: DataFrame, entity: Entity | None = None
) -> DataFrame:
    """Decode messages and keep those that are valid for a staging table, optionally for one ``entity`` only."""
    if entity is None:
        return decode_messages(messages).filter("well_formed")
    # An event type appears in JSON either literally or with Unicode escapes, so skip parsing other messages.
    prefilter = " OR ".join(
        f"contains(message_value, r'{text}')" for text in [*entity.event_types, r"\u"]
    )
    return decode_well_formed_messages(messages.filter(prefilter)).filter(
        f"entity = '{entity.name}'"
    )


def _with_struct_fields(
    rows: DataFrame, fast_path: usual_envelopes.ParseExpressions, fallback_expr: str
) -> DataFrame:
    """Add the fields of the fast-path struct, or of the fallback struct if the former is null.

    Generators are used because Spark would inline a projected expression into every downstream
    filter that uses it, parsing the JSON again. Filters on the input columns are still pushed
    down to the scan. Fast-path values are cast in a separate projection, which uses codegen.
    """
    matched_df = repartition_if_small(rows).selectExpr(
        "*", f"explode(array({fast_path.found})) AS found"
    )
    typed_df = matched_df.selectExpr("* EXCEPT (found)", f"{fast_path.struct} AS usual")
    return typed_df.selectExpr(
        "* EXCEPT (usual)", f"inline(array(coalesce(usual, {fallback_expr})))"
    )
