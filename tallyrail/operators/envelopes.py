"""Serialize core records as keyed JSON messages.

Routing and serialization are separate steps, so that a publisher can shuffle the narrow records
by topic and key before building the much larger JSON envelope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyrail.entities import BUSINESS_FIELDS, SOURCE_SCHEMA, SOURCE_SYSTEM, Entity
from tallyrail.functions.json_writing import (
    build_json_object,
    encode_json_value,
    quote_string,
)
from tallyrail.functions.sql_text import case_by_entity, format_literals

_TIMESTAMP_COLUMNS = ("created_at", "updated_at")


def with_topic_and_key(core_records: DataFrame) -> DataFrame:
    """Add ``kafka_topic`` and ``message_key``. Messages are keyed by party to keep its events in order."""
    return core_records.selectExpr(
        "*",
        f"concat('{SOURCE_SCHEMA}.', entity) AS kafka_topic",
        "string(party_id) AS message_key",
    )


def with_envelope(core_records: DataFrame) -> DataFrame:
    """Add ``event_type``, ``event_timestamp`` and the JSON envelope as ``message_value``."""
    column_types = {
        **{field.name: field.sql_type for field in BUSINESS_FIELDS},
        **dict.fromkeys(_TIMESTAMP_COLUMNS, "timestamp"),
    }
    encoded_df = core_records.selectExpr(
        "*",
        f"{case_by_entity(_event_type_expr)} AS event_type",
        *(
            f"{encode_json_value(name, sql_type)} AS _{name}"
            for name, sql_type in column_types.items()
        ),
    )
    # Envelope fields, in the order consumers receive them.
    envelope = {
        "event_id": "_record_id",
        "event_type": quote_string("event_type"),
        "source_system": quote_string(f"'{SOURCE_SYSTEM}'"),
        "source_schema": quote_string(f"'{SOURCE_SCHEMA}'"),
        "source_table": quote_string("entity"),
        "event_timestamp": "_created_at",
        "data": case_by_entity(_data_json_expr),
    }
    return encoded_df.selectExpr(
        *core_records.columns,
        "event_type",
        "created_at AS event_timestamp",
        f"{build_json_object(envelope)} AS message_value",
    )


def _event_type_expr(entity: Entity) -> str:
    if not entity.settled_event:
        return f"'{entity.created_event}'"
    return f"IF(status IN ({format_literals(entity.settled_statuses)}), '{entity.settled_event}', '{entity.created_event}')"


def _data_json_expr(entity: Entity) -> str:
    business_fields = {
        column: f"_{field.name}" for column, field in entity.fields.items()
    }
    return build_json_object(
        {**business_fields, **{column: f"_{column}" for column in _TIMESTAMP_COLUMNS}}
    )
