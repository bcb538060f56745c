"""Schema definitions for tables shared across jobs."""

from __future__ import annotations

from tallyrail.entities import ENTITIES, EVENT_FIELDS, Entity
from tallyrail.sources.warehouse import Table


def business_types(entity: Entity) -> dict[str, str]:
    """Return the SQL type of each column shared by an entity's core and stage tables."""
    return {column: field.sql_type for column, field in entity.fields.items()}


POSITION_TYPES = {
    "kafka_topic": "string",
    "partition_id": "int",
    "kafka_offset": "bigint",
}
RECORD_TYPES = {
    "entity": "string",
    **{field.name: field.sql_type for field in EVENT_FIELDS},
}
EVENT_TYPES = {
    "id": "bigint",
    "event_id": "string",
    "event_type": "string",
    "payload": "string",
    **POSITION_TYPES,
}
STATE_TYPES = {
    "processing_status": "string",
    "processed_at": "timestamp",
    "error_message": "string",
}

CORE = {
    entity: Table(
        f"core_{entity.name}",
        {
            **business_types(entity),
            "created_at": "timestamp",
            "updated_at": "timestamp",
        },
        streamed=True,
    )
    for entity in ENTITIES
}
INSERTS = {
    entity: Table(
        f"{entity.noun}_inserts",
        {"request_id": "bigint", "submitted_at": "timestamp", **CORE[entity].columns},
    )
    for entity in ENTITIES
}
WATERMARKS = Table(
    "extract_marks",
    {
        "source_schema": "string",
        "source_table": "string",
        "id_column": "string",
        "last_processed_id": "bigint",
        "updated_at": "timestamp",
    },
)
MESSAGES = Table(
    "topic_messages",
    {
        **POSITION_TYPES,
        "message_key": "string",
        "message_value": "string",
        "published_at": "timestamp",
    },
)
QUARANTINE = Table("quarantined_messages", MESSAGES.columns)

# Payloads are written once. Later state changes go to OUTCOMES and are merged with RAW on read.
RAW = Table(
    "raw_events",
    {
        **EVENT_TYPES,
        "published_at": "timestamp",
        "received_at": "timestamp",
        **STATE_TYPES,
    },
    streamed=True,
)
REQUEUED = Table("requeued_events", {"id": "bigint"}, streamed=True)
OUTCOMES = Table(
    "event_outcomes",
    {"id": "bigint", **STATE_TYPES, "entity": "string", "record_id": "bigint"},
    key=["id"],
)
ARCHIVE = Table(
    "raw_archive", {**RAW.columns, "archive_day": "date"}, folders=["archive_day"]
)

# Lineage columns that locate a stage row's source event in the raw table or the log, if known to the writing job.
LINEAGE_TYPES = {"raw_id": "bigint", "published_at": "timestamp"}
STAGE = {
    entity: Table(
        f"stage_{entity.name}",
        {
            **business_types(entity),
            "event_timestamp": "timestamp",
            **POSITION_TYPES,
            "loaded_at": "timestamp",
            **LINEAGE_TYPES,
        },
        key=[entity.id_column],
    )
    for entity in ENTITIES
}

CORE_TABLES = list(CORE.values())
STAGE_TABLES = list(STAGE.values())
FLOW_TABLES = [*CORE_TABLES, WATERMARKS, MESSAGES, RAW, *STAGE_TABLES]
INPUT_TABLES = [*FLOW_TABLES, *INSERTS.values()]
