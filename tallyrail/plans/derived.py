"""Tables derived from well-formed raw events, regardless of processing status."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrail.entities import (
    BUSINESS_COLUMNS,
    BUSINESS_FIELDS,
    ENTITIES,
    PAYMENTS,
    OFFSET_KEY,
    RECORD_KEY,
)
from tallyrail.functions.times import utc
from tallyrail.operators.decoding import decode_well_formed_events
from tallyrail.operators.history import versions
from tallyrail.operators.records import (
    first_per_key,
    from_records,
    last_per_key,
    to_records,
    union_all,
)
from tallyrail.operators.staging import STAGED_COLUMNS
from tallyrail.session import cached
from tallyrail.sources.catalog import POSITION_TYPES, RAW, RECORD_TYPES, STAGE
from tallyrail.sources.layers import Installation
from tallyrail.sources.warehouse import Table, Write

REBUILD_AS_OF = utc("2025-11-10")

TYPED_EVENTS = Table(
    "typed_events",
    {"id": "bigint", **RECORD_TYPES, "event_day": "date"},
    folders=["entity", "event_day"],
)
PAYMENT_EVENTS = Table(
    "payment_events",
    {
        "event_id": "bigint",
        "event_type": "string",
        "amount": "decimal(18,2)",
        "currency": "string",
        **POSITION_TYPES,
        "created_at": "timestamp",
    },
)
RECORD_VERSIONS = Table(
    "record_versions",
    {
        "entity": "string",
        **{field.name: field.sql_type for field in BUSINESS_FIELDS},
        "version_no": "bigint",
        "from_raw_id": "bigint",
        "to_raw_id": "bigint",
        "received_at": "timestamp",
        "events": "bigint",
    },
)
REBUILT_STAGE = {
    entity: replace(table, name=f"rebuilt_{table.name}")
    for entity, table in STAGE.items()
}


def decode_typed_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append new raw events to a typed table, partitioned by entity and day, so readers can skip JSON parsing."""
    deployment = Installation.open(spark, data_dir, work_dir, [RAW])
    layers = deployment.layers()
    new_events = decode_well_formed_events(
        layers.raw_history().join(layers.read(TYPED_EVENTS), "id", "left_anti")
    )
    with_event_day = new_events.withColumn("event_day", F.to_date("event_timestamp"))
    deployment.commit(
        layers,
        [Write(TYPED_EVENTS, with_event_day.hint("rebalance", *TYPED_EVENTS.folders))],
    )
    return deployment.read(TYPED_EVENTS).drop("event_day")


def load_payment_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the first event of each payment into a typed, append-only table."""
    deployment = Installation.open(spark, data_dir, work_dir, [RAW])
    layers = deployment.layers()
    events = decode_well_formed_events(
        layers.raw_history().filter(F.col("event_type").isin(PAYMENTS.event_types))
    )
    typed = events.selectExpr(
        "id",
        "record_id AS event_id",
        "event_type",
        "amount",
        "currency",
        *OFFSET_KEY,
        "received_at AS created_at",
    )
    new_events = first_per_key(typed, ["event_id"], ["id"]).join(
        layers.read(PAYMENT_EVENTS), "event_id", "left_anti"
    )
    deployment.commit(layers, [Write(PAYMENT_EVENTS, new_events)])
    return deployment.read(PAYMENT_EVENTS)


def rebuild_stage_as_of(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    moment: datetime = REBUILD_AS_OF,
) -> DataFrame:
    """Build separate point-in-time copies of the three stage tables from events received up to ``moment``."""
    deployment = Installation.open(spark, data_dir, work_dir, [RAW])
    layers = deployment.layers()
    events = decode_well_formed_events(
        layers.raw_history().filter(F.col("received_at") <= moment)
    )
    typed = events.selectExpr(
        "id AS raw_id", *STAGED_COLUMNS, "published_at", "received_at AS loaded_at"
    )
    with cached(last_per_key(typed, RECORD_KEY, ["raw_id"])) as records:
        writes = [
            Write(REBUILT_STAGE[entity], from_records(records, entity), replace=True)
            for entity in ENTITIES
        ]
        layers = deployment.layers(deployment.commit(layers, writes))
    return union_all(
        to_records(layers.read(REBUILT_STAGE[entity]), entity) for entity in ENTITIES
    ).select(*RECORD_KEY, "raw_id", *BUSINESS_COLUMNS[1:], "event_timestamp")


def record_version_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store each record's SCD Type 2 history, with the raw ID range in which each version was current."""
    deployment = Installation.open(spark, data_dir, work_dir, [RAW])
    history = deployment.replace(
        RECORD_VERSIONS,
        versions(decode_well_formed_events(deployment.layers().raw_history())),
    )
    return history.select(
        *RECORD_KEY,
        "version_no",
        "from_raw_id",
        "to_raw_id",
        "received_at",
        "events",
        "status",
        "amount",
    )
