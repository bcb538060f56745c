"""Builders for small test tables. All accounts, amounts and events are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyrail.entities import CREDIT, ENTITIES, PAYMENTS, TRANSACTIONS, Entity
from tallyrail.functions.times import utc
from tallyrail.sources.catalog import INPUT_TABLES, LINEAGE_TYPES, RAW, STAGE_TABLES
from tallyrail.sources.layers import Installation
from tallyrail.sources.warehouse import Table

NOON = utc("2025-10-01T12:00:00")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(5,2)": pa.decimal128(5, 2),
}
_DEFAULT_VALUES = {
    TRANSACTIONS: (
        501,
        "DEPOSIT",
        Decimal("10.00"),
        "EUR",
        "COMPLETED",
        date(2025, 10, 1),
    ),
    PAYMENTS: (501, 502, "SEPA", Decimal("10.00"), "EUR", "CREATED", date(2025, 10, 1)),
    CREDIT: (901, "CAR", Decimal("9000.00"), None, "EUR", None, 24, "REQUESTED"),
}


class Bank:
    """A data directory whose tables are appended to one Parquet file at a time, plus a work directory."""

    def __init__(self, spark: SparkSession, base_dir: Path):
        self.spark = spark
        self.data_dir = str(base_dir / "data")
        self.work_dir = str(base_dir / "work")
        for table in INPUT_TABLES:
            self.add(table, [])

    def add(self, table: Table, rows: Iterable[dict]) -> Path:
        table_dir = Path(self.data_dir, f"{table.name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        lineage_columns = LINEAGE_TYPES if table in (RAW, *STAGE_TABLES) else ()
        column_types = {
            column: sql_type
            for column, sql_type in table.columns.items()
            if column not in lineage_columns
        }
        file_path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(_to_arrow_table(rows, column_types), file_path)
        return file_path

    def site(self) -> Installation:
        """Reopen the deployment, simulating a restart."""
        return Installation.open(self.spark, self.data_dir, self.work_dir, [])

    def run(self, job, **job_kwargs) -> DataFrame:
        return job(self.spark, self.data_dir, self.work_dir, **job_kwargs)

    def result(self, job, *columns: str, **job_kwargs) -> set[tuple]:
        """Return the job's rows as a set, optionally projected to ``columns``, and assert they are unique."""
        rows = (
            job(self.spark, self.data_dir, **job_kwargs)
            .select(*columns or "*")
            .toArrow()
            .to_pylist()
        )
        distinct_rows = {tuple(row.values()) for row in rows}
        assert len(distinct_rows) == len(rows)
        return distinct_rows


def create_df(
    spark: SparkSession, rows: Iterable[dict], **column_types: str
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, column_types))


def minutes_after_noon(minutes: float):
    return NOON + timedelta(minutes=minutes)


def business(entity: Entity, record_id: object, **overrides) -> dict:
    return {
        **dict(zip(entity.fields, (record_id, *_DEFAULT_VALUES[entity]))),
        **overrides,
    }


def core_row(entity: Entity, record_id: int | None, **overrides) -> dict:
    return business(
        entity, record_id, **{"created_at": NOON, "updated_at": NOON, **overrides}
    )


def marks(**watermark_by_entity: int) -> list[dict]:
    return [
        {
            "source_schema": "core",
            "source_table": name,
            "id_column": "id",
            "last_processed_id": watermark,
            "updated_at": NOON,
        }
        for name, watermark in (
            watermark_by_entity or {entity.name: 0 for entity in ENTITIES}
        ).items()
    ]


def position(entity: Entity, offset: int | None) -> dict:
    return {"kafka_topic": entity.topic, "partition_id": 0, "kafka_offset": offset}


def envelope(
    entity: Entity,
    record_id: object,
    event_type: str | None = None,
    at=NOON,
    **overrides,
) -> str:
    data = business(entity, record_id, **overrides)
    header = {
        "event_id": record_id,
        "event_type": event_type or entity.created_event,
        "event_timestamp": at.isoformat(),
    }
    return json.dumps({**header, "data": data}, default=str)


def message(entity: Entity, offset: int, value: str | None, **overrides) -> dict:
    message_fields = {
        "message_key": "501",
        "message_value": value,
        "published_at": minutes_after_noon(offset),
    }
    return {**position(entity, offset), **message_fields, **overrides}


def raw_event(raw_id: int, entity: Entity, payload: str, **overrides) -> dict:
    header = {"id": raw_id, "event_id": "1", "event_type": entity.created_event}
    state = {"processing_status": "NEW", "received_at": NOON}
    return {
        **header,
        "payload": payload,
        **position(entity, raw_id),
        **state,
        **overrides,
    }


def stage_row(entity: Entity, record_id: int, offset: int, **overrides) -> dict:
    return business(
        entity,
        record_id,
        event_timestamp=NOON,
        loaded_at=NOON,
        **position(entity, offset),
        **overrides,
    )


def _to_arrow_table(rows: Iterable[dict], column_types: dict[str, str]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema(
            {name: _ARROW_TYPES[sql_type] for name, sql_type in column_types.items()}
        ),
    )
