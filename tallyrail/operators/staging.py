"""Validate raw events for the stage tables and select the latest row for each record."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrail.entities import (
    BUSINESS_COLUMNS,
    ERROR,
    OFFSET_KEY,
    PROCESSED,
    RECORD_KEY,
)
from tallyrail.operators.decoding import decode_events
from tallyrail.operators.records import last_per_key
from tallyrail.operators.validation import POSITION_CONFLICT_ERROR, first_error

STAGED_COLUMNS = ["entity", *BUSINESS_COLUMNS, "event_timestamp", *OFFSET_KEY]


def with_conflicting_record_id(
    decoded: DataFrame, stage_records: DataFrame
) -> DataFrame:
    """Add ``holder_id``: the ID of a different staged record with the same entity and offset key, if any."""
    staged_offsets = stage_records.selectExpr(
        "entity", *OFFSET_KEY, "record_id AS holder_id"
    )
    return decoded.join(staged_offsets, ["entity", *OFFSET_KEY], "left").withColumn(
        "holder_id", F.expr("nullif(holder_id, record_id)")
    )


def validate_events(events: DataFrame, stage_records: DataFrame) -> DataFrame:
    """Decode each raw event into a record with its ``raw_id`` and an ``error_message`` (null if valid)."""
    decoded = decode_events(events).select(
        F.col("id").alias("raw_id"),
        *STAGED_COLUMNS,
        first_error().alias("error_message"),
    )
    return with_conflicting_record_id(decoded, stage_records).selectExpr(
        "raw_id",
        *STAGED_COLUMNS,
        f"coalesce(error_message, IF(holder_id IS NULL, NULL, '{POSITION_CONFLICT_ERROR}')) AS error_message",
    )


def get_latest_valid_records(validated: DataFrame) -> DataFrame:
    """Return the latest valid event for each record, by ingestion order rather than event time.

    The result is equivalent to upserting the events one at a time.
    """
    return last_per_key(
        validated.filter("error_message IS NULL").drop("error_message"),
        RECORD_KEY,
        ["raw_id"],
    )


def build_outcomes(validated: DataFrame, now: datetime) -> DataFrame:
    """Build each event's processing status. Valid events superseded by a later one still count as processed."""
    return validated.selectExpr(
        "raw_id AS id",
        f"IF(error_message IS NULL, '{PROCESSED}', '{ERROR}') AS processing_status",
        "error_message",
        *RECORD_KEY,
    ).withColumn("processed_at", F.lit(now))
